"""Deduplicate repeated runs of lines by winnowing over line hashes.

A *window* is a minimal run that is long enough to be removed. Each window selects its minimum line
hash as a fingerprint, so two copies of a run are guaranteed to select the same line (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Only fingerprints are joined across the corpus.

Each matched position is then extended in both directions, over the windows that selected it.
A match is confirmed if the window hashes are equal, and overlapping windows together cover the full
repeated run. Positions are never compared pairwise, so the cost of a line is linear in its number
of occurrences, even if a third of all documents contain it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from driftload import settings
from driftload.functions.columns import let
from driftload.llm.corpus import (
    document_key,
    join_results,
    sanitize_text,
    use_small_batches,
)
from driftload.sources.scratch import Scratch, materialize

_INT_LIST_TYPE = pa.list_(pa.int32())

# Schema for a document's non-blank lines. ``numbers`` ends with the total line count as a sentinel.
_LINES_TYPE = pa.struct(
    {
        "hashes": pa.list_(pa.binary()),
        "words": _INT_LIST_TYPE,
        "numbers": _INT_LIST_TYPE,
        "selected": pa.list_(
            pa.struct({"fingerprint": pa.int64(), "position": pa.int32()})
        ),
    }
)
_RUNS_TYPE = pa.list_(
    pa.struct({"run": pa.binary(), "first": pa.int32(), "last": pa.int32()})
)


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints removable runs: those with ``min_lines`` non-blank lines or ``min_words`` words.

    A text below both thresholds is removed only if it duplicates another text in full.
    """

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self):
        if min(self.min_lines, self.min_words) < 1:
            raise ValueError("min_lines and min_words must be positive")

    def describe(self, text: bytes) -> dict:
        """Hash the non-blank lines of a text and select its fingerprints."""
        stripped = [line.strip() for line in text.split(b"\n")]
        line_numbers = [line_no for line_no, line in enumerate(stripped) if line]
        hashes = [xxh3_128_digest(stripped[line_no]) for line_no in line_numbers]
        word_counts = [
            len(stripped[line_no].split(None, self.min_words))
            for line_no in line_numbers
        ]
        min_indices = {
            _min_hash_index(hashes, window) for window in self._windows(word_counts)
        }
        fingerprints = [
            (int.from_bytes(hashes[i][8:], "big", signed=True), i) for i in min_indices
        ]
        line_numbers.append(len(stripped))
        return {
            "hashes": hashes,
            "words": word_counts,
            "numbers": line_numbers,
            "selected": fingerprints,
        }

    def extend(
        self, lines: dict, matched_positions: list[int]
    ) -> list[tuple[bytes, int, int]]:
        """Return ``(hash, first line, last line)`` for each window whose fingerprint matched."""
        hashes = lines["hashes"]
        line_numbers = lines["numbers"]
        seeds = set(matched_positions)
        return [
            (
                xxh3_128_digest(b"".join(hashes[window.start : window.stop])),
                line_numbers[window.start],
                line_numbers[window.stop] - 1,
            )
            for window in self._windows(lines["words"])
            if _min_hash_index(hashes, window) in seeds
        ]

    def _windows(self, word_counts: list[int]) -> set[range]:
        """Return the shortest removable runs that start or end at each line.

        A text too short to contain such a run is treated as a single window.
        """
        num_lines = len(word_counts)
        backward = (
            range(num_lines - run.stop, num_lines - run.start)
            for run in self._onward(word_counts[::-1])
        )
        windows = {*self._onward(word_counts), *backward}
        return {range(num_lines)} if word_counts and not windows else windows

    def _onward(self, word_counts: list[int]) -> Iterator[range]:
        for start in range(len(word_counts)):
            total = 0
            for length, count in enumerate(
                word_counts[start : start + self.min_lines], 1
            ):
                total += count
                if length == self.min_lines or total >= self.min_words:
                    yield range(start, start + length)
                    break


def remove_repeated_runs(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Remove from ``text`` every sufficiently long run of lines that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then line number, so duplicates within a document are
    also removed and the first occurrence of every line is kept. Comparison ignores leading and
    trailing whitespace and skips blank lines. Blank lines following a removed line are removed too.
    A text too short to contain such a run is emptied if an earlier text has exactly the same lines.
    ``removed_lines`` lists the zero-based numbers of the removed lines.

    Every row is returned, even if its text becomes empty; null text stays null. Rows with the same
    id and text count as one document and get the same result. Other id ties are broken by hash.
    """
    joined = join_results(docs, document_key(), find_repeated_runs(docs, winnowing))
    text = F.col("text")
    removed_lines = F.col("removed_lines")
    return joined.withColumns(
        {
            "text": F.when(removed_lines.isNull(), text).otherwise(
                _remove_lines(text, removed_lines)
            ),
            "removed_lines": F.coalesce(removed_lines, F.array().cast("array<int>")),
        }
    )


def find_repeated_runs(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return ``(key, removed_lines)`` for documents that :func:`remove_repeated_runs` modifies."""

    @F.arrow_udf(from_arrow_type(_LINES_TYPE))
    def fingerprint_lines(texts: pa.Array) -> pa.Array:
        return pa.array(map(winnowing.describe, texts.to_pylist()), _LINES_TYPE)

    @F.arrow_udf(from_arrow_type(_RUNS_TYPE))
    def extend_matches(lines: pa.Array, matched_positions: pa.Array) -> pa.Array:
        return pa.array(
            map(winnowing.extend, lines.to_pylist(), matched_positions.to_pylist()),
            _RUNS_TYPE,
        )

    use_small_batches(docs.sparkSession)
    with Scratch(docs.sparkSession, "lines") as scratch:
        fingerprinted = docs.select(
            document_key(), fingerprint_lines(sanitize_text().cast("binary"))
        )
        lines = scratch.table(fingerprinted.toDF("key", "lines"))
        fingerprints = lines.select("key", F.inline("lines.selected"))
        matched_positions = (
            _find_duplicate_values(
                fingerprints, "fingerprint", F.struct("key", "position")
            )
            .groupBy("key")
            .agg(F.collect_set("position").alias("matched"))
        )
        candidate_runs = extend_matches(
            F.col("lines").dropFields("selected"), "matched"
        )
        runs = scratch.table(
            lines.join(matched_positions, "key").select("key", F.inline(candidate_runs))
        )
        duplicate_runs = _find_duplicate_values(
            runs, "run", F.struct("key", "first")
        ).where("place > earliest")
        removed_lines = (
            duplicate_runs.select(
                "key", F.explode(F.sequence("first", "last")).alias("line")
            )
            .groupBy("key")
            .agg(F.sort_array(F.collect_set("line")).alias("removed_lines"))
        )
        return materialize(removed_lines, "removed-lines")


def _min_hash_index(hashes: list[bytes], window: range) -> int:
    return min(window, key=hashes.__getitem__)


def _find_duplicate_values(
    df: DataFrame, value_col: str, position: Column
) -> DataFrame:
    """Return the rows whose ``value_col`` value occurs more than once.

    Adds ``place`` (the row's position) and ``earliest`` (the value's first position). Rows are
    salted by position to avoid skew: a task sees one salt bucket of a value, or one row per bucket.
    """
    num_salts = settings.SHUFFLE_PARTITIONS.of(df.sparkSession)
    salted = df.withColumns(
        {"place": position, "salt": F.pmod(F.xxhash64(position), F.lit(num_salts))}
    )
    value_window = Window.partitionBy(value_col)
    duplicates = (
        salted.groupBy(value_col, "salt")
        .agg(F.count("*").alias("n"), F.min("place").alias("earliest"))
        .withColumns(
            {
                "n": F.sum("n").over(value_window),
                "earliest": F.min("earliest").over(value_window),
            }
        )
        .where("n > 1")
    )
    return salted.join(duplicates, [value_col, "salt"])


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(remaining_indices, lambda i: F.get(lines, i)), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
