"""Document quality filtering using two fixed rules followed by a learned decision list.

Features and rules are evaluated as per-row built-in expressions, so filtering a corpus takes a
single scan with no shuffle or Python worker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.frames import with_column_evaluated_once
from driftload.functions.columns import alias_columns, let, struct_of
from driftload.llm.corpus import (
    WORD_PATTERN,
    bounded_sample,
    unused_column_name,
    sanitize_text,
    downsample_by_id,
    split_words,
)
from driftload.llm.decision_list import DecisionList, learn_decision_list
from driftload.llm.thresholds import collect_training_matrix

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def learn_quality_rules(
    docs: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 10_000,
    min_precision: float = 0.8,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that identify documents whose ``quality`` in ``labels_df`` is 0.

    Training uses up to ``max_examples`` hash-sampled labelled documents. Null labels, labels with
    no matching document and documents that fail the fixed rules are excluded. An id with
    conflicting labels is treated as good quality. The list is empty unless both classes are present.
    """
    sampled_labels_df = downsample_by_id(
        labels_df.select("doc_id", "quality").dropna(), max_examples, seed
    )
    doc_labels_df = sampled_labels_df.groupBy("doc_id").agg(
        (F.max("quality").cast("int") == 0).alias("is_bad")
    )
    train_labels_df = F.broadcast(bounded_sample(doc_labels_df, max_examples, seed))
    examples_df = docs.select("doc_id", "text").join(train_labels_df, "doc_id")
    counts = F.col("counts")
    features = _statistics(counts)
    train_df = (
        with_column_evaluated_once(examples_df, "counts", text_counts(sanitize_text()))
        .where(~_fails_fixed_rules(counts))
        .select(*alias_columns(features), "is_bad")
    )
    feature_matrix, is_bad = collect_training_matrix(
        train_df, list(features), "is_bad", max_examples, seed
    )
    # Scale with the sample size: in a large sample, a low-support rule is likely label noise.
    min_support = max(3, len(is_bad) // 500)
    return learn_decision_list(
        feature_matrix, is_bad, list(features), min_precision, min_support, seed
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the :data:`BASE_COUNTS`, ``base_failed``, ``kept`` and ``rejected_by`` columns.

    ``base_failed`` flags texts with fewer than 20 words (including null and empty texts) or with
    over 30% of their words in repeated n-grams. For the remaining texts, ``rejected_by`` is the
    first matching learned rule. Rows are evaluated independently, so duplicates get the same result.
    """
    temp_col_name = unused_column_name(docs, "counts")
    counts = F.col(temp_col_name)
    base_failed = _fails_fixed_rules(counts)
    rejected_by = F.when(~base_failed, rules.first_match(_statistics(counts)))
    result_cols = {
        "base_failed": base_failed,
        "kept": _passes_quality_rules(counts, rules),
        "rejected_by": rejected_by,
    }
    counts_df = with_column_evaluated_once(
        docs, temp_col_name, text_counts(sanitize_text())
    )
    return counts_df.withColumns(
        {name: counts[name] for name in BASE_COUNTS} | result_cols
    ).drop(temp_col_name)


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, with columns unchanged."""
    temp_col_name = unused_column_name(docs, "counts")
    counts_df = with_column_evaluated_once(
        docs, temp_col_name, text_counts(sanitize_text())
    )
    return counts_df.where(_passes_quality_rules(F.col(temp_col_name), rules)).drop(
        temp_col_name
    )


def text_counts(text: Column) -> Column:
    """Return a struct of word, line and character counts for a text.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts those in ``#*$%&|<>``.
    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated 8-gram, including its first occurrence.
    ``n_echoes`` counts words equal to the preceding word.
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_echoes": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
            "n_exclamations": F.regexp_count(text, F.lit("[!?]")),
            "n_stops": F.regexp_count(text, F.lit("[.,;:]")),
        }
        return struct_of(
            **{name: value.cast("bigint") for name, value in counts.items()}
        )

    def split_and_count(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        parts = struct_of(words=split_words(text), lines=lines)
        return let(parts, lambda part: build_counts(text, part["words"], part["lines"]))

    return let(text, split_and_count)


def _statistics(counts: Column) -> dict[str, Column]:
    """Return the features available to the learned rules.

    Ratios must be independent of text length (unlike the distinct-word ratio, for example).
    Otherwise, a threshold learned on articles would reject books.
    """

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "echoed_word_share": ratio("n_echoes", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "words": counts["n_words"],
    }


def _fails_fixed_rules(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _passes_quality_rules(counts: Column, rules: DecisionList) -> Column:
    return ~_fails_fixed_rules(counts) & rules.first_match(_statistics(counts)).isNull()


def _count_repeated_words(words: Column) -> Column:
    def count_from_hashes(hashes: Column) -> Column:
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            _count_covered_words(_repeated_window_starts(hashes))
        )

    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(
        let(_window_hashes(words), count_from_hashes)
    )


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash per n-gram. Doubling the width takes three passes instead of eight."""

    def make_pair_hasher(width: int):
        def hash_pairs(items: Column) -> Column:
            num_pairs = F.size(items) - width
            left = F.slice(items, 1, num_pairs)
            right = F.slice(items, width + 1, num_pairs)
            return F.zip_with(
                left, right, lambda first, second: F.xxhash64(first, second)
            )

        return hash_pairs

    hashes = words
    for step in range(WINDOW_WORDS.bit_length() - 1):
        hashes = let(hashes, make_pair_hasher(1 << step))
    return hashes


def _repeated_window_starts(hashes: Column) -> Column:
    """Return ascending offsets of repeated n-grams, found by comparing neighbours in hash order."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (prev_ngram["hash"] == ngram["hash"]) | (
                next_ngram["hash"] == ngram["hash"]
            )

        return F.filter(sorted_ngrams, is_duplicate)["start"]

    ngrams = F.transform(
        hashes, lambda value, start: struct_of(hash=value, start=start)
    )
    return F.sort_array(let(F.sort_array(ngrams), find_duplicate_starts))


def _count_covered_words(starts: Column) -> Column:
    def accumulate(acc: Column, start: Column) -> Column:
        num_new_words = F.least(start - acc["start"], F.lit(WINDOW_WORDS))
        return struct_of(start=start, words=acc["words"] + num_new_words)

    return F.aggregate(starts, struct_of(start=-WINDOW_WORDS, words=0), accumulate)[
        "words"
    ]
