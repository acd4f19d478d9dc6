"""PII detection and masking using validated regex patterns and a trained sequence tagger.

Emails, IP addresses, card numbers and international phone numbers are matched and validated. Names
and any other entity types annotated in the training data are detected by
:mod:`driftload.llm.skip_chain`. Each document is an independent graph processed within one task, so
tagging a corpus takes a single scan and no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from driftload.llm.corpus import bounded_sample, sanitize_text, use_small_batches
from driftload.llm.skip_chain import SkipChain
from driftload.llm.tokens import tokenize

# The lookbehinds do not affect the matches. They avoid retrying a long run at every character.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PATTERN_KINDS = tuple(_PATTERNS)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learned": pa.bool_(),
        }
    )
)

# Approximate tagging batch size in characters, chosen so the arrays fit in the CPU cache.
_CHARS_PER_STEP = 100_000


class Span(NamedTuple):
    """A code point range ``[start, end)``. ``learned`` is true if the tagger predicted it."""

    kind: str
    start: int
    end: int
    learned: bool = False


@dataclass(frozen=True)
class Tagger:
    """A fitted conditional random field whose labels, starting at 1, map to ``kinds``."""

    kinds: tuple[str, ...]
    model: SkipChain

    def spans(self, texts: Sequence[str], min_confidence: float) -> list[list[Span]]:
        """Return each text's runs of tokens with the same predicted kind, filtered by confidence.

        A run below ``min_confidence`` is still returned if it shares a token group with a run of
        the same kind that meets the threshold.
        """
        spans_by_text = [[] for _ in texts]
        tokens = tokenize(texts)
        marginals = self.model.marginals(tokens)
        entity_indices = np.flatnonzero(marginals[0] < 0.5)
        if not len(entity_indices):
            return spans_by_text
        kind_ids = marginals[1:, entity_indices].argmax(axis=0)
        text_ids = tokens.text_no[entity_indices]
        boundaries = (
            (np.diff(entity_indices) > 1)
            | (np.diff(kind_ids) != 0)
            | (np.diff(text_ids) != 0)
        )
        runs = [
            (kind_ids[run[0]], entity_indices[run])
            for run in np.split(
                np.arange(len(entity_indices)), np.flatnonzero(boundaries) + 1
            )
        ]
        is_entity = marginals[0, tokens.name_like] < 0.5
        group_ids = dict(zip(tokens.name_like[is_entity], tokens.group[is_entity]))
        run_keys = [
            {(label, group_ids[i]) for i in indices if i in group_ids}
            for label, indices in runs
        ]
        confident_mask = [
            marginals[label + 1, indices].mean() >= min_confidence
            for label, indices in runs
        ]
        confident_keys = set().union(*compress(run_keys, confident_mask))
        for (label, indices), keys, is_confident in zip(runs, run_keys, confident_mask):
            if is_confident or keys & confident_keys:
                start = int(tokens.start[indices[0]])
                end = int(tokens.end[indices[-1]])
                span = Span(self.kinds[label], start, end, learned=True)
                spans_by_text[tokens.text_no[indices[0]]].append(span)
        return spans_by_text


def train_tagger(
    labelled_df: DataFrame, max_examples: int = 2000, epochs: int = 80, seed: int = 0
) -> Tagger:
    """Fit a tagger on up to ``max_examples`` hash-sampled rows of ``text`` and ``spans``.

    ``spans`` is an array of ``(kind, start, end)``. Texts should be short passages rather than long
    documents. Null or incomplete spans are ignored. If there are no spans, the tagger predicts
    nothing.
    """
    sample_df = bounded_sample(
        labelled_df.select(sanitize_text().alias("text"), "spans"), max_examples, seed
    )
    examples = sample_df.collect()
    annotations = [
        (text_idx, span["kind"], span["start"], span["end"])
        for text_idx, example in enumerate(examples)
        for span in filter(None, example.spans or ())
    ]
    annotations = [annotation for annotation in annotations if None not in annotation]
    kinds = tuple(sorted({kind for _, kind, _, _ in annotations}))
    tokens = tokenize([example.text for example in examples])
    token_offsets = np.searchsorted(tokens.text_no, np.arange(len(examples) + 1))
    labels = np.zeros(len(tokens.start), int)
    for text_idx, kind, start, end in annotations:
        text_slice = slice(token_offsets[text_idx], token_offsets[text_idx + 1])
        labels[text_slice][
            (tokens.start[text_slice] < end) & (tokens.end[text_slice] > start)
        ] = (kinds.index(kind) + 1)
    return Tagger(
        kinds, SkipChain.fit(tokens, labels, len(kinds) + 1, epochs if kinds else 0)
    )


def find_personal_data(
    docs: DataFrame, tagger: Tagger, min_confidence: float = 0.85
) -> DataFrame:
    """Add ``spans``, an array of :class:`Span` sorted by start, then by ``PATTERN_KINDS`` order.

    Each pattern is matched left to right without overlaps, and matches that fail validation are
    dropped. Valid matches of different kinds may overlap, but a predicted span is added only if it
    overlaps none of them. Null and empty texts have no spans. Rows are tagged independently.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_text = [
            _combine_spans(find_pattern_spans(text), predicted_spans)
            for batch in _batch_texts(texts.to_pylist())
            for text, predicted_spans in zip(batch, tagger.spans(batch, min_confidence))
        ]
        return pa.array(spans_by_text, _SPANS_TYPE)

    use_small_batches(docs.sparkSession)
    return docs.withColumn("spans", detect_spans(sanitize_text()))


def masked(text: Column, spans: Column) -> Column:
    """Replace each span with ``[kind]``, merging overlapping spans. Null text stays null."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array, spans_by_text: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans_by_text.to_pylist()), pa.string()
        )

    return mask(F.make_valid_utf8(text), spans)


def find_pattern_spans(text: str) -> list[Span]:
    """Return all valid pattern matches in a text, grouped by kind."""
    has_digits = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if ("@" in text if kind == "email" else has_digits)
        for match in regex.finditer(pattern, text)
        if _is_valid(kind, match[0])
    ]


def _is_valid(kind: str, match: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in match.split("."))
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    digits = [int(character) for character in match if character.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _combine_spans(
    pattern_spans: list[Span], predicted_spans: list[Span]
) -> list[Span]:
    if pattern_spans and predicted_spans:
        is_covered = np.zeros(max(span.end for span in pattern_spans), bool)
        for span in pattern_spans:
            is_covered[span.start : span.end] = True
        predicted_spans = [
            span
            for span in predicted_spans
            if not is_covered[span.start : span.end].any()
        ]
    return sorted(pattern_spans + predicted_spans, key=lambda span: span.start)


def _batch_texts(texts: list[str]) -> Iterator[list[str]]:
    start, batch_chars = 0, 0
    for end, text in enumerate(texts, 1):
        batch_chars += len(text) + 1
        if batch_chars >= _CHARS_PER_STEP or end == len(texts):
            yield texts[start:end]
            start, batch_chars = end, 0


def _mask_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind']}]"
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
