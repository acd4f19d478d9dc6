"""Brute-force reference implementations of the corpus operators. They share no code with the library."""

import base64
import os
import re
from collections import Counter
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
import xxhash

_WHITESPACE = " \t\n\x0b\x0c\r"
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text):
    return re.findall(f"[^{_WHITESPACE}]+", text or "")


def quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, failed


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def deduplicate_line_runs(rows, min_lines=3, min_words=50, max_lines=40):
    """Remove repeated runs of up to ``max_lines`` lines, keeping the first occurrence.

    A run must reach ``min_lines`` or ``min_words`` to be removed. A text that duplicates
    an entire earlier text is removed regardless of its length.
    """
    seen_runs, seen_docs, cleaned = set(), set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if words(line)] + [
            len(lines)
        ]
        doc_key = tuple(lines[i].strip(_WHITESPACE) for i in nonblank_indices[:-1])
        removed = set(
            range(nonblank_indices[0], len(lines)) if doc_key in seen_docs else ()
        )
        seen_docs.add(doc_key)
        for start in range(len(nonblank_indices) - 1):
            run, num_words = (), 0
            for end in range(start, min(start + max_lines, len(nonblank_indices) - 1)):
                run += (lines[nonblank_indices[end]].strip(_WHITESPACE),)
                num_words += len(words(run[-1])) if num_words < min_words else 0
                if run in seen_runs and (
                    len(run) >= min_lines or num_words >= min_words
                ):
                    removed.update(
                        range(nonblank_indices[start], nonblank_indices[end + 1])
                    )
                seen_runs.add(run)
        remaining_lines = (line for i, line in enumerate(lines) if i not in removed)
        cleaned[doc_id, text] = (text and "\n".join(remaining_lines), sorted(removed))
    return [(row[0], *cleaned[row]) for row in rows]


def simhash(text, shingle_size=4):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(1, len(tokens) - shingle_size + 1)) if tokens else ()
    hashes = [
        xxhash.xxh64(" ".join(tokens[i : i + shingle_size]), seed=42).intdigest()
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def components(values, max_distance):
    """Map each value to its connected component, linking values within Hamming distance ``max_distance``."""
    groups = {value: {value} for value in values}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= max_distance and groups[left] is not groups[
            right
        ]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def simhash_groups(rows):
    doc_hashes = [(doc_id, simhash(text)) for doc_id, text in rows]
    groups = components({value for _, value in doc_hashes}, 4)

    def get_min_doc_id(value):
        ids = (
            doc_id
            for doc_id, doc_hash in doc_hashes
            if doc_hash in groups[value] and doc_id is not None
        )
        return min(ids, default=None)

    return [(doc_id, value, get_min_doc_id(value)) for doc_id, value in doc_hashes]


def mixing_targets(sizes, weights, max_epochs=3, corpus_fraction=1.0):
    capped = {}
    while True:
        uncapped = [
            source for source in sizes if source not in capped and weights.get(source)
        ]
        remaining_budget = corpus_fraction * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(map(weights.get, uncapped))
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0) | capped | targets
        capped |= newly_capped


def find_pii_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_digits = (
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@cache
def load_encoding(name="byte_bpe_50k.tiktoken"):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
