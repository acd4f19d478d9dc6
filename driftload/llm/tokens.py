"""Vectorized tokenization of text batches: token offsets, hashed features and stem groups."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from driftload.llm.hashing import mix_hash64

_SPACE, _SIGN, _LOWER, _UPPER, _DIGIT = range(5)

# Maximum stem length. Tokens are grouped by this prefix, ignoring case and a trailing "s".
_STEM_CHARS = 6

# Base of the polynomial rolling hash. It must be odd to be invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15


class Tokens(NamedTuple):
    """Tokens (alphanumeric runs and single symbols) from a batch of texts, as flat arrays.

    ``start`` and ``end`` are code point offsets into the token's own text. ``features`` has one row
    of hashes per feature type. ``name_like`` holds the indices of candidate name tokens, and
    ``group`` holds a key for each candidate, shared by those with the same text and stem.
    """

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    name_like: np.ndarray
    group: np.ndarray


def tokenize(texts: Sequence[str]) -> Tokens:
    """Tokenize a batch of texts. Each text is tokenized independently of the others."""
    code_points = np.frombuffer(
        "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    char_classes, lowercased = _classify_characters(code_points)
    is_alnum = char_classes >= _LOWER
    is_boundary = ~(is_alnum[:-1] & is_alnum[1:])
    start = np.flatnonzero(is_boundary & (char_classes[1:] != _SPACE)) + 1
    end = np.flatnonzero(is_boundary & (char_classes[:-1] != _SPACE)) + 1
    text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    text_no = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, text_offsets))
    )

    prefix_hashes = np.cumsum(lowercased * _powers(_HASH_BASE, len(lowercased)))
    inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(lowercased))[start]
    stem_end = np.minimum(end - (lowercased[end - 1] == ord("s")), start + _STEM_CHARS)
    word_hash, stem_hash = (
        (prefix_hashes[stop - 1] - prefix_hashes[start - 1]) * inverse_powers
        for stop in (end, stem_end)
    )

    length = end - start
    first_class = char_classes[start]
    last_class = char_classes[end - 1]
    length_bucket = np.where(first_class == _DIGIT, np.minimum(length, 6), length > 2)
    shape = np.where(
        first_class == _SIGN,
        word_hash,
        (length_bucket * 64 + first_class * 8 + last_class).astype(np.uint64),
    )
    spacing = (char_classes[start - 1] == _SPACE).astype(np.uint64) + (
        code_points[start - 1] == ord("\n")
    )
    name_like = np.flatnonzero((first_class == _UPPER) & (length > 2))
    return Tokens(
        text_no,
        start - text_offsets[text_no],
        end - text_offsets[text_no],
        _extract_features(text_no, word_hash, shape, spacing),
        name_like,
        mix_hash64(stem_hash[name_like]) + text_no[name_like].astype(np.uint64),
    )


def _classify_characters(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the character class and lowercase form of each code point."""
    counts = np.bincount(code_points)
    class_lookup = np.zeros(len(counts), np.uint8)
    lowercase_lookup = np.zeros(len(counts), np.uint32)
    for code_point in np.flatnonzero(counts):
        character = chr(code_point)
        if character.isalpha():
            class_lookup[code_point] = _UPPER if character.isupper() else _LOWER
        elif not character.isspace():
            class_lookup[code_point] = _DIGIT if character.isdigit() else _SIGN
        lowercase_lookup[code_point] = ord(character.lower()[0])
    return class_lookup.take(code_points), lowercase_lookup.take(code_points)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _extract_features(
    text_no: np.ndarray, word_hash: np.ndarray, shape: np.ndarray, spacing: np.ndarray
) -> np.ndarray:
    def get_neighbor(values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` tokens ahead of each token, or 0 if outside its text."""
        indices = np.arange(len(values)) + offset
        in_same_text = (
            (indices >= 0)
            & (indices < len(values))
            & (np.roll(text_no, -offset) == text_no)
        )
        return np.roll(values, -offset) * in_same_text

    def combine_hashes(acc: np.ndarray, *others: np.ndarray) -> np.ndarray:
        for other in others:
            acc = mix_hash64(acc) + other
        return acc

    prev_word = get_neighbor(word_hash, -1)
    prev_shape = get_neighbor(shape, -1)
    next_shape = get_neighbor(shape, 1)
    prev_bigram = combine_hashes(get_neighbor(word_hash, -2), prev_word)
    shape_trigram = combine_hashes(prev_shape, shape, next_shape)
    features = (
        word_hash,
        combine_hashes(shape, spacing),
        combine_hashes(shape, prev_word),
        combine_hashes(shape, prev_bigram),
        combine_hashes(shape, get_neighbor(word_hash, 1)),
        combine_hashes(shape, get_neighbor(word_hash, 2)),
        shape_trigram,
        combine_hashes(shape_trigram, get_neighbor(shape, -2), get_neighbor(shape, 2)),
    )
    return np.array([mix_hash64(values, seed) for seed, values in enumerate(features)])
