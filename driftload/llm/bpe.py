"""Byte-level BPE encoding and decoding for texts of any length.

A text is split into overlapping chunks, which are pre-tokenized in parallel. A chunk may start in
the middle of a piece (a pre-token), so its first boundaries may be wrong. The split pattern has no
lookbehind, so once two scans share a boundary they agree from there on. Adjacent chunks are
therefore stitched at the first common boundary in their overlap, and the segments between stitch
points are encoded in parallel. A text that fits in one chunk is encoded without a shuffle.
"""

import base64
import heapq
import os
import re
import struct
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftload.llm.corpus import (
    document_key,
    join_results,
    sanitize_text,
    use_small_batches,
)

# Split pattern of the 50k byte-level vocabularies: contractions, letters, digits, symbols, spaces.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The letters and digits that Unicode assigned after version 16.0, as hexadecimal code points.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Number of trailing pieces in a chunk that can change depending on the text that follows.
_UNSTABLE_TAIL_PIECES = 2

# Per-task token id cache limits: maximum entries, and maximum piece length in characters.
_REMEMBERED_PIECES = 400_000
_REMEMBERED_CHARS = 40


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to merge rank (also the token id), and the pre-tokenizer pattern.

    The pattern must match every character and contain no groups or lookbehind. It is applied by
    :func:`make_pretokenizer`.
    """

    ranks: dict[bytes, int] = field(repr=False)
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(
        cls,
        filename: str = "byte_bpe_50k.tiktoken",
        folder: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> "Vocabulary":
        """Load one base64 token and rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        fields = (
            Path(folder or os.environ["TOKENIZER_DIR"], filename).read_bytes().split()
        )
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 65_536,
    overlap_chars: int = 1024,
) -> DataFrame:
    """Add ``token_ids`` to every row, including duplicates. Null and empty texts have no tokens.

    There are no special tokens. The ids never depend on the chunk sizes: if two chunks share no
    boundary, e.g. inside a piece longer than the overlap, the remaining text is scanned in one pass.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be positive and at most chunk_chars")
    use_small_batches(docs.sparkSession)
    text = sanitize_text()
    is_long = F.length(text) > chunk_chars + overlap_chars
    short_docs = docs.where(~is_long).withColumn(
        "token_ids", _token_ids(vocabulary, text, F.lit(None))
    )
    long_docs = docs.where(is_long)
    chunks = _with_piece_boundaries(
        _split_into_chunks(long_docs, chunk_chars, overlap_chars), vocabulary
    )
    ids = _token_ids(vocabulary, F.col("text"), F.col("length"))
    encoded = (
        _stitch_chunks(chunks, chunk_chars, overlap_chars)
        .select("key", "stretch", ids.alias("ids"))
        .groupBy("key")
        .agg(F.flatten(_collect_ordered("stretch", F.col("ids"))).alias("token_ids"))
    )
    return short_docs.unionByName(
        join_results(long_docs, document_key(), encoded, "inner")
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Return null if the array is null or has a null or unknown id.

    The result is binary because a slice of a text's ids may end inside a multi-byte character.
    """
    token_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(
        [token_by_id.get(rank) for rank in range(max(token_by_id) + 1)], pa.binary()
    )

    @F.arrow_udf("binary")
    def decode_batch(ids: pa.Array) -> pa.Array:
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(tokens))
        )
        token_bytes = tokens.take(pc.if_else(in_range, ids.values, None))
        texts = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, token_bytes), pa.scalar(b"")
        )
        return pc.if_else(ids.is_valid(), texts, None)

    return decode_batch(token_ids)


def make_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that splits text into ``pattern`` matches using Unicode 16.0 classes.

    These are the character classes that tiktoken uses. The ``regex`` package recognizes newer
    letters and digits, so those are masked with a symbol before matching.
    """
    findall = regex.compile(pattern).findall
    ranges = re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16
    )
    # Checking one wide range first lets the search skip Latin, Greek and Cyrillic text quickly.
    newer_chars = re.compile(f"[{ranges[0]}-{ranges[-1]}](?<=[{ranges}])")

    def pretokenize(text: str) -> list[str]:
        if text.isascii() or not newer_chars.search(text):
            return findall(text)
        lengths = map(len, findall(newer_chars.sub("\N{REPLACEMENT CHARACTER}", text)))
        return [
            text[start:end] for start, end in pairwise(accumulate(lengths, initial=0))
        ]

    return pretokenize


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return a piece's token ids by merging adjacent pairs, lowest rank first, then leftmost.

    A heap keeps this O(n log n), which matters for pieces such as a megabyte of one letter.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Doubly linked list of parts, indexed by start offset. A part merged away has next_start 0.
    next_start = [*range(1, size + 1), 0]
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = next_start[start]
        if not middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heapq.heappush(heap, (rank, start, next_start[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(next_start) if end]


class _PackedIdCache(dict):
    """Cache of each piece's token ids, packed as 32-bit integers and computed on first access."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = merge_piece(piece.encode(), self._ranks)
        packed = struct.pack(f"{len(ids)}i", *ids)
        if len(self) == _REMEMBERED_PIECES:
            self.clear()
        if len(piece) <= _REMEMBERED_CHARS:
            self[piece] = packed
        return packed


def _token_ids(vocabulary: Vocabulary, text: Column, length: Column) -> Column:
    """Encode the pieces within the first ``length`` characters, or all pieces if it is null."""

    @F.arrow_udf("array<int>")
    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        pretokenize = make_pretokenizer(vocabulary.pattern)
        cache = _PackedIdCache(vocabulary.ranks)

        def encode_text(text: str, length: int | None) -> np.ndarray:
            pieces = pretokenize(text)
            if length is not None:
                del pieces[bisect_right(list(accumulate(map(len, pieces))), length) :]
            return np.frombuffer(b"".join(map(cache.__getitem__, pieces)), np.int32)

        for texts, lengths in batches:
            ids = list(map(encode_text, texts.to_pylist(), lengths.to_pylist()))
            yield pa.array(ids, pa.list_(pa.int32()))

    return encode_batches(text, length.cast("bigint"))


def _split_into_chunks(docs: DataFrame, size: int, overlap: int) -> DataFrame:
    """Return ``(key, number, chunk)`` rows, deduplicated and shuffled across the cluster."""

    @F.arrow_udf("array<string>")
    def chunk_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            [
                text[start : start + size + overlap]
                for start in range(0, len(text) - overlap, size)
            ]
            for text in texts.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    chunks = docs.select(document_key(), F.posexplode(chunk_texts(sanitize_text())))
    return chunks.toDF("key", "number", "chunk").dropDuplicates(["key", "number"])


def _with_piece_boundaries(chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``boundaries``: the piece start offsets that do not depend on text after the chunk."""
    pretokenize = make_pretokenizer(vocabulary.pattern)

    @F.arrow_udf("array<int>")
    def find_boundaries(texts: pa.Array) -> pa.Array:
        stable_pieces = (
            pretokenize(text)[:-_UNSTABLE_TAIL_PIECES] for text in texts.to_pylist()
        )
        starts = [
            list(accumulate(map(len, pieces), initial=0)) for pieces in stable_pieces
        ]
        return pa.array(starts, pa.list_(pa.int32()))

    return chunks.withColumn("boundaries", find_boundaries("chunk"))


def _stitch_chunks(chunks: DataFrame, size: int, overlap: int) -> DataFrame:
    """Stitch overlapping chunks into ``(key, stretch, text, length)`` segments.

    ``text`` starts at a stitch point (``seam``), and ``length`` is the distance to the next one.
    """
    boundaries = F.col("boundaries")
    chunk_index = F.col("number")
    head = F.filter(boundaries, lambda pos: pos <= overlap)
    tail = F.transform(
        F.filter(boundaries, lambda pos: pos >= size), lambda pos: pos - size
    )
    doc_window = Window.partitionBy("key").orderBy("number")
    common_boundary = F.array_min(
        F.array_intersect(F.lag("tail").over(doc_window), "head")
    )
    # A stitch point is valid only if all earlier ones are; otherwise extend the previous segment.
    is_valid = F.every(F.isnotnull("met")).over(doc_window)
    next_stitch_point = F.lead("seam").over(doc_window)
    segment_continues = (
        F.lead("number").over(doc_window).isNotNull() & next_stitch_point.isNull()
    )
    start = F.coalesce("seam", F.lit(0))
    end = F.when(segment_continues, size).otherwise(size + overlap)
    parts = (
        chunks.select("key", "number", "chunk", head.alias("head"), tail.alias("tail"))
        .withColumn("met", F.when(chunk_index == 0, 0).otherwise(common_boundary))
        .withColumn("seam", F.when(is_valid, F.col("met")))
        .select(
            "key",
            "number",
            F.count("seam").over(doc_window).alias("stretch"),
            F.substr("chunk", start + 1, end - start).alias("part"),
            (size + next_stitch_point - start).alias("length"),
        )
    )
    return (
        parts.repartition("key", "stretch")
        .groupBy("key", "stretch")
        .agg(
            F.array_join(_collect_ordered("number", F.col("part")), "").alias("text"),
            F.max("length").alias("length"),
        )
    )


def _collect_ordered(order_col: str, value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value.alias("value"))))[
        "value"
    ]
