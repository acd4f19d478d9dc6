"""Test that BPE token IDs match tiktoken regardless of chunking and decode to the original text."""

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from driftload.llm import bpe
from tests.llm import plain
from tests.llm.corpora import (
    preserves_conflicting_columns,
    make_edge_case_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    "a",
    "the",
    "é",
    "漢",
    "🙂",
    "'",
    "'s",
    "'l",
    "l",
    "7",
    "!",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += "    \n\t\x1c\x85"


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def run_round_trip(spark, rows, vocabulary, *sizes):
    encoded_df = bpe.encode(
        add_conflicting_columns(table(spark, rows), "token_ids"), vocabulary, *sizes
    )
    actual = encoded_df.withColumn(
        "decoded", bpe.decode(F.col("token_ids"), vocabulary)
    ).collect()
    assert all(
        row.decoded == (row.text or "").encode() and preserves_conflicting_columns(row)
        for row in actual
    )
    return [(row.doc_id, row.token_ids) for row in actual]


def encode_with_tiktoken(rows, *encoding_args):
    return [
        (doc_id, plain.load_encoding(*encoding_args).encode_ordinary(text or ""))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("sizes", [(40, 20), (9, 6), (1, 1)])
def test_chunk_boundaries_do_not_change_token_ids(large, vocabulary, sizes):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(160))) for _ in range(250)
    ]
    texts += [
        f"before {fragment * 150} after it all" * 2
        for fragment in ("a", " ", "\n", "1", "'s", "!")
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[2])]
    assert_same_rows(
        run_round_trip(large, rows, vocabulary, *sizes), encode_with_tiktoken(rows)
    )


def test_encodes_edge_cases_with_default_chunk_sizes(spark, vocabulary):
    rows = [*make_edge_case_rows(), (1, "ab" * 45_000)]
    assert_same_rows(
        run_round_trip(spark, rows, vocabulary), encode_with_tiktoken(rows)
    )


def test_handles_pattern_with_misaligned_matches_across_chunks(spark, vocabulary):
    three_digit_vocab = bpe.Vocabulary(vocabulary.ranks, r"\p{N}{1,3}|[^\p{N}]")
    rows = [(1, "x" + "1234567890" * 30 + " and more" * 9)]
    assert run_round_trip(spark, rows, three_digit_vocab, 20, 14) == run_round_trip(
        spark, rows, three_digit_vocab
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        kind, pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    expected_chars = bytes(encoding.encode_ordinary(all_chars)).decode()
    pieces = bpe.make_pretokenizer(rf"{kind}!|[\s\S]")("!".join(all_chars))
    assert {piece[0] for piece in pieces if len(piece) == 2} ^ set(
        expected_chars
    ) == set()


def test_encodes_recently_added_unicode_letters_and_digits(spark, vocabulary):
    text = "a\u088f's \U000323b0'll 1\U00011de0't and \ua7ce"
    rows = [(1, text), (2, text * 9)]
    assert_same_rows(
        run_round_trip(spark, rows, vocabulary, 24, 12), encode_with_tiktoken(rows)
    )


def test_encodes_with_non_default_vocabulary(spark):
    name = "byte_bpe_multi_50k.tiktoken"
    rows = [(1, "Grüße aus 東京, ¿qué tal? " * 20)]
    assert run_round_trip(
        spark, rows, bpe.Vocabulary.load(name), 64, 32
    ) == encode_with_tiktoken(rows, name)


def test_decode_returns_raw_bytes_or_null_for_unknown_ids(spark, vocabulary):
    partial_char_ids = plain.load_encoding().encode_ordinary("🙂")[:1]
    id_lists = [partial_char_ids, [], None, [1, None], [-1], [10**6], [64, 65]]
    input_df = table(spark, zip(id_lists), "ids array<int>")
    decoded_df = input_df.select(bpe.decode(F.col("ids"), vocabulary))
    partial_char_bytes = plain.load_encoding().decode_bytes(partial_char_ids)
    assert [row[0] for row in decoded_df.collect()] == [
        partial_char_bytes,
        b"",
        None,
        None,
        None,
        None,
        b"ab",
    ]


def test_empty_input_returns_empty_result(spark, vocabulary):
    assert run_round_trip(spark, [], vocabulary) == []
