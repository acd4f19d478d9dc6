"""The JSON expressions match the standard library parser on valid and malformed input."""

import json
import random

import pytest
from pyspark.sql import functions as F

from driftload.frames import from_records
from driftload.functions import json_text, message, payload, records
from driftload.functions.columns import alias_columns
from tests.bruteforce import data as plain
from tests.bruteforce.feed import JSON_KINDS
from tests.bruteforce.stored import hashed_payload
from tests.odd_snapshot import INVALID_PAYLOADS, EDGE_CASE_PAYLOADS

# Synthetic payloads that try to break out of the JSON wrapper used for parsing.
INJECTION_PAYLOADS = [
    "{}]}",
    '{}],"items":[{}',
    '1],"items":[{},{}',
    '{}],"corrupt":null,"x":[{}',
    "{},",
]
TEXT_FRAGMENTS = ["a", "B", " ", '"', '" ', "\\", "\n", "true", "false"]
TEXT_FRAGMENTS += ["é", "🔧", "{", "]", "||", "1", "uD"]


def random_value(rng, depth):
    def random_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(4)))

    if depth == 0 or (depth < 3 and rng.random() < 0.2):
        return {
            random_text(): random_value(rng, depth + 1) for _ in range(rng.randrange(5))
        }
    if depth < 3 and rng.random() < 0.2:
        return [random_value(rng, depth + 1) for _ in range(rng.randrange(3))]
    return rng.choice(
        [random_text(), random_text(), None, True, False, -7, 10**20, 0.25, 12.0]
    )


def serialize_with_random_formatting(value, rng):
    text = json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    if rng.random() < 0.3:
        for character in ("\\", '"'):
            text = text.replace("\\" + character, f"\\u{ord(character):04x}")
    return text


def damaged(text, rng):
    """Simulate corruption by truncating the text, or deleting or inserting one character."""
    index = rng.randrange(len(text))
    extra_char = rng.choice(",:'\"\\{}[]0\t")
    return rng.choice(
        [
            text[:index],
            text[:index] + text[index + 1 :],
            text[:index] + extra_char + text[index:],
        ]
    )


def evaluate(spark, texts, /, **columns):
    df = from_records(
        spark, ({"entitydata": text} for text in texts), "entitydata string"
    )
    return df.select("entitydata", *alias_columns(columns)).collect()


@pytest.fixture(scope="module")
def sound():
    rng = random.Random(1)
    return EDGE_CASE_PAYLOADS + [
        serialize_with_random_formatting(random_value(rng, 0), rng) for _ in range(1500)
    ]


def test_accepts_exactly_one_object_or_value(spark, sound):
    rng = random.Random(2)
    text_col = F.col("entitydata")
    texts = (
        INVALID_PAYLOADS
        + INJECTION_PAYLOADS
        + ['{"a":NaN}']
        + [damaged(t, rng) for t in sound * 2]
    )
    columns = {
        "is_object": payload.is_object(),
        "is_value": json_text.is_value(text_col),
    }
    for row in evaluate(
        spark, texts, texts=payload.values(), tags=payload.tagged_values(), **columns
    ):
        is_object = plain.parse_object(row.entitydata) is not None
        assert (
            row.is_object
            == (row.texts is not None)
            == (row.tags is not None)
            == is_object
        ), row
        assert row.is_value == (plain.parse(row.entitydata) is not plain.MALFORMED), row


def test_extracts_value_texts_strings_and_json_types(spark, sound):
    json_types = F.transform_values(
        payload.tagged_values(), lambda _, value: json_text.kind(value)
    )
    columns = {
        "texts": payload.values(),
        "strings": payload.strings(),
        "one": payload.value("b"),
    }
    for row in evaluate(spark, sound, kinds=json_types, **columns):
        values = plain.parse_with_lowercase_keys(row.entitydata)
        assert row.texts == {
            key: plain.value_text(value) for key, value in values.items()
        }
        assert row.strings == {
            k: v if isinstance(v, str) else None for k, v in values.items()
        }
        assert row.kinds == {
            key: JSON_KINDS.get(type(value)) for key, value in values.items()
        }
        assert row.one == row.texts.get("b")


def test_tagged_values_round_trip_to_json(spark, sound):
    tagged = json_text.parse_tagged_map(F.col("entitydata"))
    members = F.transform_values(tagged, lambda _, value: json_text.to_json(value))
    for row in evaluate(spark, sound, members=members):
        round_tripped = {
            name: json.loads(text or "null") for name, text in row.members.items()
        }
        assert round_tripped == json.loads(row.entitydata)


def test_parses_large_deeply_nested_payload_in_full(spark):
    long_value = "x" * 2_000_000 + "end"
    long_key = "n" * 60_000
    nested = "[" * 5000 + '{"b":1.5},[]' + "]" * 5000
    reformatted = nested.replace("1.5", " 1.50")
    text = f'{{"long":"{long_value}", "deep": {reformatted},"{long_key}":null,"d":1,"D":true}}'
    columns = {"depths": payload.leaves()["depth"], "is_object": payload.is_object()}
    complete, truncated = evaluate(
        spark, [text, text[:-1]], texts=payload.values(), **columns
    )
    assert complete.texts == {
        "long": long_value,
        "deep": nested,
        long_key: "None",
        "d": "True",
    }
    assert complete.is_object and sorted(complete.depths) == [1, 1, 1, 5001, 5002]
    assert not truncated.is_object and truncated.texts is None


def test_accepts_deeply_nested_values_and_long_numbers(spark):
    texts = [
        '{"a":' * 5000 + "1" + "}" * 5000,
        "[" * 5000 + "]" * 5000,
        "7" * 1_100_000,
    ]
    is_value = json_text.is_value(F.col("entitydata"))
    rows = evaluate(spark, texts, is_object=payload.is_object(), is_value=is_value)
    assert [row[1:] for row in rows] == [(True, True), (False, True), (False, True)]


def test_preserves_negative_zero_and_rejects_alternate_infinity_literals(spark):
    expected = {
        '{"a":-0,"b":[ -0 ,-0.0]}': {"a": "-0", "b": "[-0,-0.0]"},
        '{"c":"-0 ","d":-0.50}': {"c": "-0 ", "d": "-0.5"},
        '{"a":"+INF","-INF":-Infinity}': {"a": "+INF", "-inf": "-Infinity"},
        '{"a":+INF}': None,
        '{"a":[-INF]}': None,
        '{"a":+Infinity}': None,
    }
    rows = evaluate(
        spark, expected, texts=payload.values(), is_object=payload.is_object()
    )
    assert {row.entitydata: row.texts for row in rows} == expected
    assert all(row.is_object == (row.texts is not None) for row in rows)


def test_token_based_parsing_matches_reference(spark, sound):
    texts = [
        '{"zero":-0,' + text.lstrip()[1:]
        for text in sound
        if plain.top_level_names(text)
    ]
    for row in evaluate(spark, texts, texts=payload.values()):
        values = plain.parse_with_lowercase_keys(row.entitydata)
        assert row.texts == {
            key: plain.value_text(value) for key, value in values.items()
        }


def test_extracts_trailing_payload_from_hash_input(spark, sound):
    rng = random.Random(3)
    texts = [
        rng.choice(["||", "|||", "|| ", "|"]).join(rng.sample(sound, 3))
        for _ in range(500)
    ]
    texts += [text[:-1] for text in texts] + ["", "{}", "||", "||{}"]
    for row in evaluate(
        spark, texts, found=message.extract_hashed_payload("entitydata")
    ):
        assert row.found == hashed_payload(row.entitydata)


def test_splits_records_at_line_breaks_and_before_markers(spark):
    rng = random.Random(4)
    fragments = ['{"entitydata":', '{\\"entitydata\\":', *"\r\n \t\x85\x0bx", "$0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(500)]
    for row in evaluate(spark, texts, pieces=records.pieces(F.col("entitydata"))):
        assert row.pieces == plain.split(row.entitydata)


def test_custom_marker_is_matched_literally(spark):
    split_col = records.pieces(F.col("entitydata"), marker="[a.] (")
    assert evaluate(spark, ["[a.] (1 a (2[a.] (3"], p=split_col)[0].p == [
        "[a.] (1 a (2",
        "[a.] (3",
    ]
