"""Strict, schemaless JSON parsing built on ``from_json``, so that all data stays in the JVM.

This module works around four limitations of ``from_json``:

* It ignores text after the first value and returns partial results for malformed input. The text is
  therefore parsed between two *sentinels*, and accepted only if both are read back without errors.
* Read as strings, ``true`` and ``"true"`` are identical. Where that matters, a space is inserted
  after every quote first. The JSON stays valid, and each string is *tagged* by a leading space.
* The maps it returns may contain duplicate keys, which Spark's other map functions reject.
  :func:`rename_keys_keep_last` deduplicates them.
* It limits nesting depth and key length, and parses a few numbers incorrectly. Such inputs fall
  back to :mod:`driftload.functions.json_tokens`.

Parsing functions return null unless ``text`` is exactly one JSON object. ``key_mapper`` maps each
member name to its output key, and ``include_keys`` restricts the result to the given keys.
"""

import re
import secrets
from collections.abc import Callable, Collection
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftload.functions import json_tokens
from driftload.functions.columns import let, matches, replace
from driftload.functions.json_tokens import STRICT_JSON_OPTIONS

KeyMapper = Callable[[Column], Column]

_MEMBERS_SCHEMA = "map<string,string>"

# Inputs below these sizes cannot exceed from_json's nesting depth and key length limits.
_SURELY_SHALLOW_BYTES = 1_900
_LONGEST_NAME = 50_000

# Both patterns match a possible non-standard infinity; the second also matches negative zero.
_SIGNED_INFINITY = "[+-]I"
_MISREAD = r"[+-](?:I|0[\s,\]}])"

# Randomly generated so that input cannot spoof it. It never appears in results.
_SENTINEL = secrets.token_hex(8)
_SENTINEL_JSON = f'{{"seal":"{_SENTINEL}"}}'

# Unicode escape sequences for a quote and a backslash.
_UNICODE_ESCAPED_QUOTE = r"\u0022"
_UNICODE_ESCAPED_BACKSLASH = r"\u005c"

# A string can decode to "true" or "false" only if the text matches one of these. Matching each
# pattern separately is several times faster than ``contains`` or a single regex alternation.
_QUOTED_BOOLEAN_PATTERNS = ('"true"', '"false"', r"\\u00[67]")

# Matches anything that from_json can return for a non-string value.
_NON_STRING = r'(?s)[\[{"].*|true|false|-?[0-9][0-9.E-]*'

# Inside nested values, from_json writes each character above U+FFFF as an escaped surrogate pair.
_SURROGATE = r"\uD"
_SURROGATE_PAIR_OR_OTHER_TEXT = r"\\uD[89AB]..\\uD[C-F]..|\\.|[^\\]+"


class LiteralFormat(NamedTuple):
    """String representations of the JSON literals null, true and false."""

    null: str | None = None
    true: str = "true"
    false: str = "false"

    def of(self, value: Column, otherwise: Column) -> Column:
        """Format ``value`` if it is null, true or false, falling back to ``otherwise``."""
        return (
            F.when(value.isNull(), self.null)
            .when(value == "true", self.true)
            .when(value == "false", self.false)
            .otherwise(otherwise)
        )


JSON_LITERAL_FORMAT = LiteralFormat()


def identity_key(name: Column) -> Column:
    """Return the key unchanged."""
    return name


def is_value(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type. Never returns null."""
    # Only a single value is valid both as an object member's value and inside an array.
    as_member = F.concat(F.lit('{"a":'), text, F.lit("}"))
    return is_object(as_member) & is_object(
        F.concat(F.lit('{"a":['), text, F.lit("]}"))
    )


def is_object(text: Column) -> Column:
    """Check for exactly one JSON object without retaining its members. Never returns null."""
    needs_sanitizing = (F.octet_length(text) > _LONGEST_NAME) | text.rlike(
        _SIGNED_INFINITY
    )
    sanitized = F.when(needs_sanitizing, json_tokens.skeleton(text)).otherwise(text)
    return _parse_with_sentinels(sanitized, "struct<seal:string>", _is_sentinel)[
        1
    ].isNotNull()


def names(text: Column) -> Column:
    """Return the original top-level keys in source order, including duplicates."""
    return _parse_entries(text)["key"]


def parse_untyped_map(
    text: Column,
    key_mapper: KeyMapper = identity_key,
    include_keys: Collection[str] = (),
) -> Column:
    """Parse an object into a map without type information. JSON null becomes null."""
    return _entries_to_map(_parse_entries(text), key_mapper, include_keys)


def texts(
    text: Column,
    key_mapper: KeyMapper = identity_key,
    include_keys: Collection[str] = (),
    spelling: LiteralFormat = JSON_LITERAL_FORMAT,
) -> Column:
    """Parse an object into a map of unescaped strings, shortest-form numbers and compact JSON.

    Most objects are parsed once. An object is reparsed with tags only if it has a value that needs
    reformatting and is indistinguishable from a string.
    """

    def is_ambiguous(value: Column) -> Column:
        has_surrogates = is_container(value) & value.contains(_SURROGATE)
        if spelling == JSON_LITERAL_FORMAT:
            return has_surrogates
        may_be_quoted = reduce(or_, map(text.rlike, _QUOTED_BOOLEAN_PATTERNS))
        return F.when(value.isin("true", "false"), may_be_quoted).otherwise(
            has_surrogates
        )

    def format_values(parsed: Column) -> Column:
        needs_reparse = parsed.isNull() | F.exists(F.map_values(parsed), is_ambiguous)
        if spelling != JSON_LITERAL_FORMAT:
            parsed = F.transform_values(
                parsed, lambda _, value: spelling.of(value, otherwise=value)
            )
        tagged_map = parse_tagged_map(text, key_mapper, include_keys)
        reparsed = F.transform_values(
            tagged_map, lambda _, value: untag(value, spelling)
        )
        return F.when(needs_reparse, reparsed).otherwise(parsed)

    return let(
        _entries_to_map(_parse_entries_native(text), key_mapper, include_keys),
        format_values,
    )


def strings(
    text: Column,
    key_mapper: KeyMapper = identity_key,
    include_keys: Collection[str] = (),
) -> Column:
    """Parse an object into a map, replacing non-string values with null."""

    def nullify_non_strings(parsed: Column) -> Column:
        may_have_non_strings = F.exists(
            F.map_values(parsed), lambda value: matches(value, _NON_STRING)
        )
        needs_reparse = parsed.isNull() | may_have_non_strings
        reparsed = F.transform_values(
            parse_tagged_map(text, key_mapper, include_keys),
            lambda _, value: string(value),
        )
        return F.when(needs_reparse, reparsed).otherwise(parsed)

    return let(
        _entries_to_map(_parse_entries_native(text), key_mapper, include_keys),
        nullify_non_strings,
    )


def parse_tagged_map(
    text: Column,
    key_mapper: KeyMapper = identity_key,
    include_keys: Collection[str] = (),
) -> Column:
    """Parse an object into a map of tagged values. JSON null becomes null.

    Read a tagged value with :func:`kind`, :func:`string`, :func:`untag`, :func:`to_json`,
    :func:`elements` or :func:`members`.
    """
    # Escaped quotes also need the tag space, so convert Unicode-escaped ones to the short form.
    normalized = replace(
        replace(text, r"\\", _UNICODE_ESCAPED_BACKSLASH), _UNICODE_ESCAPED_QUOTE, r"\""
    )
    text = F.when(text.rlike(re.escape(_UNICODE_ESCAPED_QUOTE)), normalized).otherwise(
        text
    )
    entries = let(replace(text, '"', '" '), _parse_entries)
    return _entries_to_map(
        entries, lambda name: key_mapper(_string_body(name)), include_keys
    )


def is_container(value: Column) -> Column:
    """Check whether a tagged value is an array or an object."""
    return value.startswith("{") | value.startswith("[")


def kind(value: Column) -> Column:
    """Return a tagged value's type: string, integer, decimal, boolean, array or object."""
    return (
        F.when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(matches(value, "-?[0-9]+"), "integer")
        .when(value.isNotNull(), "decimal")
    )


def string(value: Column) -> Column:
    """Return the contents of a tagged string, or null for any other type."""
    return F.when(value.startswith(" "), _string_body(value))


def untag(value: Column, spelling: LiteralFormat = JSON_LITERAL_FORMAT) -> Column:
    """Convert a tagged value to the format returned by :func:`texts`."""
    compact_json = _join_surrogates(_strip_inner_tags(value))
    return spelling.of(value, otherwise=F.coalesce(string(value), compact_json))


def to_json(value: Column) -> Column:
    """Serialize a tagged value to JSON, preserving its type. Null stays null."""
    return F.when(value.startswith(" "), quote(_string_body(value))).otherwise(
        _strip_inner_tags(value)
    )


def quote(text: Column) -> Column:
    """Encode text as a JSON string."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def elements(tagged_array: Column) -> Column:
    """Parse a tagged array into its tagged elements."""
    return F.coalesce(
        _try_from_json(tagged_array, "array<string>"), json_tokens.parts(tagged_array)
    )


def members(tagged_object: Column, key_mapper: KeyMapper = identity_key) -> Column:
    """Parse a tagged object into a map of tagged values."""
    native_entries = F.map_entries(_try_from_json(tagged_object, _MEMBERS_SCHEMA))
    entries = F.coalesce(native_entries, json_tokens.parse_entries(tagged_object))
    return _entries_to_map(entries, lambda name: key_mapper(_string_body(name)))


def has_duplicates(array: Column) -> Column:
    """Check whether an array contains duplicate elements."""
    return F.size(F.array_distinct(array)) != F.size(array)


def rename_keys_keep_last(map_col: Column, key_mapper: KeyMapper) -> Column:
    """Rename a map's keys, keeping the last entry for any resulting duplicate key."""
    return _entries_to_map(F.map_entries(map_col), key_mapper)


def _entries_to_map(
    entries: Column, key_mapper: KeyMapper, include_keys: Collection[str] = ()
) -> Column:
    def build_map(keys: Column, values: Column) -> Column:
        def is_last_occurrence(_: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(keys, index + 2, F.size(keys)), F.get(keys, index)
            )

        deduped = F.map_from_entries(
            F.filter(F.arrays_zip(keys, values), is_last_occurrence)
        )
        return F.when(has_duplicates(keys), deduped).otherwise(
            F.map_from_arrays(keys, values)
        )

    def rename_keys(pairs: Column) -> Column:
        return let(
            F.transform(pairs["key"], key_mapper),
            lambda keys: build_map(keys, pairs["value"]),
        )

    if include_keys:
        entries = F.filter(
            entries, lambda entry: key_mapper(entry["key"]).isin(*include_keys)
        )
    return let(entries, rename_keys)


def _parse_entries(text: Column) -> Column:
    """Parse text into ``key``/``value`` entries. Return null unless it is exactly one object."""
    may_need_fallback = (F.octet_length(text) > _SURELY_SHALLOW_BYTES) | text.rlike(
        _MISREAD
    )
    fallback_entries = let(json_tokens.compact(text), json_tokens.parse_entries)
    return F.coalesce(
        _parse_entries_native(text),
        F.when(may_need_fallback & is_object(text), fallback_entries),
    )


def _parse_entries_native(text: Column) -> Column:
    """Like :func:`_parse_entries`, but also return null for objects that from_json mishandles."""
    return F.when(
        ~text.rlike(_MISREAD),
        F.map_entries(_parse_with_sentinels(text, _MEMBERS_SCHEMA, _is_sentinel)[1]),
    )


def _try_from_json(valid_json: Column, data_type: str) -> Column:
    """Parse valid JSON as ``data_type``, or return null if it exceeds the limits of from_json."""
    wrapped = F.concat(F.lit('{"value":'), valid_json, F.lit("}"))
    parsed = F.from_json(
        wrapped, f"value {data_type}, corrupt string", STRICT_JSON_OPTIONS
    )
    return let(
        parsed, lambda result: F.when(result["corrupt"].isNull(), result["value"])
    )


def _is_sentinel(item: Column) -> Column:
    return item["seal"] == _SENTINEL


def _parse_with_sentinels(
    text: Column, item_type: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Return ``[sentinel, value, sentinel]`` if the text is one ``item_type`` value, else null."""

    def validate_items(parsed: Column) -> Column:
        items = parsed["items"]
        has_sentinels = (
            (F.size(items) == 3)
            & is_sentinel(F.get(items, 0))
            & is_sentinel(F.get(items, 2))
        )
        return F.when(parsed["corrupt"].isNull() & has_sentinels, items)

    wrapped = F.concat(
        F.lit(f'{{"items":[{_SENTINEL_JSON},'), text, F.lit(f",{_SENTINEL_JSON}]}}")
    )
    return let(
        F.from_json(
            wrapped, f"items array<{item_type}>, corrupt string", STRICT_JSON_OPTIONS
        ),
        validate_items,
    )


def _string_body(value: Column) -> Column:
    return F.substr(_strip_inner_tags(value), F.lit(2))


def _strip_inner_tags(value: Column) -> Column:
    return replace(value, '" ', '"')


def _join_surrogates(compact_json: Column) -> Column:
    def unescape(token: Column) -> Column:
        character = F.decode(F.unhex(replace(token, r"\u", "")), "UTF-16BE")
        return F.when(token.startswith(_SURROGATE), character).otherwise(token)

    tokens = F.regexp_extract_all(compact_json, F.lit(_SURROGATE_PAIR_OR_OTHER_TEXT), 0)
    return F.array_join(F.transform(tokens, unescape), "")
