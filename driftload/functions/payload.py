"""Column expressions that extract ``entitydata`` keys and values for the all-string entity tables.

A *key* is a lowercased top-level field name; for duplicate keys, the last value is used. Functions
that read the payload parse it and return null unless it is exactly one JSON object. Pass keys as
``only`` to skip processing the others.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftload.functions import json_text
from driftload.functions.columns import cache_expression, let, struct_of
from driftload.names import (
    FALSE_TEXT,
    NULL_TEXT,
    PAYLOAD_PREFIX,
    SYSTEM_COLUMNS,
    TRUE_TEXT,
)

_LITERAL_FORMAT = json_text.LiteralFormat(NULL_TEXT, TRUE_TEXT, FALSE_TEXT)


def _payload_text() -> Column:
    return F.col("entitydata")


@cache_expression
def is_object() -> Column:
    """Check whether the payload is exactly one JSON object. Never returns null."""
    return json_text.is_object(_payload_text())


@cache_expression
def member_names() -> Column:
    """Return the top-level field names in their original case and order, including duplicates."""
    return json_text.names(_payload_text())


@cache_expression
def member_keys() -> Column:
    """Return :func:`member_names` normalized to lowercase keys."""
    return F.transform(member_names(), F.lower)


def keys() -> Column:
    """Return the distinct payload keys."""
    return F.array_distinct(member_keys())


def column_name(key: Column) -> Column:
    """Return the column name for a key, prefixed if it collides with a system column."""
    return F.when(
        key.isin(*SYSTEM_COLUMNS), F.concat(F.lit(PAYLOAD_PREFIX), key)
    ).otherwise(key)


@cache_expression
def values(*only: str, null_text: str | None = NULL_TEXT) -> Column:
    """Return a map from key to *value text*, the string representation stored in tables.

    Strings are unescaped, null and booleans become None, True and False, numbers are normalized to
    their shortest form and nested values are serialized as compact JSON.
    """
    return json_text.texts(
        _payload_text(), F.lower, only, _LITERAL_FORMAT._replace(null=null_text)
    )


def value(key: str) -> Column:
    """Return the value text for a key. The result is null only if the key is missing."""
    return values(key)[key]


@cache_expression
def column_values() -> Column:
    """Return a map from column name to value text."""
    return json_text.texts(
        _payload_text(),
        lambda name: column_name(F.lower(name)),
        spelling=_LITERAL_FORMAT,
    )


@cache_expression
def strings(*only: str) -> Column:
    """Map each requested key present in the payload to its value, or to null for non-strings."""
    return json_text.strings(_payload_text(), F.lower, only)


@cache_expression
def tagged_values(*only: str) -> Column:
    """Return a map from key to a tagged value that preserves its JSON type."""
    return json_text.parse_tagged_map(_payload_text(), F.lower, only)


@cache_expression
def nested_values(column: str) -> Column:
    """Parse a column of objects nested in :func:`tagged_values` into maps of key to value text."""
    members = json_text.members(F.col(column), F.lower)
    return F.transform_values(
        members, lambda _, member: json_text.untag(member, _LITERAL_FORMAT)
    )


@cache_expression
def leaves() -> Column:
    """Return the ``path`` (e.g. ``$.products[].code``) and ``depth`` of every leaf node.

    The payload is traversed breadth-first within its row. Nesting depth cannot exceed the number
    of opening brackets, so that count bounds the number of iterations.
    """

    def expand_level(acc: Column, _: Column) -> Column:
        children = F.flatten(F.transform(acc["open"], _children))
        next_state = let(
            children, lambda level: _split_branches_and_leaves(level, acc["leaves"])
        )
        return F.when(F.size(acc["open"]) > 0, next_state).otherwise(acc)

    def traverse(initial_state: Column) -> Column:
        nested_json = F.array_join(initial_state["open"]["value"], "")
        iterations = F.array_repeat(
            F.lit(0), F.regexp_count(nested_json, F.lit(r"[\[{]"))
        )
        return F.aggregate(iterations, initial_state, expand_level)["leaves"]

    members = _member_nodes(struct_of(path="$", depth=0), tagged_values())
    return let(
        let(members, lambda level: _split_branches_and_leaves(level, F.array())),
        traverse,
    )


def _split_branches_and_leaves(level: Column, prior_leaves: Column) -> Column:
    """Return a struct of this level's nodes left to expand and all leaves accumulated so far."""
    new_leaves = F.filter(level, lambda node: ~_has_children(node))
    return struct_of(
        open=F.filter(level, _has_children), leaves=F.concat(prior_leaves, new_leaves)
    )


def _has_children(node: Column) -> Column:
    text = node["value"]
    return text.isNotNull() & json_text.is_container(text) & (F.octet_length(text) > 2)


def _children(node: Column) -> Column:
    text = node["value"]
    elements = F.transform(
        json_text.elements(text), lambda item: _make_node(node, F.lit("[]"), item)
    )
    return F.when(text.startswith("["), elements).otherwise(
        _member_nodes(node, json_text.members(text, F.lower))
    )


def _member_nodes(parent: Column, members: Column) -> Column:
    return F.transform(
        F.map_entries(members),
        lambda member: _make_node(
            parent, F.concat(F.lit("."), member["key"]), member["value"]
        ),
    )


def _make_node(parent: Column, segment: Column, text: Column) -> Column:
    return struct_of(
        path=F.concat(parent["path"], segment), depth=parent["depth"] + 1, value=text
    )
