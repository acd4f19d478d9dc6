"""General helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import lru_cache, wraps
from typing import ParamSpec

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Arguments = ParamSpec("Arguments")


def cache_expression(build: Callable[Arguments, Column]) -> Callable[Arguments, Column]:
    """Memoize an expression builder per SparkContext. Its arguments must be hashable.

    Building a large expression takes thousands of calls into the JVM.
    """

    @lru_cache
    def build_cached(_: SparkContext, *args, **kwargs) -> Column:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Column:
        return build_cached(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` uses it.

    Spark does no subexpression elimination inside lambdas. Aggregating an empty array binds the
    initial value to a variable and, unlike ``transform``, does not copy the result.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches the regex. Unlike ``$``, rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def replace(text: Column, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` with ``new``, treating both as literal strings."""
    return F.replace(text, F.lit(old), F.lit(new))


def sort_hash(keys: Sequence[str]) -> Column:
    """Return a hash to prepend to grouping or window keys whose values share a common prefix.

    Spark sorts on an eight-byte prefix of the first key and compares full rows only on a tie.
    """
    return F.xxhash64(F.lit(0), *keys)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def struct_of(**fields: Column | str | int) -> Column:
    """Build a struct from columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def collection_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal from one JSON string rather than element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def string_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal, which may be empty."""
    return collection_literal(list(values), "array<string>")


def string_map(mapping: Mapping[str, str]) -> Column:
    """Build a ``map<string,string>`` literal, which may be empty."""
    return collection_literal(dict(mapping), "map<string,string>")


def column_array(columns: Iterable[str]) -> Column:
    """Combine string columns into an array, which may be empty."""
    return F.array(*map(quote_identifier, columns)).cast("array<string>")


def column_map(columns: Sequence[str]) -> Column:
    """Combine string columns into a map from column name to value."""
    return F.map_from_arrays(string_array(columns), column_array(columns))


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
