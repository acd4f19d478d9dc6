"""Token-based fallback parser for the rare JSON inputs that ``from_json`` rejects or misparses.

Spark has no option to allow keys over 50,000 characters or to return values nested more than 1,000
levels deep. It also parses ``-0`` as ``0`` and accepts ``+INF`` as a number. Parsing with regular
expressions and ``aggregate`` avoids these limitations, but is several times slower.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftload.functions.columns import let, struct_of

_UNLIMITED = str(2**31 - 1)

# Options that make ``from_json`` accept standard JSON of any size, as far as Spark allows.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
    "columnNameOfCorruptRecord": "corrupt",
}

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_TOKEN = _STRING + r'|[\[{]++|[\]}]++|[,:]|[^\s"\[\]{},:]++'
_ESCAPE_OR_FRACTION = r"\\|\A-?[0-9]+[.eE]"
_NONSTANDARD_INFINITY = r"\+I|-IN"


def skeleton(text: Column) -> Column:
    """Empty all strings and invalidate non-standard infinities for ``from_json`` validation."""
    return F.regexp_replace(
        F.regexp_replace(text, _STRING, '""'), _NONSTANDARD_INFINITY, "?"
    )


def compact(text: Column) -> Column:
    """Minify valid JSON: drop whitespace and unneeded escapes, and use shortest-form numbers."""

    def normalize_token(token: Column) -> Column:
        normalized = F.btrim(
            scalar(F.concat(F.lit("["), token, F.lit("]"))), F.lit("[]")
        )
        return F.when(token.rlike(_ESCAPE_OR_FRACTION), normalized).otherwise(token)

    return F.array_join(F.transform(_tokenize(text), normalize_token), "")


def scalar(text: Column) -> Column:
    """Parse one JSON value with ``from_json``, unescaping strings. Return null if invalid."""
    return F.get(
        F.from_json(
            F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON_OPTIONS
        ),
        0,
    )


def parts(container: Column) -> Column:
    """Split a compact array into elements, or a compact object into alternating keys and values."""

    def scan_token(state: Column, token: Column) -> Column:
        size = F.length(token)
        first_char = F.left(token, F.lit(1))
        depth_delta = (
            F.when(first_char.isin("[", "{"), size)
            .when(first_char.isin("]", "}"), -size)
            .otherwise(0)
        )
        depth = state["depth"] + depth_delta
        end = state["end"] + size
        is_boundary = (depth == 0) | (depth == 1) & token.isin(",", ":")
        text = F.substr(container, state["start"], end - state["start"])
        value = F.when(text.startswith('"'), scalar(text)).when(text != "null", text)
        return struct_of(
            depth=depth,
            end=end,
            start=F.when(is_boundary, end + 1).otherwise(state["start"]),
            found=F.when(
                is_boundary, F.concat(state["found"], F.array(value))
            ).otherwise(state["found"]),
        )

    initial_state = struct_of(
        depth=0, end=0, start=2, found=F.array().cast("array<string>")
    )
    return F.aggregate(_tokenize(container), initial_state, scan_token)["found"]


def parse_entries(compact_object: Column) -> Column:
    """Parse a non-empty compact object into ``key``/``value`` entries."""

    def to_entries(items: Column) -> Column:
        key_indices = F.sequence(F.lit(0), F.array_size(items) - 2, F.lit(2))
        return F.transform(
            key_indices, lambda i: struct_of(key=items[i], value=items[i + 1])
        )

    return let(parts(compact_object), to_entries)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)
