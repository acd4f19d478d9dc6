"""Diagnose malformed JSON objects and recover data from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftload.functions import json_text, json_tokens
from driftload.functions.columns import let, replace, struct_of

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_TOKEN = rf'(?s)"{_STRING_BODY}"?|[\[\]{{}},]|[^"\[\]{{}},]+'
_ESCAPE_OR_STRAY_BACKSLASH = r'(\\(?:["\\/bfnrt]|u\p{XDigit}{4}))|(\\)'

# (pattern, mask) pairs for parts that vary between instances of an error: objects, ids, whitespace.
_MASKS = ((r"(?s)\{.*", "{...}"), (r"\b\w*\d[\w.:-]*", "#"), (r"\s+", " "))


def outline(text: Column) -> Column:
    """Scan the leading array or object and return ``struct<length, depth, members_end, closed>``.

    ``length`` is the position of the closing bracket if ``closed``, otherwise the end of the text.
    ``members_end`` is the end position of the last top-level member followed by a comma.
    """

    def scan_token(state: Column, token: Column) -> Column:
        is_top_level = state["depth"] == 1
        is_closing = token.isin("}", "]")
        ends_member = is_top_level & (token == ",")
        next_state = struct_of(
            length=state["length"] + F.length(token),
            depth=state["depth"]
            + token.isin("{", "[").cast("int")
            - is_closing.cast("int"),
            members_end=F.when(ends_member, state["length"]).otherwise(
                state["members_end"]
            ),
            closed=is_top_level & is_closing,
        )
        return F.when(state["closed"], state).otherwise(next_state)

    initial_state = struct_of(length=0, depth=0, members_end=1, closed=False)
    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_TOKEN), 0), initial_state, scan_token
    )


def repair_escapes(text: Column) -> Column:
    """Escape every backslash that does not start a valid JSON escape sequence."""
    return F.regexp_replace(text, _ESCAPE_OR_STRAY_BACKSLASH, "$1$2$2")


def finding(cause: str, evidence: Column | str = "") -> Column:
    """Build a diagnostic struct with the error ``cause`` and the offending text as ``evidence``."""
    return struct_of(cause=cause, evidence=evidence)


def diagnose(text: Column) -> Column:
    """Return a :func:`finding` explaining why the text is not exactly one JSON object."""

    def diagnose_structure(structure: Column) -> Column:
        head = F.left(text, structure["length"])
        tail = F.substr(text, structure["length"] + 1)
        return (
            F.when(~structure["closed"], finding("cut_off"))
            .when(json_text.is_object(head), finding("trailing_text", tail))
            .when(repair_escapes(text) != text, finding("bad_escape"))
            .otherwise(finding("bad_syntax"))
        )

    has_unescaped_payload = _starts_with_pattern(
        text, r'.*"entitydata"\s*:\s*"\s*\{\s*"(?![,}])'
    )
    return (
        F.when(text.isNull() | _starts_with_pattern(text, "$"), finding("missing"))
        .when(_starts_with_pattern(text, r'"\s*\{'), finding("double_encoded"))
        .when(_starts_with_pattern(text, r"\[\s*\{"), finding("wrapped_in_array"))
        .when(json_text.is_value(text), finding("not_object", text))
        .when(~_starts_with_pattern(text, r"[\[{]"), finding("not_json", text))
        .when(has_unescaped_payload, finding("unescaped_payload"))
        .when(_starts_with_pattern(text, r"\{\s*'"), finding("single_quotes"))
        .otherwise(let(outline(text), diagnose_structure))
    )


def mask_variable_parts(text: Column) -> Column:
    """Mask objects, ids and numbers so that similar errors produce the same text."""
    for pattern, mask in _MASKS:
        text = F.regexp_replace(text, pattern, mask)
    return F.trim(text)


def unquote(text: Column) -> Column:
    """Decode a leading JSON string, even if truncated. Return any other text unchanged.

    A quoted but unescaped object is not treated as a string: the producer failed to escape it.
    """
    body = F.regexp_extract(repair_escapes(text), f'(?s)"({_STRING_BODY})', 1)
    return F.when(
        _starts_with_pattern(text, r'"(?!\s*\{\s*")'), _unescape(body)
    ).otherwise(text)


def extract_text_after_key(record: Column, key: str) -> Column:
    """Extract the rest of a malformed record from the string, array or object value of ``key``."""
    return F.regexp_extract(record, rf'(?s)"{key}"\s*:\s*(["\[{{].*)', 1)


def extract_string_field(record: Column, key: str) -> Column:
    """Extract the last complete string value of ``key`` from a malformed record, or null."""
    bodies = F.regexp_extract_all(
        record, F.lit(rf'(?s)"{key}"\s*:\s*"({_STRING_BODY})"'), 1
    )
    return _unescape(F.try_element_at(bodies, F.lit(-1)))


def extract_object_text(text: Column) -> Column:
    """Extract the text starting at the first opening brace and fix invalid quotes and escapes."""

    def repair_quotes(fragment: Column) -> Column:
        return F.when(
            _starts_with_pattern(fragment, r"\{\s*'"), replace(fragment, "'", '"')
        ).otherwise(fragment)

    return repair_escapes(let(F.regexp_extract(text, r"(?s)\{.*", 0), repair_quotes))


def recover_json_object(text: Column, text_outline: Column) -> Column:
    """Recover the most complete JSON object from :func:`extract_object_text` output, or null.

    A trailing number is discarded because it may be truncated.
    """
    candidates = F.array(
        F.left(text, text_outline["length"]),
        F.when(~text.rlike(r"[0-9]\s*$"), F.concat(text, F.lit("}"))),
        F.concat(F.left(text, text_outline["members_end"]), F.lit("}")),
    )
    return F.get(F.filter(candidates, json_text.is_object), 0)


def _starts_with_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(r"(?s)^\s*" + pattern)


def _unescape(body: Column) -> Column:
    return json_tokens.scalar(F.concat(F.lit('"'), body, F.lit('"')))
