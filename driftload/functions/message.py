"""Column expressions for a message's entity, content key, change timestamp and event type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftload import names
from driftload.functions import json_text
from driftload.functions.columns import cache_expression, let, matches

# The separator between hash input fields, and a regex matching it where a payload may follow.
KEY_SEPARATOR = "||"
_SEPARATOR_BEFORE_OBJECT = r"\|\|(?=[ \t\r\n]*\{)"


@cache_expression
def entity() -> Column:
    """Return the message's normalized entity name, or null if it is missing or invalid."""
    return normalize_entity_name(F.col("entitylogicalname"))


def normalize_entity_name(name: Column) -> Column:
    """Lowercase the name, or return null if it is not safe for table names and paths."""
    return F.when(matches(F.lower(name), "[a-z0-9_]+"), F.lower(name))


def entity_folder(name: Column) -> Column:
    """Return an entity's folder name, shortened as in :func:`driftload.names.shorten_name`."""
    shortened = F.concat(
        F.left(name, F.lit(names.KEPT_CHARACTERS)), F.lit("_"), digest(name)
    )
    return F.when(F.length(name) > names.LONGEST_NAME, shortened).otherwise(name)


def changed_at() -> Column:
    """Return the change timestamp, falling back to the message's enqueue time."""
    return F.coalesce("operationcreatedon", "enqueued_at")


def is_event(event_type: str) -> Column:
    """Check whether the lowercased event type equals ``event_type``. Never returns null."""
    return F.lower("eventtype").eqNullSafe(event_type)


def key_text(*parts: Column | str) -> Column:
    """Build the hash input for a key. Null parts and their separators are skipped."""
    return F.concat_ws(KEY_SEPARATOR, *parts)


def digest(text: Column | str) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return F.sha2(text, 256)


def fingerprint(text: Column | str) -> Column:
    """Return a 32-byte binary digest to shuffle in place of a long string."""
    return F.unhex(digest(text))


def content_key() -> Column:
    """Hash the entity and raw payload. The key is independent of other messages and batches."""
    return digest(key_text("entity", "entitydata"))


@cache_expression
def extract_hashed_payload(column: str) -> Column:
    """Extract the raw payload from the end of a hash input, or return null if it is malformed.

    Values may also contain the separator, so every possible object start is tried, and the longest
    suffix that is exactly one JSON object is returned.
    """

    def find_longest_object(segments: Column) -> Column:
        def try_suffix(acc: Column, start: Column) -> Column:
            suffix = F.array_join(
                F.slice(segments, start, F.size(segments)), KEY_SEPARATOR
            )
            return F.coalesce(
                acc, let(suffix, lambda text: F.when(json_text.is_object(text), text))
            )

        start_positions = F.when(
            F.size(segments) > 1, F.sequence(F.lit(2), F.size(segments))
        )
        return F.aggregate(start_positions, F.lit(None).cast("string"), try_suffix)

    return let(F.split(column, _SEPARATOR_BEFORE_OBJECT), find_longest_object)


def version(text: Column) -> Column:
    """Parse a version number of 1 to 18 digits. Return null for any other text."""
    return F.when(matches(text, "[0-9]{1,18}"), text.try_cast("bigint"))
