"""Warehouse naming conventions: table names, column names, outcomes and quarantine reasons."""

import hashlib

# Marks the start of each message in a raw file.
RECORD_MARKER = '{"entitydata":'

# Envelope fields common to all producers. Any other field is passed through as a column.
STANDARD_ENVELOPE_FIELDS = (
    "entitydata",
    "entitylogicalname",
    "eventtype",
    "messageid",
    "operationcreatedon",
    "primaryentityid",
)

# System columns of an entity table, in schema order. Payload columns precede the two key columns.
ENVELOPE_COLUMNS = (
    "entitylogicalname",
    "eventtype",
    "message__id",
    "operationcreatedon",
    "primaryentityid",
)
STAMP_COLUMNS = ("process__id", "load_date")
KEY_COLUMNS = ("sha_key", "sha_key2")
SYSTEM_COLUMNS = ENVELOPE_COLUMNS + STAMP_COLUMNS + KEY_COLUMNS

# Prefixes added to payload keys and envelope fields to avoid column name collisions.
PAYLOAD_PREFIX = "payload_"
ENVELOPE_PREFIX = "envelope_"

# Overflow column for the values of fields that exceed a table's column limit.
SURPLUS = "surplus"

# Maximum name length that is safe for folders and catalogs, and the prefix kept when truncating.
LONGEST_NAME, KEPT_CHARACTERS = 100, 36

# Representations of JSON null, true and false in the all-string tables.
NULL_TEXT = "None"
TRUE_TEXT = "True"
FALSE_TEXT = "False"

# Table names, and the columns of the fixed-schema tables.
ENTITY_TABLE_PREFIX = "stored_"
BAD_RECORDS = "bad_records"
DUPLICATE_RECORDS = "duplicate_records"
LOAD_AUDIT = "load_audit"
LOAD_REPORT = "load_report"
BOOKKEEPING_TABLES = (BAD_RECORDS, DUPLICATE_RECORDS, LOAD_AUDIT, LOAD_REPORT)
BAD_RECORD_COLUMNS = ("entitystring", "process__id", "load_date", "reason")
DUPLICATE_COLUMNS = (
    BAD_RECORD_COLUMNS + ("message__id", "entitylogicalname") + KEY_COLUMNS
)
AUDIT_COLUMNS = ("id", "date_", "process__id", "load_date")

# Possible outcomes for a message in a run, in order of precedence.
ENVELOPE_BAD = "envelope_bad"
UNROUTED = "unrouted"
PAYLOAD_BAD = "payload_bad"
DUP_BATCH = "dup_batch"
DUP_TABLE = "dup_table"
LOADED = "loaded"
OUTCOMES = (ENVELOPE_BAD, UNROUTED, PAYLOAD_BAD, DUP_BATCH, DUP_TABLE, LOADED)

# Reasons stored with quarantined messages. The spelling must match existing warehouses exactly.
REASONS = {
    ENVELOPE_BAD: "JSON parsing issues audit columns",
    UNROUTED: "No usable entity name",
    PAYLOAD_BAD: "JSON parsing issue entity data",
    DUP_BATCH: "Duplicates within the batch",
    DUP_TABLE: "Duplicates accross the table",
}


def entity_table_name(entity: str) -> str:
    """Return the name of the table that stores an entity's messages."""
    return ENTITY_TABLE_PREFIX + entity


def entity_from_table_name(table: str) -> str | None:
    """Return the entity name for an entity table, or None for any other table."""
    return (
        table[len(ENTITY_TABLE_PREFIX) :]
        if table.startswith(ENTITY_TABLE_PREFIX)
        else None
    )


def shorten_name(name: str) -> str:
    """Truncate a name and append its SHA-256 if it is too long for a folder name.

    A shortened name is one character longer than ``LONGEST_NAME``, so it cannot collide with a name
    that is returned unchanged.
    """
    if len(name) <= LONGEST_NAME:
        return name
    return f"{name[:KEPT_CHARACTERS]}_{hashlib.sha256(name.encode()).hexdigest()}"


def is_shortened(stored_name: str) -> bool:
    """Return whether a stored name was shortened by :func:`shorten_name`."""
    return len(stored_name) > LONGEST_NAME
