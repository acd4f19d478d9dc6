"""Reference implementations of the profiling and maintenance jobs on stored tables."""

import re
from collections import Counter

from tests.bruteforce.data import column_texts, group_by, parse_object, sha
from tests.bruteforce.feed import parse_timestamp

INTEGER = "-?(0|[1-9][0-9]{0,17})"
TYPE_CHECKS = {
    "boolean": lambda text: text in ("True", "False"),
    "bigint": lambda text: re.fullmatch(INTEGER, text),
    "decimal": lambda text: re.fullmatch(INTEGER + r"(\.[0-9]+)?", text),
    "date": lambda text: parse_timestamp(text + "T00:00:00Z"),
    "timestamp": parse_timestamp,
}


def columns(data):
    """Yield ``(table, column, rows)`` for every payload column."""
    for entity in data.entities:
        for column in data.payload_columns(entity):
            yield f"stored_{entity}", column, data.stored(entity)


def is_populated(value):
    return value not in (None, "", "None")


def column_profile(data):
    for table, column, rows in columns(data):
        counts = Counter(row[column] for row in rows)
        populated_rows = [row for row in rows if is_populated(row[column])]
        category_counts = counts[None], counts[""], counts["None"], len(populated_rows)
        values = {row[column] for row in populated_rows}
        max_length = max(map(len, values), default=None)
        last_load_date = max((row["load_date"] for row in populated_rows), default=None)
        yield table, column, len(rows), *category_counts, len(
            values
        ), max_length, last_load_date


def infer_column_types(data):
    for table, column, rows in columns(data):
        values = [row[column] for row in rows if is_populated(row[column])]
        mismatch_counts = {
            name: sum(not check(value) for value in values)
            for name, check in TYPE_CHECKS.items()
        }
        candidate_types = (
            pair
            for pair in mismatch_counts.items()
            if values and pair[1] * 20 <= len(values)
        )
        yield table, column, len(values), *next(candidate_types, ("string", 0))


def clear_null_tokens(data):
    for table, column, rows in columns(data):
        counts = Counter(row[column] for row in rows)
        yield table, column, counts["None"], counts["None"] + counts[""], counts[None]


def hashed_payload(text):
    suffixes = (text[match.start() + 2 :] for match in re.finditer(r"(?=\|\|)", text))
    return next(
        (suffix for suffix in suffixes if parse_object(suffix) is not None), None
    )


def rekey_stored_tables(data):
    for entity in data.entities:
        payloads = [
            (r["sha_key"], hashed_payload(r["sha_key2"])) for r in data.stored(entity)
        ]
        key_pairs = [
            (old_key, sha(f"{entity}||{payload}") if payload else "")
            for old_key, payload in payloads
        ]
        new_key_counts = Counter(new_key for _, new_key in key_pairs if new_key)
        for (old_key, new_key), row_count in Counter(key_pairs).items():
            if old_key != new_key:
                yield f"stored_{entity}", old_key, new_key, row_count, new_key_counts[
                    new_key
                ]


def verify_stored_rows(data):
    error_counts = Counter()
    for entity in data.entities:
        payload_columns = data.payload_columns(entity)
        for row in data.stored(entity):
            errors = [("hash", "")] if sha(row["sha_key2"]) != row["sha_key"] else []
            if payload := hashed_payload(row["sha_key2"]):
                expected = column_texts(payload)
                errors += [
                    ("value", c)
                    for c in payload_columns
                    if row[c] != expected.get(c, "")
                ]
            else:
                errors.append(("no_payload", ""))
            error_counts.update(
                (f"stored_{entity}", row["sha_key"], *error) for error in errors
            )
    return [(*error, row_count) for error, row_count in error_counts.items()]


def compact_stored_tables(data):
    for (entity, key), rows in data.by_key.items():
        earliest = min((row["load_date"], row["process__id"]) for row in rows)
        yield f"stored_{entity}", key, *earliest, len(rows) - 1


def rollback_unaudited_runs(data):
    audited = {row["process__id"] for row in data.rows("load_audit")}
    for table in (
        *(f"stored_{e}" for e in data.entities),
        "bad_records",
        "duplicate_records",
    ):
        run_ids = [row["process__id"] for row in data.rows(table)]
        removed = [run_id for run_id in run_ids if run_id not in audited]
        yield table, len(run_ids), len(removed), len(run_ids) - len(removed), sorted(
            set(removed)
        )


def run_history(data):
    system_tables = ("load_audit", "bad_records", "duplicate_records")
    rows = [("stored", row) for _, row in data.all_stored]
    rows += [(table, row) for table in system_tables for row in data.rows(table)]
    for run_id, run_rows in group_by(rows, lambda pair: pair[1]["process__id"]).items():
        counts = Counter(table for table, _ in run_rows)
        batch_count = len(
            {row["id"] for table, row in run_rows if table == "load_audit"}
        )
        row_counts = (
            counts["stored"],
            counts["bad_records"],
            counts["duplicate_records"],
        )
        quarantine_rate = (
            sum(row_counts[1:]) / sum(row_counts) if any(row_counts) else None
        )
        yield run_id, min(
            row["load_date"] for _, row in run_rows
        ), batch_count, batch_count > 0, *row_counts, quarantine_rate


def duplicate_lineage(data):
    def content_key(row):
        return row["entitylogicalname"].lower(), row["sha_key"]

    def load_order_key(row):
        message_id = row["message__id"]
        return (
            row["load_date"],
            row["process__id"],
            message_id is None,
            message_id or "",
        )

    for key, duplicates in group_by(
        data.rows("duplicate_records"), content_key
    ).items():
        original = min(data.by_key.get(key, ()), key=load_order_key, default={})
        run_id, message_id = original.get("process__id"), original.get("message__id")
        same_id_count = sum(
            message_id is not None and row["message__id"] == message_id
            for row in duplicates
        )
        run_count = len({row["process__id"] for row in duplicates})
        yield *key, len(duplicates), run_count, bool(
            original
        ), run_id, message_id, same_id_count


def table_inventory(data):
    system_tables = ("bad_records", "duplicate_records", "load_audit")
    for table in (*(f"stored_{entity}" for entity in data.entities), *system_tables):
        rows = data.rows(table)
        load_dates = sorted(row["load_date"] for row in rows) or [None]
        run_ids = {row["process__id"] for row in rows}
        yield table, len(data.names(table)), len(rows), len(run_ids), load_dates[
            0
        ], load_dates[-1]


def column_first_runs(data):
    for table, column, rows in columns(data):
        loads = {(row["load_date"], row["process__id"]) for row in rows if row[column]}
        first_load_date, first_run_id = min(loads, default=(None, None))
        run_count = len({run_id for _, run_id in loads})
        yield table, column, data.names(table).index(
            column
        ) + 1, first_run_id, first_load_date, run_count
