"""Jobs on raw files, and the loads."""

import json
from collections import Counter
from itertools import combinations

from tests.bruteforce.data import (
    LEADING_COLUMNS,
    SYSTEM_COLUMNS,
    field_text,
    group_by,
    parse_with_lowercase_keys,
    parse_object,
    record,
)

RUN_ID = "00000000-0000-1000-8000-000000000001"
STARTED = "2025-05-01 06:00:00"
REJECT_REASONS = {
    "envelope_bad": "JSON parsing issues audit columns",
    "unrouted": "No usable entity name",
    "payload_bad": "JSON parsing issue entity data",
}
DUPLICATE_REASONS = {
    "dup_batch": "Duplicates within the batch",
    "dup_table": "Duplicates accross the table",
}
MAIN_FIELDS = ["messageid", "entitylogicalname", "eventtype", "entitydata"]


def run(messages, known):
    """``(message, outcome)`` for one run, whose keys are then added to the set ``known``."""
    seen, judged = set(), []
    for message in messages:
        outcome = message.defect
        if not outcome:
            key = message.entity, message.key
            outcome = (
                "dup_batch"
                if key in seen
                else "dup_table" if key in known else "loaded"
            )
            seen.add(key)
        judged.append((message, outcome))
    known |= seen
    return judged


def loaded(messages, known):
    return [
        message for message, outcome in run(messages, set(known)) if outcome == "loaded"
    ]


def count_outcomes(judged):
    counts = Counter((message.entity or "", outcome) for message, outcome in judged)
    return [(*group, count) for group, count in counts.items()]


def count_by_target_table(judged):
    tables = dict.fromkeys(REJECT_REASONS, "bad_records") | dict.fromkeys(
        DUPLICATE_REASONS, "duplicate_records"
    )
    return Counter(tables.get(outcome, f"stored_{m.entity}") for m, outcome in judged)


def ingest_run(data):
    return count_outcomes(run(data.records_of(data.pending[:3]), set(data.by_key)))


def ingest_backlog(data):
    known = set(data.by_key)
    for start in range(0, len(data.pending), 3):
        batches = data.pending[start : start + 3]
        judged = run(data.records_of(batches), known)
        for batch in batches:
            counts = Counter(
                o for m, o in judged if m.batch_path == batch["batch_path"]
            )
            by_outcome = [
                counts[outcome]
                for outcome in (*REJECT_REASONS, *DUPLICATE_REASONS, "loaded")
            ]
            yield batch["batch_path"], start // 3 + 1, counts.total(), *by_outcome


def ingest_first_load(data):
    seen = {name.lower() for found in data.records for name in found.envelope}
    further = seen - {*SYSTEM_COLUMNS, *MAIN_FIELDS}
    for entity, rows in group_by(loaded(data.records, ()), lambda m: m.entity).items():
        for name in further:
            filled = sum(
                bool(field_text(parse_with_lowercase_keys(row.text).get(name)))
                for row in rows
            )
            yield f"stored_{entity}", name, "envelope", len(rows), filled
        cells = [
            {
                f"payload_{c}" if c in further else c: text
                for c, text in row.columns.items()
            }
            for row in rows
        ]
        for column in set().union(*cells):
            filled = sum(bool(row.get(column)) for row in cells)
            yield f"stored_{entity}", column, "payload", len(rows), filled


def ingest_restart(data):
    added = count_by_target_table(
        run(data.records_of(data.pending[:3]), set(data.by_key))
    )
    added["load_audit"] = len(data.pending[:3])
    given = [f"stored_{entity}" for entity in data.entities]
    given += ["bad_records", "duplicate_records", "load_audit"]
    before = {table: len(data.rows(table)) for table in given}
    return [
        (t, before.get(t, 0), before.get(t, 0) + added[t]) for t in {*before, *added}
    ]


def ingest_reload(data):
    known = set(data.by_key)
    records = data.records_of(data.rows("landing_batches"))
    return [
        (number, *row)
        for number in (1, 2)
        for row in count_outcomes(run(records, known))
    ]


def stream_ingest(data):
    fresh = [found for found in data.records if found.batch_path not in data.audited]
    return count_outcomes(
        (m, "duplicate" if o in DUPLICATE_REASONS else o)
        for m, o in run(fresh, set(data.by_key))
    )


def load_report(data):
    records = data.records_of(data.pending)
    found = count_by_target_table(run(records, set(data.by_key)))
    read = Counter(f"stored_{r.entity}" if r.entity else "bad_records" for r in records)
    tables = {*read, "bad_records", "duplicate_records"}
    return [(t, read[t], found[t], read[t] - found[t], True) for t in tables]


def audit_commit(data):
    new = [
        (b["batch_path"], str(b["modified_at"].date()), RUN_ID, STARTED)
        for b in data.pending
    ]
    return [tuple(row.values()) for row in data.rows("load_audit")] + new


def evolved_columns(data, entity, messages):
    old = data.columns(entity)
    new = sorted(
        {column for message in messages for column in message.columns} - set(old)
    )
    return old + new if old else [*LEADING_COLUMNS, *new, "sha_key", "sha_key2"]


def load_entity_table(data):
    rows = [m for m in loaded(data.good, data.by_key) if m.entity == "workorder"]
    columns = [
        c for c in evolved_columns(data, "workorder", rows) if c not in SYSTEM_COLUMNS
    ]
    return [
        (m.key, c, m.messageid, m.columns.get(c, "")) for m in rows for c in columns
    ]


def evolve_tables(data):
    appended = group_by(loaded(data.good, data.by_key), lambda m: m.entity)
    for entity in {*data.entities, *appended}:
        rows = data.stored(entity) + [
            dict.fromkeys(SYSTEM_COLUMNS, "filled")
            | {"eventtype": m.eventtype, "message__id": m.messageid}
            | {"primaryentityid": m.primaryentityid}
            | m.columns
            for m in appended[entity]
        ]
        old = data.columns(entity)
        for ordinal, column in enumerate(
            evolved_columns(data, entity, appended[entity]), start=1
        ):
            empty = sum(row.get(column, "") == "" for row in rows)
            yield f"stored_{entity}", column, ordinal, column not in old, len(
                rows
            ), empty


def publish_schemas(data):
    messages = group_by(data.good, lambda m: m.entity)
    for entity in {*data.entities, *messages}:
        columns = evolved_columns(data, entity, messages[entity])
        fields = [
            {"name": name, "type": ["string", "null"], "default": ""}
            for name in columns
        ]
        schema = {"type": "record", "name": "topLevelRecord", "fields": fields}
        yield f"stored_{entity}", columns, json.dumps(
            schema, indent=2, ensure_ascii=False
        )


def quarantine_duplicates(data):
    return [
        (
            m.file_id,
            m.record_no,
            DUPLICATE_REASONS[o],
            m.messageid,
            m.entitylogicalname,
            m.key,
            m.key_text,
        )
        for m, o in run(data.records_of(data.pending), set(data.by_key))
        if o in DUPLICATE_REASONS
    ]


def batch_listing(data):
    by_batch = group_by(data.rows("landing_files"), lambda file: file["batch_path"])
    for batch in data.rows("landing_batches"):
        path, date = batch["batch_path"], str(batch["modified_at"].date())
        sizes = [len(file["content"].encode()) for file in by_batch[path]]
        newest = max((file["modified_at"] for file in by_batch[path]), default=None)
        yield path, path.split("/")[-1], date, len(sizes), sizes.count(0), sum(
            sizes
        ), newest


def pending_batches(data):
    files = Counter(file["batch_path"] for file in data.rows("landing_files"))
    done = [b for b in data.rows("landing_batches") if b["batch_path"] in data.audited]
    for place, batch in enumerate(data.pending):
        overtaken = any(other["modified_at"] > batch["modified_at"] for other in done)
        yield batch["batch_path"], place + 1, place // 3 + 1, overtaken, files[
            batch["batch_path"]
        ]


def split_records(data):
    return [(r.file_id, r.record_no, r.batch_path, r.text) for r in data.records]


def parse_envelopes(data):
    for r in data.records:
        fields = [getattr(r, name) for name in MAIN_FIELDS]
        others = None if r.corrupt else sorted(set(r.envelope) - set(MAIN_FIELDS))
        yield r.file_id, r.record_no, *fields, others, r.text if r.corrupt else None


def envelope_schema(data):
    def type_of(value):
        if type(value) is int:
            return "bigint" if -(2**63) <= value < 2**63 else "double"
        others = {
            float: "double",
            bool: "boolean",
            list: "array",
            dict: "struct",
            str: "string",
        }
        return others[type(value)]

    fields = [
        (r.batch_path, *field) for r in data.records for field in r.envelope.items()
    ]
    for group, found in group_by(fields, lambda field: field[:2]).items():
        values = [value for *_, value in found if value is not None]
        types = set(map(type_of, values))
        mixed = "double" if types == {"bigint", "double"} else "string"
        inferred = types.pop() if len(types) == 1 else mixed
        yield *group, len(found), len(found) - len(values), inferred


def batch_overlap(data):
    good = group_by((r for r in data.records if not r.defect), lambda r: r.batch_path)
    keys = {path: {r.key for r in records} for path, records in good.items()}
    for a, b in combinations(sorted(keys), 2):
        if shared := len(keys[a] & keys[b]):
            sizes = len(keys[a]), len(keys[b])
            yield a, b, shared, *sizes, shared / min(sizes)


def group_replayable_records(data):
    rows = data.rows("bad_records")
    rejects = (record(row["entitystring"], load_date=row["load_date"]) for row in rows)
    return group_by((r for r in rejects if not r.defect), lambda r: (r.entity, r.key))


def audit_completeness(data):
    rejected = set(group_replayable_records(data))
    for r in data.records:
        content = r.entity, r.key
        if r.batch_path in data.audited and not r.defect and content not in data.by_key:
            yield r.file_id, r.record_no, r.batch_path, *content, content in rejected


def replay_bad_records(data):
    for (entity, key), copies in group_replayable_records(data).items():
        stored = len(data.by_key.get((entity, key), ()))
        first = min(copy.load_date for copy in copies)
        yield key, entity, len(copies), first, (
            "dup_table" if stored else "loaded"
        ), stored or 1


def classify_messages(data):
    return [
        (m.msg_seq, m.entity, outcome)
        for m, outcome in run(data.feed, set(data.by_key))
    ]


def resent_files(data):
    files = sorted(data.rows("landing_files"), key=lambda file: file["file_id"])
    for content, (first, *again) in group_by(
        files, lambda file: file["content"]
    ).items():
        for file in again if content else ():
            size = len(content.encode())
            yield file["file_id"], file["batch_path"], size, first["file_id"], first[
                "batch_path"
            ]


def quarantine_bad_records(data):
    """With each stamped envelope as :func:`unstamped` gives it."""
    for r in (r for r in data.records if r.defect):
        fields = {
            name: value for name, value in r.envelope.items() if value is not None
        }
        renamed = {
            "message__id" if name == "messageid" else name: v
            for name, v in fields.items()
        }
        text = r.text if r.corrupt else normalize_envelope(json.dumps(renamed))
        yield r.file_id, r.record_no, REJECT_REASONS[r.defect], r.messageid, text


def normalize_envelope(text):
    """An envelope in one spelling, without the stamp that differs from run to run."""
    fields = parse_object(text)
    if fields is None:
        return text
    return json.dumps(fields | {"process__id": "", "load_date": ""}, sort_keys=True)


def append_avro_tables(data):
    appended = group_by(loaded(data.good, data.by_key), lambda m: m.entity)
    for entity in {*data.entities, *appended}:
        columns = sorted(
            set(evolved_columns(data, entity, appended[entity])) - set(SYSTEM_COLUMNS)
        )
        rows = [
            (row["sha_key"], row["message__id"], False, row)
            for row in data.stored(entity)
        ]
        rows += [(m.key, m.messageid, True, m.columns) for m in appended[entity]]
        for *start, cells in rows:
            filled = [column for column in columns if cells.get(column)]
            empty = sum(cells.get(column, "") == "" for column in columns)
            yield f"stored_{entity}", *start, filled, [
                cells[column] for column in filled
            ], empty


def adopt_catalog_warehouse(data):
    def own_names(columns):
        return {
            {"process__id": "run_id", "load_date": "loaded_at"}.get(c, c)
            for c in columns
        }

    records = data.records_of(data.pending[:3])
    seen = {name.lower() for found in records for name in found.envelope}
    taken = own_names(SYSTEM_COLUMNS) | seen - {*SYSTEM_COLUMNS, *MAIN_FIELDS}
    appended = group_by(loaded(records, data.by_key), lambda m: f"stored_{m.entity}")
    for table, before, after in ingest_restart(data):
        is_given = (data.folder / f"{table}.parquet").exists()
        columns = own_names(data.names(table) if is_given else SYSTEM_COLUMNS)
        columns |= {
            f"payload_{k}" if k in taken else k
            for m in appended[table]
            for k in m.values
        }
        is_audit = table == "load_audit"
        place = (
            ("audit", "batch_audit")
            if is_audit
            else ("data", table.removeprefix("stored_"))
        )
        yield *place, before, after - before, after, sorted(columns)


def erased_rows(data):
    """Per deleted contact: its last message, and its rows in the contact and quarantine tables."""

    def copies(table, contact):
        rows = (row for row in data.rows(table) if contact in row["entitystring"])
        return [
            row
            for row in rows
            if record(row["entitystring"]).entity in (None, "contact")
        ]

    for (entity, contact), (*_, last) in data.instances.items():
        if entity == "contact" and contact and last.is_event("delete"):
            rows = data.stored(entity)
            stored = [
                row
                for row in rows
                if contact in (row["primaryentityid"], row.get("id"))
            ]
            yield last, stored, copies("bad_records", contact), copies(
                "duplicate_records", contact
            )


def erase_deleted_contacts(data):
    return [
        (m.primaryentityid, m.msg_seq, *map(len, rows))
        for m, *rows in erased_rows(data)
    ]
