"""Reference implementations of the message-level and schema analysis jobs on the queue feed."""

import json
import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.bruteforce.data import (
    MALFORMED,
    SYSTEM_COLUMNS,
    NegativeZero,
    compact,
    group_by,
    top_level_names,
    parse,
    sha,
    value_text,
)
from tests.bruteforce.loads import RUN_ID, STARTED


def by_key(data):
    """Map each ``(entity, payload key)`` to the valid messages that contain the key."""
    pairs = ((message, key) for message in data.good for key in message.values)
    groups = group_by(pairs, lambda pair: (pair[0].entity, pair[1]))
    return {
        group: [message for message, _ in entries] for group, entries in groups.items()
    }


def parse_with_lowercase_keys_deep(text):
    return json.loads(
        text, object_pairs_hook=lambda pairs: {k.lower(): v for k, v in pairs}
    )


def parse_timestamp(text):
    try:
        if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", text, re.ASCII):
            return datetime(*map(int, re.findall(r"\d+", text)))
    except ValueError:
        pass
    return None


def stamp_messages(data):
    for m in data.feed:
        created_on = m.operationcreatedon and m.operationcreatedon.strftime(
            "%Y-%m-%dT%H:%M:%SZ"
        )
        fields = {
            "entitydata": m.entitydata,
            "entitylogicalname": m.entitylogicalname,
            "eventtype": m.eventtype,
            "message__id": m.messageid,
            "operationcreatedon": created_on,
            "primaryentityid": m.primaryentityid,
            "process__id": RUN_ID,
            "load_date": STARTED,
        }
        text = compact(
            {name: value for name, value in fields.items() if value is not None}
        )
        yield m.msg_seq, m.messageid, RUN_ID, STARTED, text


def index_messages(data):
    def sort_key(m):
        return m.entitylogicalname is not None, m.entitylogicalname or "", m.msg_seq

    ordered = enumerate(sorted(data.feed, key=sort_key), start=1)
    return [(m.msg_seq, m.entitylogicalname, index) for index, m in ordered]


def route_by_entity(data):
    for entity, messages in group_by(data.feed, lambda m: m.entity or "").items():
        name_variants = {m.entitylogicalname for m in messages} - {None}
        payload_bytes = sum(len((m.entitydata or "").encode()) for m in messages)
        yield entity, len(messages), len(name_variants), payload_bytes


def quarantine_by_rule(data):
    for m in data.feed:
        if m.messageid is None:
            yield m.msg_seq, "quarantine", "Missing message id"
        elif m.eventtype == "Delete":
            yield m.msg_seq, "quarantine", "Delete event"
        else:
            yield m.msg_seq, "kept", None


def repeated_message_ids(data):
    for message_id, messages in group_by(data.feed, lambda m: m.messageid).items():
        if message_id is not None and len(messages) > 1:
            names = (
                m.entitylogicalname and m.entitylogicalname.lower() for m in messages
            )
            contents = set(zip(names, (m.entitydata for m in messages)))
            seq_range = messages[0].msg_seq, messages[-1].msg_seq
            yield message_id, len(messages), len({m.batch_id for m in messages}), len(
                contents
            ), *seq_range


def verdict(text):
    if not (text or "").strip(" \t\r\n"):
        return "missing"
    value = parse(text)
    if value is MALFORMED:
        return "malformed"
    return "object" if isinstance(value, dict) else "not_object"


def payload_validity(data):
    return [(m.msg_seq, verdict(m.entitydata)) for m in data.feed]


def flatten_payloads(data):
    return [
        (m.msg_seq, c, m.entity, text)
        for m in data.good
        for c, text in m.columns.items()
    ]


def conform_to_table(data):
    columns = data.payload_columns("contact")
    return [
        (
            m.msg_seq,
            *(m.texts.get(c, "") for c in columns),
            sorted(set(m.texts) - set(columns)),
        )
        for m in data.good
        if m.entity == "contact"
    ]


def typed_workorders(data):
    def parse_amount(text):
        match = re.fullmatch(r"-?[0-9]{1,15}(\.[0-9]+)?", text)
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) if match else None

    def parse_minutes(text):
        return int(text) if re.fullmatch("[0-9]{1,9}", text) else None

    column_specs = {
        "totalamount": (["totalamount"], parse_amount),
        "duration_minutes": (["new_minutes", "estimatedduration"], parse_minutes),
        "priority": (
            ["priority"],
            {"1": 1, "high": 1, "2": 2, "normal": 2, "3": 3, "low": 3}.get,
        ),
        "isbillable": (["isbillable"], {"True": True, "False": False}.get),
        "windowstart": (["windowstart"], parse_timestamp),
    }
    for m in (m for m in data.good if m.entity == "workorder"):
        values, failed_columns = [], []
        for name, (keys, convert) in column_specs.items():
            raw_values = [
                m.texts[key] for key in keys if m.texts.get(key, "") not in ("", "None")
            ]
            values.append(convert(raw_values[0]) if raw_values else None)
            if raw_values and values[-1] is None:
                failed_columns.append(name)
        yield m.msg_seq, *values, sorted(failed_columns)


def workorder_product_lines(data):
    for m in (m for m in data.good if m.entity == "workorder"):
        products = parse_with_lowercase_keys_deep(m.entitydata).get("products")
        for line_no, line in enumerate(
            products if isinstance(products, list) else [products], 1
        ):
            if isinstance(line, dict):
                values = (
                    value_text(line.get(key, ""))
                    for key in ("code", "quantity", "unitprice")
                )
                yield m.msg_seq, line_no, m.primaryentityid, *values


def content_keys(data):
    for m in data.good:
        event_key = (
            m.key if m.eventtype is None else sha(f"{m.key_text}||{m.eventtype}")
        )
        yield m.msg_seq, m.key_text, m.key, event_key


def content_keys_batch_wide(data):
    for messages in group_by(data.good, lambda m: (m.batch_id, m.entity)).values():
        keys = sorted({key for m in messages for key in m.texts})
        for m in messages:
            hash_input = "||".join(
                [*(m.texts.get(key, "") for key in keys), m.entitydata]
            )
            yield m.msg_seq, len(keys), hash_input, sha(hash_input)


def dedupe_in_batch(data):
    for messages in group_by(
        data.good, lambda m: (m.batch_id, m.entity, m.entitydata)
    ).values():
        for row_number, m in enumerate(messages, start=1):
            yield m.msg_seq, m.batch_id, m.entity, row_number, messages[0].msg_seq


def dedupe_against_tables(data):
    for m in data.good:
        load_dates = [
            row["load_date"] for row in data.by_key.get((m.entity, m.key), ())
        ]
        yield m.msg_seq, m.entity, m.key, bool(load_dates), min(
            load_dates, default=None
        )


def masked_events(data):
    def lower(event):
        return event and event.lower()

    for content_key, messages in group_by(
        data.good, lambda m: (m.entity, m.key)
    ).items():
        stored_events = {
            lower(row["eventtype"]) for row in data.by_key.get(content_key, ())
        }
        retained_events = stored_events or {lower(messages[0].eventtype)}
        for event, event_messages in group_by(
            messages, lambda m: lower(m.eventtype)
        ).items():
            if event is not None and event not in retained_events:
                yield *content_key, event, len(event_messages), event_messages[
                    0
                ].msg_seq


def reformatted_duplicates(data):
    for messages in group_by(
        data.good, lambda m: (m.entity, frozenset(m.texts.items()))
    ).values():
        if (variant_count := len({m.entitydata for m in messages})) > 1:
            for m in messages:
                yield m.msg_seq, m.entity, messages[0].msg_seq, len(
                    messages
                ), variant_count


def discover_keys(data):
    totals = Counter(m.entity for m in data.good)
    for (entity, key), messages in by_key(data).items():
        null_count = sum(m.values[key] is None for m in messages)
        yield entity, key, len(messages), null_count, len(messages) / totals[entity]


def payload_shapes(data):
    for entity, messages in group_by(data.good, lambda m: m.entity).items():
        shapes = group_by(messages, lambda m: ",".join(sorted(m.values))).items()
        ranked = sorted(shapes, key=lambda shape: (-len(shape[1]), shape[1][0].msg_seq))
        for rank, (shape, matches) in enumerate(ranked, start=1):
            yield entity, shape, len(matches), matches[0].msg_seq, matches[
                -1
            ].msg_seq, rank


def nested_paths(data):
    def iter_leaf_paths(value, path, depth):
        if isinstance(value, dict) and value:
            for name, child in value.items():
                yield from iter_leaf_paths(child, f"{path}.{name}", depth + 1)
        elif isinstance(value, list) and value:
            for child in value:
                yield from iter_leaf_paths(child, f"{path}[]", depth + 1)
        elif depth:
            yield path, depth

    rows = (
        (m.entity, path, depth, m.msg_seq)
        for m in data.good
        for path, depth in iter_leaf_paths(
            parse_with_lowercase_keys_deep(m.entitydata), "$", 0
        )
    )
    for group, leaves in group_by(rows, lambda row: row[:2]).items():
        yield *group, min(row[2] for row in leaves), len(leaves), len(
            {row[3] for row in leaves}
        )


def key_collisions(data):
    raw_keys = {
        m.msg_seq: group_by(top_level_names(m.entitydata), str.lower) for m in data.good
    }
    for (entity, key), messages in by_key(data).items():
        variants_per_message = [raw_keys[m.msg_seq][key] for m in messages]
        if key in SYSTEM_COLUMNS:
            yield entity, key, "system_column", len(messages)
        if not re.fullmatch("[a-z_][a-z0-9_]*", key):
            yield entity, key, "unfit_name", len(messages)
        if len(set().union(*variants_per_message)) > 1:
            yield entity, key, "case_variants", len(messages)
        if repeated_count := sum(
            len(variants) > 1 for variants in variants_per_message
        ):
            yield entity, key, "repeated", repeated_count


JSON_KINDS = {
    NegativeZero: "integer",
    str: "string",
    int: "integer",
    float: "decimal",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def payload_type_drift(data):
    for (entity, key), messages in by_key(data).items():
        observed_types = [
            (JSON_KINDS.get(type(m.values[key])), m.msg_seq) for m in messages
        ]
        by_type = group_by(
            (pair for pair in observed_types if pair[0]), lambda pair: pair[0]
        )
        if len(by_type) > 1:
            for json_type, pairs in by_type.items():
                yield entity, key, json_type, len(pairs), pairs[0][1], pairs[-1][1]


def schema_diff(data):
    schemas = {entity: set(data.payload_columns(entity)) for entity in data.entities}
    for (batch, entity), messages in group_by(
        data.good, lambda m: (m.batch_id, m.entity)
    ).items():
        incoming = {c for m in messages for c in m.columns}
        existing = schemas.get(entity, set())
        yield batch, entity, entity in schemas, sorted(incoming - existing), sorted(
            existing - incoming
        )


def schema_history(data):
    for entity, messages in group_by(data.good, lambda m: m.entity).items():
        by_column = group_by(
            ((c, m.batch_id) for m in messages for c in m.columns), lambda pair: pair[0]
        )
        spans = sorted(
            (min(pairs)[1], column, max(pairs)[1])
            for column, pairs in by_column.items()
        )
        versions = sorted({first_batch for first_batch, _, _ in spans})
        batches = {m.batch_id for m in messages}
        for ordinal, (first_batch, column, last_batch) in enumerate(spans, start=1):
            idle_batches = sum(batch > last_batch for batch in batches)
            yield entity, column, first_batch, last_batch, versions.index(
                first_batch
            ) + 1, ordinal, idle_batches
