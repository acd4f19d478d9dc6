"""In-memory snapshot data and helpers shared by the brute-force reference implementations."""

import hashlib
import json
import re
from collections import defaultdict
from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq

LEADING_COLUMNS = [
    "entitylogicalname",
    "eventtype",
    "message__id",
    "operationcreatedon",
    "primaryentityid",
    "process__id",
    "load_date",
]
SYSTEM_COLUMNS = [*LEADING_COLUMNS, "sha_key", "sha_key2"]
MALFORMED = object()


class NegativeZero(int):
    """The JSON integer ``-0``, whose sign a plain ``int`` would lose when converted to a string."""

    def __str__(self):
        return "-0"


def loads(text):
    return json.loads(
        text, parse_int=lambda token: NegativeZero() if token == "-0" else int(token)
    )


def parse(text):
    try:
        return loads(text)
    except (TypeError, ValueError):
        return MALFORMED


def parse_object(text):
    value = parse(text)
    return value if isinstance(value, dict) else None


def top_level_names(text):
    """Return the top-level keys of a JSON object in source order, including duplicates."""
    return [name for name, _ in json.loads(text, object_pairs_hook=list)]


def parse_with_lowercase_keys(text):
    """Parse a JSON object and lowercase its top-level keys, keeping the last value on collision."""
    values = loads(text)
    return {name.lower(): values[name] for name in top_level_names(text)}


def compact(value):
    text = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return re.sub(
        r"\\(?:u(00..)|.)", lambda m: rf"\u{m[1].upper()}" if m[1] else m[0], text
    )


def value_text(value):
    return compact(value) if isinstance(value, (dict, list)) else str(value)


def field_text(value):
    return value if value is None or isinstance(value, str) else compact(value)


def key_to_column(key):
    return f"payload_{key}" if key in SYSTEM_COLUMNS else key


def column_texts(text):
    values = loads(text)
    return {
        key_to_column(name.lower()): value_text(values[name])
        for name in top_level_names(text)
    }


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def normalize_entity_name(name):
    return name.lower() if name and re.fullmatch("[a-z0-9_]+", name.lower()) else None


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


class Message(SimpleNamespace):
    """A queue feed row or a record parsed from a landing file."""

    corrupt = False

    @cached_property
    def entity(self):
        return normalize_entity_name(self.entitylogicalname)

    @cached_property
    def is_object(self):
        return parse_object(self.entitydata) is not None

    @property
    def defect(self):
        if self.corrupt:
            return "envelope_bad"
        if not self.entity:
            return "unrouted"
        return None if self.is_object else "payload_bad"

    @cached_property
    def values(self):
        return parse_with_lowercase_keys(self.entitydata)

    @cached_property
    def texts(self):
        return {key: value_text(value) for key, value in self.values.items()}

    @cached_property
    def columns(self):
        return column_texts(self.entitydata)

    @property
    def key_text(self):
        return f"{self.entity}||{self.entitydata}"

    @cached_property
    def key(self):
        return sha(self.key_text)

    @property
    def changed_at(self):
        return self.operationcreatedon or self.enqueued_at

    @property
    def order(self):
        return self.changed_at, self.msg_seq

    def is_event(self, event_type):
        return (self.eventtype or "").lower() == event_type

    def string(self, key):
        value = self.values.get(key)
        return value if isinstance(value, str) else None


def record(text, **metadata):
    envelope = parse_object(text)
    fields = ("entitydata", "entitylogicalname", "eventtype", "messageid")
    texts = {name: field_text((envelope or {}).get(name)) for name in fields}
    return Message(
        text=text,
        envelope=envelope or {},
        corrupt=envelope is None,
        **texts,
        **metadata,
    )


def split(content):
    chunks = re.split(r'[\r\n]|(?=\{"entitydata":)', content)
    return [chunk for chunk in chunks if chunk.strip(" \t")]


class SnapshotData:
    """The tables of a snapshot folder, lazily loaded as lists of dicts."""

    def __init__(self, folder):
        self.folder = Path(folder)
        self.entities = sorted(
            path.stem[7:] for path in self.folder.glob("stored_*.parquet")
        )
        self._tables = {}

    def rows(self, table):
        if table not in self._tables:
            self._tables[table] = pq.read_table(
                self.folder / f"{table}.parquet"
            ).to_pylist()
        return self._tables[table]

    def stored(self, entity):
        return self.rows(f"stored_{entity}") if entity in self.entities else []

    def names(self, table):
        return pq.read_schema(self.folder / f"{table}.parquet").names

    def columns(self, entity):
        return self.names(f"stored_{entity}") if entity in self.entities else []

    def payload_columns(self, entity):
        return [
            column for column in self.columns(entity) if column not in SYSTEM_COLUMNS
        ]

    @cached_property
    def all_stored(self):
        return [
            (entity, row) for entity in self.entities for row in self.stored(entity)
        ]

    @cached_property
    def by_key(self):
        """Stored rows grouped by ``(entity, sha_key)``."""
        groups = group_by(self.all_stored, lambda pair: (pair[0], pair[1]["sha_key"]))
        return {key: [row for _, row in pairs] for key, pairs in groups.items()}

    @cached_property
    def feed(self):
        messages = (Message(**row) for row in self.rows("crm_messages"))
        return sorted(messages, key=lambda m: m.msg_seq)

    @cached_property
    def good(self):
        return [message for message in self.feed if not message.defect]

    @cached_property
    def instances(self):
        """Valid messages grouped by ``(entity, id)``, ordered by change time and sequence."""
        with_id = (
            message for message in self.good if message.primaryentityid is not None
        )
        ordered = sorted(with_id, key=lambda m: m.order)
        return group_by(ordered, lambda m: (m.entity, m.primaryentityid))

    @cached_property
    def records(self):
        return [
            record(
                text,
                file_id=file["file_id"],
                record_no=number,
                batch_path=file["batch_path"],
            )
            for file in sorted(
                self.rows("landing_files"), key=lambda file: file["file_id"]
            )
            for number, text in enumerate(split(file["content"]), start=1)
        ]

    def records_of(self, batches):
        paths = {batch["batch_path"] for batch in batches}
        return [r for r in self.records if r.batch_path in paths]

    @cached_property
    def audited(self):
        return {row["id"] for row in self.rows("load_audit")}

    @cached_property
    def pending(self):
        unaudited = (
            b
            for b in self.rows("landing_batches")
            if b["batch_path"] not in self.audited
        )
        return sorted(
            unaudited, key=lambda batch: (batch["modified_at"], batch["batch_path"])
        )
