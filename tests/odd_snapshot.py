"""Generate a small snapshot with a high proportion of edge-case rows.

All names, IDs and corrupt text here are synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.bruteforce.data import (
    LEADING_COLUMNS,
    column_texts,
    normalize_entity_name,
    parse_object,
    sha,
)

# The night of the spring-forward DST transition in the test session's time zone.
START = datetime(2025, 3, 9, 0, 30)

INVALID_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "oops",
    "5",
    "null",
    "true",
    '"{\\"id\\":1}"',
    "[1]",
    '[{"id":1}]',
    '{"id":',
    '{"id":"cut',
    "{'id':1}",
    '{"id":1,}',
    '{"id":01}',
    '{"id":1} trailing',
    '{"id":1}]',
    '{"id":1}}',
    '{"id":1},{"id":2}',
    '{"id":1},{"seal":"0"}]',
    '{"id":"\\q"}',
    '{"id":"raw\ttab"}',
    '\ufeff{"id":1}',
]
EDGE_CASE_PAYLOADS = [
    "{}",
    ' \n{ "id" : 1 }\r\n',
    '{"Id":1,"id":2,"ID":null,"name":"a","name":"b"}',
    '{"name":"x","Name":"y","name":"z"}',
    '{"a":true,"b":"true","c":"fals\\u0065","d":false,"e":"None","f":""}',
    '{"n":1.50,"m":2.00,"big":123456789012345678901234567890,"e":1e2,"neg":-0.25}',
    '{"sha_key":"k","Load_Date":null,"payload_sha_key":"later","eventtype":"own"}',
    '{"Größe":1,"site code":2,"a.b":3,"`tick`":4,"2nd":5,"a,b":6,"it\'s":7,"${env:HOME}":8}',
    '{"a":{"b":3,"C":[],"d":{}},"a.b":4,"list":[[1,2],[{"X":null}]],"say \\" ":"{\\"no\\":1}"}',
    '{"note":"a||{}","more":"x||{\\"k\\":1}","tool":["\\ud83d\\udd27","\\\\uD83D\\\\uDD27"]}',
    '{"text":"line\\nbreak \\"q\\" \\u2028 \\u001f é 🔧","depth":7,"seal":[1]}',
    '{"deep":' + '{"d":[' * 30 + "1" + "]}" * 30 + "}",
    '{"":1," ":2,"*":3,"_metadata":4,"cells":5,"value":6,"row":7,"entity":8,"table_name":9}',
    '{"ſ":1,"s":2,"ΟΔΟΣ":3,"οδοσ":4,"İ":5,"ı":6,"i":7,"a\\nb":8}',
    '{"corrupt":"x","items":[1],"q\\u0022 x":"\\u0022 ","b\\\\":"\\\\u0022","payload_depth":-0}',
    '{"versionnumber":"999999999999999999","masterid":true,"serviceaccount":"[a0","name":{}}',
    '{"name":"a","id":1}',
    '{"ID": 1, "name": "\\u0061"}',
]
VALUES = {
    "name": ['"Ada"', '"Bo"', "null", "true", '"true"', '["🔧"]'],
    "city": ['"Pav"', '"Sana"', '""', '" None"'],
    "totalamount": [
        "1.005",
        "-2.675",
        "10",
        '"3.10"',
        '"1,5"',
        "null",
        '"1234567890123456"',
    ],
    "new_minutes": ["30", '""', "null", '"x"', "1234567890"],
    "estimatedduration": ["45", '"007"', "-1", '"12\\n"'],
    "priority": ["1", '"low"', '"High"', "2.0", "null"],
    "isbillable": ["true", "false", '"true"', '"False"', "0"],
    "windowstart": [
        '"2025-03-09T02:15:00Z"',
        '"2025-02-30T00:00:00Z"',
        '"2025-03-09T24:00:00Z"',
    ],
    "birthdate": ['"1990-02-28"', '"2000-02-29"', '"1582-10-10"'],
    "products": [
        '[{"code":"P1","Quantity":2,"unitprice":1.50},3,null,{"CODE":true,"code":"true"},{}]',
        '{"code":null,"quantity":[1, 2]}',
        '"[{\\"code\\":\\"P2\\"}]"',
        '["{\\"code\\":1}",[{"code":2}]]',
        "[]",
    ],
}
PAYLOAD_KEYS = {
    "account": ["name", "city", "parentaccountid"],
    "contact": ["city", "birthdate", "masterid", "parentcustomerid"],
    "workorder": [
        *list(VALUES)[2:8],
        "products",
        "serviceaccount",
        "reportedbycontact",
    ],
    "booking": ["name", "workorder"],
    "007": ["name"],
}
FOREIGN_KEYS = {
    "parentaccountid": "account",
    "parentcustomerid": "account",
    "serviceaccount": "account",
    "masterid": "contact",
    "reportedbycontact": "contact",
    "workorder": "workorder",
}
EVENT_TYPES = ["Create", "create", "Update"] * 3 + ["Delete", "DELETE", "", None]
SEPARATORS = ["", " ", "\n", "\r\n", "\r"]
INVALID_ENTITY_NAMES = [None, "", "work order", "../account", "account\n", "übersicht"]
EXTRA_FIELDS = {
    "depth": [1, "2", None],
    "Elapsed": [1.5, 2, 2**70],
    "origin": [{"app": "🔧"}],
    "flags": [[True]],
    "offline": [True, False],
    "MessageId": ["other spelling"],
    "load_date": ["sender's own"],
}
STORED_COLUMNS = {
    "account": (["city", "name", "parentaccountid", "versionnumber"], ["fax"]),
    "contact": (["birthdate", "city", "masterid", "versionnumber"], ["phone"]),
    "workorder": (
        ["isbillable", "totalamount", "versionnumber", "windowstart"],
        ["products"],
    ),
}
RUNS = [
    (f"run-{number}", f"2025-03-0{1 + number // 2} 02:00:00") for number in range(6)
]

# The final event deletes the contact with the most rows.
_LAST_DELETE = {
    "msg_seq": 5_000,
    "entitylogicalname": "contact",
    "eventtype": "Delete",
    "primaryentityid": "c0",
    "operationcreatedon": START + timedelta(days=5),
    "entitydata": "{}",
}

_TIME = pa.timestamp("us")
FEED_TYPES = {
    "msg_seq": pa.int64(),
    "batch_id": pa.int64(),
    "enqueued_at": _TIME,
    "messageid": pa.string(),
    "entitylogicalname": pa.string(),
    "eventtype": pa.string(),
    "primaryentityid": pa.string(),
    "operationcreatedon": _TIME,
    "entitydata": pa.string(),
}
_LANDING_TYPES = {"file_id": pa.int64(), "modified_at": _TIME}


def write_table(path: Path, rows: list[dict], columns=None) -> None:
    """Write rows to one Parquet file. Only feed and landing tables have non-string columns."""
    columns = columns or list(rows[0])
    types = FEED_TYPES if "msg_seq" in columns else _LANDING_TYPES
    schema = pa.schema([(name, types.get(name, pa.string())) for name in columns])
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def build(folder: Path, seed: int = 7) -> Path:
    """Generate all snapshot tables and write them to ``folder``."""
    generator = _SnapshotGenerator(seed)
    feed = [generator.message(index) for index in range(700)]
    landing_messages = [generator.message(index) for index in range(160)] + feed[:20]
    tables = {"crm_messages": feed} | generator.landing(landing_messages)
    tables |= generator.warehouse(feed[::5] + landing_messages[::4])
    feed.append(feed[-1] | _LAST_DELETE)
    for name, rows in tables.items():
        generator.random.shuffle(rows)
        write_table(folder / f"{name}.parquet", rows)
    return folder


def write_empty_snapshot(snapshot_dir: Path, folder: Path) -> Path:
    """Write a schema-only copy of each snapshot table to ``folder``."""
    for table_path in snapshot_dir.glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), folder / table_path.name
        )
    return folder


class _SnapshotGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.sent = []

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def instance(self, entity: str) -> str:
        """Return a random entity ID, skewed so that one hot key gets about a third of the rows."""
        return f"{entity[0]}{0 if self.chance(1 / 3) else self.random.randrange(60)}"

    def payload(self, entity: str, entity_id: str, index: int) -> str:
        fields = {}
        for key in PAYLOAD_KEYS[entity]:
            if key in FOREIGN_KEYS and self.chance(0.25 if key == "masterid" else 0.8):
                referenced_id = json.dumps(self.instance(FOREIGN_KEYS[key]))
                fields[key] = self.pick(
                    [referenced_id] * 12 + ['""', "null", "12", '"12"', '"gone"']
                )
            elif key not in FOREIGN_KEYS and self.chance(0.7):
                fields[key] = self.pick(VALUES[key])
        fields["phone" if self.chance(1 - index / 700) else "new_phone"] = (
            f'"+00 {entity_id}"'
        )
        versions = [str(index // 20)] * 8 + ['"007"', "-1", "1.0", "null"]
        fields["versionnumber"] = self.pick(versions)
        serialized = (
            f'"{self.pick([k] * 9 + [k.title()])}":{v}' for k, v in fields.items()
        )
        return "{" + self.pick([",", ", "]).join(serialized) + "}"

    def message(self, index: int) -> dict:
        entity = self.pick(list(PAYLOAD_KEYS))
        entity_id = self.instance(entity)
        special_payloads = INVALID_PAYLOADS + EDGE_CASE_PAYLOADS
        if index % 4 == 0:
            payload = special_payloads[index // 4 % len(special_payloads)]
        elif self.sent and self.chance(0.2):
            entity, entity_id, payload = self.pick(self.sent[-5:] + self.sent[:2])
        else:
            payload = self.payload(entity, entity_id, index)
            self.sent.append((entity, entity_id, payload))
        enqueued_at = START + timedelta(
            minutes=7 * index, microseconds=self.pick([0, 1, 999_500])
        )
        delay = timedelta(hours=self.pick([0, 0, 0, 1, 1, -1, 24, 30]))
        event_time = (
            self.pick([enqueued_at, enqueued_at.replace(minute=0, microsecond=0)])
            - delay
        )
        name = self.pick([entity] * 6 + [entity.title(), entity.upper()])
        return {
            "msg_seq": 3 * index - 50,
            "batch_id": 10 * (index // 25 if index < 500 else 20 + index // 690),
            "enqueued_at": enqueued_at,
            "messageid": self.pick(
                [f"m{index}"] * 9 + [None, "", f"m{index - 1}", "m1"]
            ),
            "entitylogicalname": (
                self.pick(INVALID_ENTITY_NAMES) if self.chance(0.06) else name
            ),
            "eventtype": self.pick(EVENT_TYPES),
            "primaryentityid": self.pick([entity_id] * 20 + [None, "", "12"]),
            "operationcreatedon": None if self.chance(0.05) else event_time,
            "entitydata": payload,
        }

    def record(self, message: dict) -> str:
        names = [
            "entitydata",
            "entitylogicalname",
            "eventtype",
            "messageid",
            "primaryentityid",
        ]
        envelope = {
            name: message[name] for name in names if message[name] or self.chance(0.5)
        }
        envelope |= {
            name: self.pick(v) for name, v in EXTRA_FIELDS.items() if self.chance(0.2)
        }
        if self.chance(0.05):
            envelope["entitydata"] = parse_object(message["entitydata"])
        text = json.dumps(
            envelope, separators=(",", ":"), ensure_ascii=self.chance(0.5)
        )
        corrupt_variants = [
            text[: len(text) // 2],
            text + "]",
            text + "-- reset --",
            text.replace('\\"', '"'),
            '\n{"eventtype":"first",' + text[1:],
            "\n[1]",
            "\n\u00a0",
        ]
        return self.pick(corrupt_variants) if self.chance(0.15) else text

    def landing(self, messages: list[dict]) -> dict:
        paths = [
            "/in/z",
            "/in/done",
            "/in/B [1]",
            "/in/b [1]",
            "bare",
            "/in/blank",
            "/in/empty",
        ]
        days = [0, 1, 2, 2, 3, 4, 5]
        records = [self.record(message) for message in messages]
        files = [
            (self.pick([*paths[:5], "/in/unlisted"]), self.pick(SEPARATORS).join(chunk))
            for chunk in (
                records[start : start + 6] for start in range(0, len(records), 6)
            )
        ]
        files += [("/in/blank", ""), ("/in/blank", " \t\r\n\n"), ("bare", files[0][1])]
        files += [("/in/z", "\N{ZERO WIDTH NO-BREAK SPACE}" + records[0])]
        return {
            "landing_batches": [
                {"batch_path": path, "modified_at": START + timedelta(days=day)}
                for path, day in zip(paths, days)
            ],
            "landing_files": [
                {
                    "file_id": 7 * n - 20,
                    "batch_path": path,
                    "modified_at": START,
                    "content": text,
                }
                for n, (path, text) in enumerate(files)
            ],
            "load_audit": [
                {
                    "id": path,
                    "date_": "2025-03-01",
                    "process__id": run_id,
                    "load_date": started_at,
                }
                for path in ("/in/done", "/in/done", "/in/gone", "/in/z ", "/IN/Z")
                for run_id, started_at in [
                    *RUNS[:4],
                    ("idle-run", "2025-03-08 02:00:00"),
                ]
            ],
        }

    def stamp(self) -> dict:
        return dict(zip(("process__id", "load_date"), self.pick(RUNS)))

    def stored_row(self, entity: str, message: dict) -> dict:
        initial_columns, added_columns = STORED_COLUMNS[entity]
        values = column_texts(message["entitydata"])
        legacy_prefix = [
            *(values.get(column, "") for column in initial_columns),
            'x||{"k":1}',
        ]
        hash_input = "||".join(
            [*(legacy_prefix if self.chance(0.3) else [entity]), message["entitydata"]]
        )
        row = {name: message.get(name) for name in LEADING_COLUMNS} | self.stamp()
        row |= {"message__id": message["messageid"], "operationcreatedon": None}
        row |= {column: values.get(column, "") for column in initial_columns}
        row |= {
            "sha_key": sha(hash_input),
            "sha_key2": hash_input[:-3] if self.chance(0.05) else hash_input,
        }
        row |= {column: values.get(column, "") for column in added_columns}
        return row | (
            {initial_columns[1]: self.pick([None, "swapped"])}
            if self.chance(0.1)
            else {}
        )

    def warehouse(self, messages: list[dict]) -> dict:
        tables = {f"stored_{entity}": [] for entity in STORED_COLUMNS}
        tables |= {"bad_records": [], "duplicate_records": []}
        for message in messages + messages[:40]:
            entity = normalize_entity_name(message["entitylogicalname"])
            quarantined = (
                {"entitystring": self.record(message)}
                | self.stamp()
                | {"reason": "any"}
            )
            is_storable = (
                entity in STORED_COLUMNS
                and parse_object(message["entitydata"]) is not None
            )
            if not is_storable or self.chance(0.3):
                tables["bad_records"].append(quarantined)
            if is_storable:
                row = self.stored_row(entity, message)
                tables[f"stored_{entity}"] += [row] * self.pick([1, 1, 1, 1, 0, 2])
                key_columns = (
                    "message__id",
                    "entitylogicalname",
                    "sha_key",
                    "sha_key2",
                )
                duplicate_row = quarantined | {
                    column: row[column] for column in key_columns
                }
                tables["duplicate_records"] += [duplicate_row] * self.pick([0, 0, 1, 2])
        return tables
