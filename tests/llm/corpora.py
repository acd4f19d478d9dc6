"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "an ble de en fi gor ha in jo ka ly mi nt or pe re st th ur wh".split()
_STOP_WORDS = "the of and to in is for on".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "Two WORDS",
    "ÄÖÜ İstanbul straße ΣΑΣ 漢字 🙂🙂 é",
    "no break line\x85next\x1cfield\x00nul",
    "it's   they'll\n\n\n  x\r\n",
]


def generate_text(rng: random.Random, num_words: int, words_per_line: int = 12) -> str:
    """Generate sentences of random synthetic words, one sentence per line."""

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    line_sizes = (
        min(words_per_line, num_words - offset)
        for offset in range(0, num_words, words_per_line)
    )
    return "\n".join(
        " ".join(generate_word() for _ in range(size)).capitalize() + "."
        for size in line_sizes
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return ``(doc_id, text)`` rows that cover edge cases.

    Includes unusual texts, a very long text, a duplicate row, a duplicate ID and null IDs.
    """
    rng = random.Random(first_id)
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 70_000)], first_id))
    duplicate_row = (first_id + 50, generate_text(rng, 60))
    duplicate_id_rows = [(first_id + 51, generate_text(rng, 60)) for _ in range(2)]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, generate_text(rng, 60)),
        (None, None),
    ]


def table(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


# Names that collide with the operators' internal columns or need special quoting.
CONFLICTING_COLUMNS = [
    "key",
    "Counts",
    "result",
    "result_key",
    "document_key",
    "size",
    "salt",
    "a.b",
    "x`y",
]


def add_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns with conflicting names, each set to its own name, plus a ``tags`` map column."""
    columns = {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_names)}
    return docs.withColumns(columns | {"tags": F.create_map(F.lit("k"), F.lit(1))})


def preserves_conflicting_columns(row) -> bool:
    """Return whether the default columns from :func:`add_conflicting_columns` are unchanged."""
    return [
        row[name] for name in CONFLICTING_COLUMNS
    ] == CONFLICTING_COLUMNS and row.tags == {"k": 1}
