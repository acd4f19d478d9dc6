"""Column profiling for tables whose columns are all strings.

Simple counts are aggregated per column. For other statistics, tables are unpivoted to one row per
cell, so the query plan is the same size for 10 columns or 1,000.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.frames import from_records, map_in_parallel, union_all
from driftload.functions import times
from driftload.functions.columns import (
    column_array,
    matches,
    quote_identifier,
    struct_of,
)
from driftload.names import NULL_TEXT, STAMP_COLUMNS
from driftload.operators.conversion import has_value, to_boolean
from driftload.sources.table_schema import TableSchema
from driftload.sources.tables import Tables

_COLUMNS_SCHEMA = (
    "column_no int, table_name string, column_name string, ordinal int, origin string"
)
_CELLS_SCHEMA = "column_no int, process__id string, load_date string, value string"
_INTEGER = "-?(?:0|[1-9][0-9]{0,17})"

# With more counters than this, an aggregate's generated code is too large for the JVM to compile.
_COLUMNS_PER_SCAN = 64

# Type inference predicates, ordered from the most specific type to the least.
_TYPE_CHECKS = {
    "boolean": lambda text: to_boolean(text).isNotNull(),
    "bigint": lambda text: matches(text, _INTEGER),
    "decimal": lambda text: matches(text, _INTEGER + r"(?:\.[0-9]+)?"),
    "date": lambda text: times.parse_date(text).isNotNull(),
    "timestamp": lambda text: times.parse_instant(text).isNotNull(),
}


class Cells:
    """A snapshot of selected columns across all entity tables.

    ``columns`` holds the metadata of each column, keyed by ``column_no``.
    """

    def __init__(
        self,
        tables: Tables,
        select_columns: Callable[
            [TableSchema], Sequence[str]
        ] = lambda schema: schema.payload_columns,
    ):
        self._spark, self._parts, metadata = tables.spark, [], []
        for table, schema in tables.entity_schemas().items():
            ordinals = {column: i for i, column in enumerate(schema.columns, start=1)}
            self._parts.append(
                (tables.read(table), select_columns(schema), len(metadata))
            )
            metadata += [
                {
                    "column_no": column_no,
                    "table_name": table,
                    "column_name": column,
                    "ordinal": ordinals[column],
                    "origin": schema.origin(column),
                }
                for column_no, column in enumerate(
                    select_columns(schema), start=len(metadata)
                )
            ]
        self.columns = from_records(tables.spark, metadata, _COLUMNS_SCHEMA)

    @cached_property
    def rows(self) -> DataFrame:
        """The unpivoted data: one row per cell, with ``column_no``, run metadata and ``value``."""
        unpivoted_dfs = [_unpivot(*part) for part in self._parts]
        return union_all(
            unpivoted_dfs or [from_records(self._spark, [], _CELLS_SCHEMA)]
        )

    def counts_equal_to(self, **values: str | None) -> DataFrame:
        """Count cells equal to each string or null, like :meth:`counts` but without unpivoting."""
        chunks = [
            (df, columns[start : start + _COLUMNS_PER_SCAN], column_offset + start)
            for df, columns, column_offset in self._parts
            for start in range(0, len(columns), _COLUMNS_PER_SCAN)
        ]
        metric_names = ["table_rows", *values]
        schema = ", ".join(
            ["column_no int", *(f"{name} bigint" for name in metric_names)]
        )
        chunk_counts = map_in_parallel(
            self._spark, lambda chunk: _count_matching_values(*chunk, values), chunks
        )
        totals = union_all(chunk_counts or [from_records(self._spark, [], schema)])
        return self.per_column(totals, metric_names)

    def counts(self, **conditions: Column) -> DataFrame:
        """Return each column's ``table_rows`` and the number of cells matching each condition."""
        totals = self.rows.groupBy("column_no").agg(
            F.count("*").alias("table_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
        return self.per_column(totals, ["table_rows", *conditions])

    def per_column(
        self, metrics: DataFrame, zero_fill_columns: Iterable[str]
    ) -> DataFrame:
        """Left join ``metrics`` onto the column metadata, keeping the columns of empty tables."""
        return self.columns.join(metrics, "column_no", "left").fillna(
            0, list(zero_fill_columns)
        )


def _count_matching_values(
    df: DataFrame,
    columns: Sequence[str],
    column_offset: int,
    values: Mapping[str, str | None],
) -> DataFrame:
    """Count matches in a single aggregation, then unpivot the result to one row per column."""
    # Hundreds of expressions are much faster to send to Spark as SQL, using positional aliases.
    aliases = [f"c{i}" for i in range(len(columns))]
    aliased_df = df.select(
        *map(quote_identifier, columns), *map(F.lit, values.values())
    ).toDF(*aliases, *values)
    count_exprs = (
        f"array({', '.join(f'count_if({alias} <=> {name})' for alias in aliases)}) AS {name}"
        for name in values
    )
    totals = aliased_df.selectExpr("count(*) AS table_rows", *count_exprs)
    per_column = totals.select("table_rows", F.posexplode(F.arrays_zip(*values)))
    return per_column.select(
        (F.col("pos") + column_offset).alias("column_no"), "table_rows", "col.*"
    )


def _unpivot(df: DataFrame, columns: Sequence[str], column_offset: int) -> DataFrame:
    cells = F.posexplode(column_array(columns)).alias("place", "value")
    column_no = (F.col("place") + column_offset).alias("column_no")
    return df.select(*STAMP_COLUMNS, cells).select(column_no, *STAMP_COLUMNS, "value")


def profile_columns(tables: Tables) -> DataFrame:
    """Profile each payload column: null, empty, 'None' and populated counts, plus value stats."""
    cells, value = Cells(tables), F.col("value")
    conditions = {
        "table_rows": F.lit(True),
        "null_rows": value.isNull(),
        "empty_rows": value == "",
        "none_rows": value == NULL_TEXT,
        "real_rows": has_value(value),
    }
    # Group by load date first so the full scan remains a hash aggregate over numeric values.
    load_stats = cells.rows.groupBy("column_no", "load_date").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
        F.max(F.when(has_value(value), F.length(value))).alias("max_length"),
    )
    totals = load_stats.groupBy("column_no").agg(
        *(F.sum(name).alias(name) for name in conditions),
        F.max("max_length").alias("max_length"),
        F.max(F.when(F.col("real_rows") > 0, F.col("load_date"))).alias(
            "last_load_date"
        ),
    )
    distinct_counts = (
        cells.rows.where(has_value(value))
        .groupBy("column_no")
        .agg(F.count_distinct(value).alias("distinct_values"))
    )
    count_columns = [*conditions, "distinct_values"]
    return cells.per_column(
        totals.join(distinct_counts, "column_no", "left"), count_columns
    ).select(
        "table_name", "column_name", *count_columns, "max_length", "last_load_date"
    )


def propose_types(tables: Tables, min_percent: int = 95) -> DataFrame:
    """Infer each payload column's type, falling back to string.

    The first type that matches at least ``min_percent`` of the populated values is chosen.
    """
    value = F.col("value")
    populated_count = F.col("real_values")

    def propose_if_matching(type_name: str) -> Column:
        match_count = F.col(f"fit_{type_name}")
        proposal = struct_of(
            proposed_type=type_name, misfits=populated_count - match_count
        )
        return F.when(
            (populated_count > 0)
            & (match_count * 100 >= populated_count * min_percent),
            proposal,
        )

    proposal = F.coalesce(
        *map(propose_if_matching, _TYPE_CHECKS),
        struct_of(proposed_type="string", misfits=0),
    )
    type_conditions = {
        f"fit_{name}": check(value) for name, check in _TYPE_CHECKS.items()
    }
    return (
        Cells(tables)
        .counts(real_values=has_value(value), **type_conditions)
        .withColumn("proposal", proposal)
        .select("table_name", "column_name", "real_values", "proposal.*")
    )


def find_first_populated_runs(tables: Tables) -> DataFrame:
    """Return the first run that populated each payload column, and the number of runs that did."""
    cells = Cells(tables)
    first_run = F.min(F.struct("load_date", "process__id"))
    run_stats = (
        cells.rows.where(F.col("value") != "")
        .select("column_no", *STAMP_COLUMNS)
        .distinct()
        .groupBy("column_no")
        .agg(
            first_run["process__id"].alias("first_run"),
            first_run["load_date"].alias("first_load_date"),
            F.count_distinct("process__id").alias("runs"),
        )
    )
    return cells.per_column(run_stats, ["runs"]).drop("column_no", "origin")
