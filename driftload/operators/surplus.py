"""Prevent column explosion, without losing values, when a producer puts data in its key names.

Normally every payload key and envelope field gets a column. If a run's new names would exceed the
table's column limit, only the most frequent do. The remaining values overflow into one JSON column,
``surplus``, in the form ``{"payload": {key: value}, "envelope": {field: value}}``.
"""

from collections import Counter, defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftload import names
from driftload.functions.columns import string_array, struct_of
from driftload.sources.table_schema import TableSchema


def count_most_common_names(df: DataFrame, limit: int) -> dict[str, Counter[str]]:
    """Count ``(owner, name)`` rows and return up to ``limit + 1`` most common names per owner.

    A null name is not counted, but its owner still appears in the result.
    """
    name_counts = df.groupBy("owner", "name").count()
    rows = name_counts.take(limit + 1)
    if len(rows) > limit:
        window = Window.partitionBy("owner").orderBy(
            F.isnull("name"), F.desc("count"), "name"
        )
        ranked_df = name_counts.withColumn("rank", F.row_number().over(window))
        rows = ranked_df.where(F.col("rank") <= limit + 1).drop("rank").collect()
    counts_by_owner = defaultdict(Counter)
    for owner, name, count in rows:
        counts_by_owner[owner].update({} if name is None else {name: count})
    return dict(counts_by_owner)


@dataclass(frozen=True)
class Admission:
    """The envelope fields and payload keys of a run that get their own columns in a table."""

    fields: Collection[str]
    keys: Collection[str]
    has_surplus: bool

    @classmethod
    def decide(
        cls,
        current_schema: TableSchema | None,
        field_counts: Counter[str],
        key_counts: Counter[str],
        max_columns: int,
    ) -> "Admission":
        """Choose which names get columns, given counts from :func:`count_most_common_names`.

        If ``max_columns`` would be exceeded, a new name must occur at least twice, and half the
        remaining capacity is reserved for later runs.
        """
        schema = current_schema or TableSchema(names.SYSTEM_COLUMNS)
        capacity = max(0, max_columns - len(schema.columns))
        new_fields = field_counts.keys() - schema.envelope_columns
        new_keys = key_counts.keys() - set(schema.payload_columns)
        if (
            len(new_fields) + len(new_keys) <= capacity
            and max(len(field_counts), len(key_counts)) <= max_columns
        ):
            return cls(field_counts, key_counts, has_surplus=False)

        def select_most_common(new_names: set[str], counts: Counter[str]) -> list[str]:
            candidates = (name for name in new_names if counts[name] > 1)
            return sorted(candidates, key=lambda name: (-counts[name], name))[
                : capacity // 4
            ]

        return cls(
            {
                *schema.envelope_columns,
                *select_most_common(new_fields, field_counts),
                names.SURPLUS,
            },
            {*schema.payload_columns, *select_most_common(new_keys, key_counts)},
            has_surplus=True,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Move ``texts`` and ``extras`` map entries that have no column into the surplus field."""
        if not self.has_surplus:
            return df
        fields = string_array(set(self.fields) - {names.SURPLUS})
        keys = string_array(self.keys)

        def filter_entries(
            map_column: str, allowed_names: Column, is_allowed: bool
        ) -> Column:
            return F.map_filter(
                map_column,
                lambda name, _: F.array_contains(allowed_names, name) == is_allowed,
            )

        overflow = struct_of(
            payload=filter_entries("texts", keys, False),
            envelope=filter_entries("extras", fields, False),
        )
        surplus = F.create_map(F.lit(names.SURPLUS), F.to_json(overflow))
        return df.withColumns(
            {
                "texts": filter_entries("texts", keys, True),
                "extras": F.map_concat(filter_entries("extras", fields, True), surplus),
            }
        )
