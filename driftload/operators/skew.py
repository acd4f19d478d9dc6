"""Skew-resistant joins and windows that stay fast when one key holds a third of all rows.

Both use a sample of at most ``16 * spark.sql.shuffle.partitions`` rows, which bounds the broadcast
size. A key sampled n times is split into n + 1 buckets, so buckets are similar in size regardless
of the distribution, and almost all keys remain unsplit. Sampling is hash-based: it is
deterministic across task attempts and never affects the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from driftload import settings
from driftload.frames import (
    UNKNOWN_BYTES,
    with_column_evaluated_once,
    input_bytes,
    is_small,
    can_broadcast,
)
from driftload.functions.columns import sort_hash
from driftload.sources.scratch import materialize

# The column added by :meth:`SkewSafeWindow.slice`, and its value for keys that are not split.
SLICE = "_slice"
_UNSLICED = -1

_SAMPLED_ROWS_PER_PARTITION = 16

# Rows up to this size on disk yield a full sample. Wider rows result in coarser slices.
_WIDE_ROW_BYTES = 1024


def materialize_if_costly(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that several branches read, unless recomputing it is cheaper."""
    return df if is_small(df) else materialize(df, "reused")


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting the hot keys of ``df``.

    ``row_id`` identifies rows within a key. ``how`` must be a left or inner join type.
    Salting is skipped if ``df`` is small or the lookup table is broadcast. Unless both sides are
    small, the lookup table is broadcast only after its rows have been measured.
    """
    if is_small(df):
        return df.join(
            F.broadcast(lookup_df) if is_small(lookup_df) else lookup_df,
            list(keys),
            how,
        )
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    salted_df, replicated_df = _salt_join_inputs(df, lookup_df, keys, row_id, "_salt")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner join on keys that may be skewed on either side.

    Each side's hot keys are salted, and the other side's rows are replicated for every salt value.
    """
    if is_small(left) and is_small(right):
        return left.join(F.broadcast(right), list(keys))
    left, right = _salt_join_inputs(left, right, keys, left_id, "_left_salt")
    right, left = _salt_join_inputs(
        right, left, [*keys, "_left_salt"], right_id, "_right_salt"
    )
    return left.join(right, [*keys, "_left_salt", "_right_salt"]).drop(
        "_left_salt", "_right_salt"
    )


def _salt_join_inputs(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt each row of ``df`` and replicate each row of ``other_df`` for every salt of its key."""
    sample_counts = F.broadcast(
        _sample(df, keys, [row_id]).groupBy("_key").agg(F.count("*").alias("_n"))
    )
    max_salt = F.coalesce("_n", F.lit(0))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(sample_counts, _hash(keys) == F.col("_key"), "left")
        return joined_df.withColumn(salt_column, salt).drop("_key", "_n")

    salted_df = add_salt(df, F.pmod(F.xxhash64(row_id), max_salt + 1))
    return salted_df, add_salt(other_df, F.explode(F.sequence(F.lit(0), max_salt)))


@dataclass(frozen=True)
class WindowScan:
    """A window function over ``value`` that can be computed separately for each slice of a key.

    ``over`` applies it to a column in an ordered window. ``summary`` takes a column and the sort
    key, and returns the partial aggregate that represents the whole slice.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    looks_ahead: bool = False


def last_non_null_before(value: Column) -> WindowScan:
    """Build a scan for the last non-null value before the current row."""
    return WindowScan(
        value,
        lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        lambda name, sort_key: F.max_by(name, F.when(F.isnotnull(name), sort_key)),
    )


def next_value(value: Column) -> WindowScan:
    """Build a scan for the next row's value."""
    return WindowScan(
        value,
        lambda name, window: F.lead(name).over(window),
        F.min_by,
        looks_ahead=True,
    )


def sum_before(value: Column) -> WindowScan:
    """Build a scan for the running sum of preceding rows, which is 0 for the first row."""
    return WindowScan(
        value,
        lambda name, window: F.coalesce(
            F.sum(name).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        lambda name, _: F.sum(name),
    )


def rows_before() -> WindowScan:
    """Build a scan for the number of preceding rows."""
    return sum_before(F.lit(1))


def max_before(value: Column) -> WindowScan:
    """Build a scan for the maximum over all preceding rows."""
    return _extreme_before(F.max, value)


def min_before(value: Column) -> WindowScan:
    """Build a scan for the minimum over all preceding rows."""
    return _extreme_before(F.min, value)


@dataclass(frozen=True)
class SkewSafeWindow:
    """A ``PARTITION BY keys ORDER BY order`` window that splits hot keys across tasks.

    The ``order`` columns sort ascending and must be unique within a key. With no keys, the window
    is global. :meth:`slice` needs only these columns, so it can run before expensive steps such as
    parsing; the second pass in :meth:`scan` then processes only the keys that were split.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Add :data:`SLICE`, the number of sampled rows with the same key that precede each row."""
        if self.keys and is_small(df):
            return df.withColumn(SLICE, F.lit(_UNSLICED))
        sort_key = F.struct(*self.order)
        slice_id = F.col(SLICE)
        initial_slice = F.when(F.size("_fences") > 0, 0).otherwise(_UNSLICED)
        sliced_df = self._with_fences(df).withColumn(SLICE, initial_slice)
        # Binary search, unrolled so it stays in generated code and never copies the boundary array.
        for bit in reversed(range(_sample_size(df).bit_length())):
            step = 1 << bit
            is_past_boundary = F.get("_fences", slice_id + (step - 1)) < sort_key
            sliced_df = sliced_df.withColumn(
                SLICE, F.when(is_past_boundary, slice_id + step).otherwise(slice_id)
            )
        return with_column_evaluated_once(sliced_df.drop("_fences"), SLICE, slice_id)

    def scan(
        self, sliced_df: DataFrame, extra_keys: Sequence[str] = (), **scans: WindowScan
    ) -> DataFrame:
        """Add one column per scan to sliced rows, additionally partitioning by ``extra_keys``.

        Each slice is its own window partition. Sentinel rows before its first row and after its
        last carry in the aggregates of the key's other slices, and are dropped afterwards.
        """
        keys = [*self.keys, *extra_keys]
        df = sliced_df.withColumns({name: scan.value for name, scan in scans.items()})
        if self.keys and is_small(sliced_df):
            return _apply_window_scans(df, keys, self.order, scans)
        padded_df = df.withColumn("_side", F.lit(0))
        padded_df = padded_df.unionByName(
            self._stand_ins(df, keys, scans), allowMissingColumns=True
        )
        scanned_df = _apply_window_scans(
            padded_df, [*keys, SLICE], ["_side", *self.order], scans
        )
        return scanned_df.where(F.col("_side") == 0).drop("_side")

    def _with_fences(self, df: DataFrame) -> DataFrame:
        """Add each key's slice boundaries: the sorted ``order`` values of its sampled rows."""
        sample = _sample(df, self.keys, [*self.keys, *self.order], self.order)
        sort_keys = F.sort_array(F.collect_list(F.struct(*self.order)))
        boundaries = sample.groupBy("_key").agg(sort_keys.alias("_fences"))
        if not self.keys:
            return df.withColumn("_fences", boundaries.drop("_key").scalar())
        join_condition = _hash(self.keys) == F.col("_key")
        return df.join(F.broadcast(boundaries), join_condition, "left").drop("_key")

    def _stand_ins(
        self, df: DataFrame, keys: list[str], scans: Mapping[str, WindowScan]
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        slice_aggregates = (
            df.where(F.col(SLICE) != _UNSLICED)
            .groupBy(SLICE, *keys)
            .agg(
                *(
                    scan.summary(name, sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        sides = {name: 1 if scan.looks_ahead else -1 for name, scan in scans.items()}
        return (
            _apply_window_scans(slice_aggregates, keys, [SLICE], scans)
            .withColumn("_side", F.explode(F.lit(sorted(set(sides.values())))))
            .withColumns(
                {
                    n: F.when(F.col("_side") == side, F.col(n))
                    for n, side in sides.items()
                }
            )
        )


def scan_in_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: WindowScan
) -> DataFrame:
    """Slice and scan ``df`` with a :class:`SkewSafeWindow` in one call.

    Pass expensive inputs through :func:`materialize_if_costly` first.
    """
    window = SkewSafeWindow(keys, order)
    return window.scan(window.slice(df), **scans).drop(SLICE)


def sample_stride(df: DataFrame) -> int:
    """Return the stride n, where one in n rows is a candidate for the sample.

    Candidates go to a single task, so the stride grows with the input to keep their count bounded.
    """
    min_stride = settings.SAMPLE_STRIDE.of(df.sparkSession)
    size_bytes = input_bytes(df)
    if size_bytes >= UNKNOWN_BYTES:
        return min_stride
    return max(min_stride, size_bytes // (_WIDE_ROW_BYTES * _sample_size(df)))


def _apply_window_scans(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    window = Window.partitionBy("_hash", *keys).orderBy(*order)
    return (
        df.withColumn("_hash", sort_hash(keys))
        .withColumns({name: scan.over(name, window) for name, scan in scans.items()})
        .drop("_hash")
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _extreme_before(agg_func: Callable[[str], Column], value: Column) -> WindowScan:
    return WindowScan(
        value,
        lambda name, window: agg_func(name).over(_preceding_rows_frame(window)),
        lambda name, _: agg_func(name),
    )


def _hash(columns: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *columns)


def _sample_size(df: DataFrame) -> int:
    return _SAMPLED_ROWS_PER_PARTITION * settings.SHUFFLE_PARTITIONS.of(df.sparkSession)


def _sample(
    df: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    return (
        df.select(
            _hash(id_columns).alias("_draw"), _hash(keys).alias("_key"), *extra_columns
        )
        .where(F.col("_draw") % sample_stride(df) == 0)
        .orderBy("_draw", "_key", *extra_columns)
        .limit(_sample_size(df))
    )
