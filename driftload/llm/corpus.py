"""Shared corpus utilities: word splitting, document keys, sampling and Arrow batch sizing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftload.frames import input_bytes
from driftload.functions.columns import quote_identifier, struct_of
from driftload.sources.folder import escape_glob

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Tables in this size range benefit from parallelism but may contain only one row group.
_REPARTITION_BYTES_RANGE = range(256 << 10, 24 << 20)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning if it is too small for Spark to split."""
    df = spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))
    if input_bytes(df) in _REPARTITION_BYTES_RANGE:
        return df.repartition(
            spark.sparkContext.defaultParallelism, quote_identifier(df.columns[0])
        )
    return df


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already configures a size.

    A batch's intermediate arrays take tens of times as much memory as its text.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(4 << 20))


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key(*extra_cols: str) -> Column:
    """Build a key that identifies documents and sorts by id (nulls last), then by content hash.

    The hash covers the text and ``extra_cols``. The key itself is never null.
    """
    hash_inputs = [
        expr for name in extra_cols for expr in (F.isnull(name), F.col(name))
    ]
    return struct_of(
        no_id=F.isnull("doc_id"),
        doc_id=F.col("doc_id"),
        digest=F.xxhash64("text", *hash_inputs),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_cols = {column.lower() for column in df.columns}
    while name in existing_cols:
        name = f"_{name}"
    return name


def join_results(
    docs: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the columns of ``results`` to ``docs``, joining on ``key == results["key"]``.

    Results grow with the corpus and are many times larger in memory than on disk, so a sort-merge
    join hint prevents Spark from broadcasting them.
    """
    result_cols = [name for name in results.columns if name != "key"]
    key_col = unused_column_name(docs, "result_key")
    struct_col = unused_column_name(docs, "result")
    results = results.select(
        F.col("key").alias(key_col), F.struct("key", *result_cols).alias(struct_col)
    )
    joined = docs.join(results.hint("merge"), key == F.col(key_col), how)
    return joined.withColumns(
        {name: F.col(struct_col)[name] for name in result_cols}
    ).drop(key_col, struct_col)


def fetch_documents(docs: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Return exactly one document per row of ``lookup_df``, with that row's columns except ``key``.

    Documents that share a key are deduplicated deterministically.
    """
    key_col = unused_column_name(docs, "document_key")
    rank_col = unused_column_name(docs, "document_rank")
    tiebreakers = [
        F.col(quote_identifier(name)) for name in docs.columns if name != "text"
    ]
    key_window = Window.partitionBy(key_col).orderBy(
        F.struct(*tiebreakers).cast("string")
    )
    ranked = docs.withColumn(key_col, key).withColumn(
        rank_col, F.row_number().over(key_window)
    )
    deduplicated = ranked.where(F.col(rank_col) == 1)
    return join_results(deduplicated, F.col(key_col), lookup_df, "inner").drop(
        key_col, rank_col
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and keep only the input columns, protecting them from name collisions."""
    temp_names = [
        name if name in ("doc_id", "text", "source") else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)


def bounded_sample(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by row hash.

    Each partition contributes up to ``limit`` candidates, so apply :func:`downsample_by_id` to
    corpus-sized tables first.
    """
    return df.orderBy(
        F.xxhash64(F.lit(seed), *map(quote_identifier, df.columns))
    ).limit(limit)


def downsample_by_id(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Downsample by ``doc_id`` hash to comfortably over ``limit`` rows; keep small inputs whole."""
    fraction = (2 * limit + 100) / max(1, df.count())
    return df.where(F.xxhash64("doc_id", F.lit(seed)) / 2.0**64 + 0.5 <= fraction)
