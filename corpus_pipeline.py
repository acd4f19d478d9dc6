"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents.parquet`` and ``labels.parquet``. Every stage except the last preserves its input
columns, regardless of their names. Stages accept nulls in any column as well as duplicate rows and
ids, and return empty output for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.bpe import Vocabulary
from driftload.llm.corpus import read_table, apply_preserving_columns
from driftload.llm.jobs import tiered_mixture, with_token_ids
from driftload.llm.line_dedup import remove_repeated_runs
from driftload.llm.quality import filter_by_quality, learn_quality_rules
from driftload.llm.simhash import drop_near_duplicates
from driftload.sources.folder import Folder
from driftload.sources.scratch import new_scratch_path, read_or_compute_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including null or empty text."""
    return filter_by_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and recompute ``n_chars``. Drops no rows."""
    deduped_df = apply_preserving_columns(docs, remove_repeated_runs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each group of near-duplicates. Texts without words form one group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document that has words up to three times into shuffled shards, keeping ids."""
    return apply_preserving_columns(docs, lambda df: tiered_mixture(df).documents())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests of the ids and of the decoded text."""
    return with_token_ids(docs, Vocabulary.load())


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedupe_lines),
    ("simhash_near_dedup", dedupe_documents),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents. Each stage reads the previous stage's Parquet output.

    Outputs are stored by stage name in ``out_dir``, which defaults to a new shared directory. Pass
    the directory of an interrupted run to resume after its last completed stage.
    """
    folder = Folder(spark, out_dir or new_scratch_path(spark, "pipeline"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = read_or_compute_table(
            spark, folder, name, partial(stage, spark, docs, sf_dir)
        )
    return docs
