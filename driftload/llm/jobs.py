"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains ``documents.parquet`` (doc_id, text, source), ``labels.parquet`` (doc_id,
quality) and ``pages.parquet`` (page_id, url, html), and is never modified.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm import bpe, quality, warc
from driftload.llm.corpus import read_table
from driftload.llm.line_dedup import remove_repeated_runs
from driftload.llm.mixing import Mixer, Mixture
from driftload.llm.simhash import near_duplicate_groups
from driftload.operators.skew import rows_before, scan_in_order
from driftload.sources.scratch import new_scratch_path


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    files = warc.write_warc(pages, out_dir or new_scratch_path(spark, "warc"))
    records = warc.resolve_revisits(warc.read_warc(files, contents=False).records)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's counts and classification."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return quality.evaluate_quality(docs, rules).drop("text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_runs(docs)
    return deduplicated.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("bigint")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`tiered_mixture` uses from each document."""
    return tiered_mixture(read_table(spark, data_dir, "documents")).usage()


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return with_token_ids(docs, bpe.Vocabulary.load(folder=tokenizer_dir)).drop(
        "token_ids"
    )


def tiered_mixture(docs: DataFrame) -> Mixture:
    """Build a corpus-sized mixture. Source weights cycle 1, 2, 3 in name order, nulls last."""
    mixer = Mixer(docs)
    sources = mixer.sources().withColumn("unnamed", F.isnull("source"))
    ranked = scan_in_order(sources, [], ["unnamed", "source"], rank=rows_before())
    return mixer.mix(ranked.select("source", (F.col("rank") % 3 + 1).alias("weight")))


def with_token_ids(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Return each row's ``token_ids`` with checksums for verifying the ids and decoded text."""
    ids = F.col("token_ids")
    return bpe.encode(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        _ids_sha256(ids).alias("ids_sha256"),
        F.sha2(bpe.decode(ids, vocabulary), 256).alias("decoded_sha256"),
        ids,
    )


def _ids_sha256(token_ids: Column) -> Column:
    @F.arrow_udf("string")
    def compute_digests(ids: pa.Array) -> pa.Array:
        buffers = (row.values.to_numpy().astype("<u4") for row in ids)
        return pa.array(
            [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
        )

    return compute_digests(token_ids)
