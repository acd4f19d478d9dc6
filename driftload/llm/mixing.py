"""Mix sources by target weight into shuffled, equally sized shards.

1. Each source gets a target word count based on its weight, capped at a maximum number of passes.
2. Its documents are concatenated in pseudo-random order, over repeated passes, up to the target.
   A document that would exceed the target is skipped in favor of shorter ones. The sequence is
   split into blocks, and the block count is the source's quota.
3. :mod:`driftload.llm.splitting_tree` distributes the quotas across the shards.
4. Each shard samples a disjoint range of a permutation of each source's blocks, so every block is
   assigned exactly once. Rows are then shuffled within each shard.

Planning uses only built-in expressions on one narrow row per document. Text is joined in last.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftload import settings
from driftload.functions.columns import struct_of
from driftload.llm.corpus import (
    WORD_PATTERN,
    document_key,
    fetch_documents,
    sanitize_text,
)
from driftload.llm.splitting_tree import split_quotas
from driftload.operators.skew import scan_in_order, sum_before
from driftload.sources.scratch import materialize

# A prime larger than any quota, so multiplying by it modulo the quota permutes the block indices.
_PRIME = 2**61 - 1

# Above this rank limit, Spark would shuffle all rows of a source to one task to compute the top k.
_MAX_LOOKAHEAD = 1000


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings for a mix.

    The mix has ``share`` times the corpus word count and includes each document at most
    ``max_passes`` times. It has at least ``min_shards`` shards, and more if they would exceed
    ``shard_words``. The next ``lookahead`` documents of a source are candidates for filling the
    remaining gap to its target.
    """

    share: float = 1.0
    max_passes: int = 3
    block_words: int = 2048
    shard_words: int = 1 << 22
    min_shards: int = 64
    lookahead: int = 256
    seed: int = 0

    def __post_init__(self):
        sizes = (
            self.max_passes,
            self.block_words,
            self.shard_words,
            self.min_shards,
            self.lookahead,
        )
        if self.share < 0 or min(sizes) < 1:
            raise ValueError(
                "share must not be negative, and passes and sizes must be positive"
            )
        if self.lookahead > _MAX_LOOKAHEAD:
            raise ValueError(f"lookahead must be at most {_MAX_LOOKAHEAD}")


class Mixer:
    """Builds mixes from a corpus with ``doc_id``, ``text`` and ``source``, counting words once.

    Null is treated as a regular source value. Duplicate rows are counted separately. Documents with
    no words, including null texts, have size 0 and are never sampled.
    """

    def __init__(self, docs: DataFrame):
        self._docs = docs
        # Wrap the source in a struct to make it a null-safe join key.
        doc_sizes = docs.select(
            document_key("source").alias("key"),
            struct_of(name=F.col("source")).alias("source"),
            F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        )
        self._sizes = materialize(doc_sizes, "document-sizes")
        source_sizes = self._sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        self._sources = materialize(source_sizes, "source-sizes")

    def sources(self) -> DataFrame:
        """Return ``(source, source_size)``, with sizes in words."""
        return self._sources.withColumn("source", F.col("source.name"))

    def mix(self, weights: DataFrame, config: MixConfig = MixConfig()) -> "Mixture":
        """Plan a deterministic mix from ``(source, weight)`` rows.

        Weights are summed per source, and sources without a positive weight are not sampled.
        Documents are never split, so a source can miss its target (rounded to whole words) by up to
        half the size of the shortest candidate document that did not fit.
        """
        targets = materialize(
            _with_source_targets(self._sources, weights, config), "source-targets"
        )
        doc_offsets = materialize(
            _with_source_offsets(self._sizes, targets, config), "source-tapes"
        )
        return Mixture(
            self._docs,
            doc_offsets,
            _assign_copies_to_blocks(
                doc_offsets, _assign_blocks_to_shards(targets, config), config
            ),
        )


class Mixture:
    """A planned mix: the sampled document copies and their shard assignments."""

    def __init__(self, docs: DataFrame, doc_offsets: DataFrame, assignments: DataFrame):
        self._docs = docs
        self._tape = doc_offsets
        self._placed = assignments

    def documents(self) -> DataFrame:
        """Return one row per sampled copy, with its ``shard``, ``pass_no`` and ``shuffle_key``.

        Rows are partitioned by shard and sorted by shuffle key within each shard, ready to write.
        """
        assignments = self._placed.select("key", "shard", "pass_no", "shuffle_key")
        sampled_docs = fetch_documents(self._docs, document_key("source"), assignments)
        return sampled_docs.repartition("shard").sortWithinPartitions(
            "shard", "shuffle_key"
        )

    def usage(self) -> DataFrame:
        """Return each input row's size, source size and target, and words sampled (``taken``)."""
        join_keys = ["key", "offset", "size"]
        sorted_shards = F.sort_array(F.collect_list("shard")).alias("shards")
        doc_shards = self._placed.groupBy(*join_keys).agg(sorted_shards)
        shards = F.coalesce("shards", F.array().cast("array<bigint>"))
        return self._tape.join(doc_shards, join_keys, "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (F.size(shards) * F.col("size")).alias("taken"),
            F.col("source.name").alias("source"),
            shards.alias("shards"),
        )


def _with_source_targets(
    sources: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Add ``target``: words allocated by weight, redistributing any excess over a source's cap.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. For each source,
    assume all preceding sources are capped and allocate the remainder by weight. The words per unit
    of weight peak at the source for which that assumption holds.
    """
    weight = F.col("weight")
    source_weights = weights.groupBy(
        struct_of(name=F.col("source")).alias("source")
    ).agg(F.sum(weight.cast("double")).alias("weight"))
    weighted = sources.join(source_weights.where(weight > 0), "source", "left")
    cap = F.when(
        weight.isNotNull(), config.max_passes * F.col("source_size")
    ).otherwise(0)
    weighted = materialize(
        weighted.withColumns({"cap": cap, "fill": cap / weight}), "source-caps"
    )
    total_words, total_weight = weighted.agg(
        F.sum("source_size"), F.sum(weight)
    ).first()
    prefix_sums = scan_in_order(
        weighted.where(weight.isNotNull()),
        [],
        ["fill", "source"],
        cap_before=sum_before(F.col("cap")),
        weight_before=sum_before(weight),
    )
    remaining_weight = F.greatest(F.lit(total_weight) - F.col("weight_before"), weight)
    words_per_weight = (
        config.share * (total_words or 0) - F.col("cap_before")
    ) / remaining_weight
    scale_factor = prefix_sums.agg(F.max(words_per_weight)).first()[0] or 0.0
    return weighted.select(
        "source", "source_size", F.least("cap", scale_factor * weight).alias("target")
    )


def _with_source_offsets(
    doc_sizes: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the source's target and ``offset``, its cumulative word count before each document.

    Documents are ordered by hash. The leading hash bits split even a skewed source into balanced
    buckets that are summed in parallel. The number of buckets does not affect the offsets.
    """
    bucket_bits = (
        4 * settings.SHUFFLE_PARTITIONS.of(doc_sizes.sparkSession)
    ).bit_length()
    sort_key = F.xxhash64(F.lit(config.seed), "key")
    bucketed = doc_sizes.withColumns(
        {"order": sort_key, "stretch": F.shiftright(sort_key, 64 - bucket_bits)}
    )
    bucket_sizes = bucketed.groupBy("source", "stretch").agg(
        F.sum("size").alias("words")
    )
    source_window = Window.partitionBy("source").orderBy("stretch")
    bucket_offsets = bucket_sizes.withColumn(
        "start", F.sum("words").over(source_window) - F.col("words")
    )
    bucket_window = (
        Window.partitionBy("source", "stretch")
        .orderBy("order", "key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = F.col("start") + F.sum("size").over(bucket_window) - F.col("size")
    return bucketed.join(
        bucket_offsets.join(targets, "source"), ["source", "stretch"]
    ).select("key", "source", "size", "source_size", "target", offset.alias("offset"))


def _assign_blocks_to_shards(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``(source, block, shard)`` for every block in each source's quota."""
    quotas = targets.select(
        "source", F.ceil(F.col("target") / config.block_words).alias("quota")
    )
    num_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    num_shards = max(
        config.min_shards,
        math.ceil(num_blocks * config.block_words / config.shard_words),
    )
    draw_indices = F.sequence("first_draw", F.col("first_draw") + F.col("draws") - 1)
    shift = F.xxhash64(F.lit(config.seed), "source")
    block = F.pmod(F.col("draw").cast("decimal(18,0)") * _PRIME + shift, "quota").cast(
        "bigint"
    )
    shard_draws = split_quotas(quotas, num_blocks, num_shards, config.seed).withColumn(
        "draw", F.explode(draw_indices)
    )
    return materialize(
        shard_draws.select("source", block.alias("block"), "shard"), "drawn-blocks"
    )


def _assign_copies_to_blocks(
    doc_offsets: DataFrame, blocks: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per sampled copy, assigned to the block that contains its midpoint."""
    pass_numbers = F.explode(F.sequence(F.lit(0), F.lit(config.max_passes - 1)))
    pass_start = F.col("pass_no") * F.col("source_size")
    target_words = F.round("target").cast("bigint")
    candidates = (
        doc_offsets.withColumn("pass_no", pass_numbers)
        .where((F.col("size") > 0) & (pass_start < target_words))
        .select(
            "source",
            target_words.alias("goal"),
            (pass_start + F.col("offset")).alias("start"),
            F.struct("size", "offset", "pass_no", "key").alias("copy"),
        )
    )
    fits_target = F.col("start") + F.col("copy.size") <= F.col("goal")
    sampled = (
        candidates.where(fits_target)
        .drop("goal")
        .unionByName(_fill_quota_gaps(candidates.where(~fits_target), config.lookahead))
    )
    block = F.floor((F.col("start") + F.col("copy.size") / 2) / config.block_words)
    return (
        sampled.select("source", "copy.*", block.alias("block"))
        .withColumn(
            "shuffle_key", F.xxhash64(F.lit(config.seed), "key", "offset", "pass_no")
        )
        .join(blocks, ["source", "block"])
    )


def _fill_quota_gaps(overflow: DataFrame, lookahead: int) -> DataFrame:
    """Return ``(source, start, copy)`` for the copies that fill the remaining gap to ``goal``.

    Candidates are added greedily, in order, if they still fit. The shortest remaining candidate is
    then appended if it brings the total closer to the target.
    """
    candidates = F.col("waiting")
    target_words = F.col("goal")

    def append_if(acc: Column, candidate: Column, condition: Column) -> Column:
        selected = F.array_append(
            acc["moved"], struct_of(start=acc["end"], copy=candidate)
        )
        updated = struct_of(end=acc["end"] + candidate["size"], moved=selected)
        return F.when(condition, updated).otherwise(acc)

    def append_if_fits(acc: Column, candidate: Column) -> Column:
        return append_if(acc, candidate, acc["end"] + candidate["size"] <= target_words)

    def finalize_selection(acc: Column) -> Column:
        shortest = F.array_min(F.array_except(candidates["copy"], acc["moved"]["copy"]))
        return append_if(
            acc, shortest, acc["end"] + shortest["size"] / 2 < target_words
        )["moved"]

    initial_state = struct_of(
        end=candidates[0]["start"], moved=F.slice(candidates, 1, 0)
    )
    # Spark pushes the rank limit down to each partition before shuffling by source.
    rank = F.row_number().over(Window.partitionBy("source").orderBy("start"))
    return (
        overflow.withColumn("rank", rank)
        .where(F.col("rank") <= lookahead)
        .groupBy("source", "goal")
        .agg(F.sort_array(F.collect_list(F.struct("start", "copy"))).alias("waiting"))
        .select(
            "source",
            F.inline(
                F.aggregate(
                    candidates["copy"],
                    initial_state,
                    append_if_fits,
                    finalize_selection,
                )
            ),
        )
    )
