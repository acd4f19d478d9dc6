"""Allocate exact block quotas to shards as a full random shuffle would, without moving any blocks.

Each tree node represents a range of shards and holds a block count per source. Its left child
receives exactly its capacity in blocks, sampled without replacement, so the per-source counts follow
a multivariate hypergeometric distribution.

A node's blocks are treated as a sequence ordered by source. The number of the first x blocks
assigned to the left child is found by bisecting that sequence, with one hypergeometric draw per
step, seeded by its position in the tree. Each source can therefore compute its allocation from its
own start and end offsets, and the allocations sum exactly without colocating sources in a task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.frames import with_column_evaluated_once
from driftload.functions.columns import cache_expression, let, struct_of
from driftload.operators.skew import scan_in_order, sum_before

# The row count can double at each level, so repartition after this many levels.
_LEVELS_PER_STAGE = 4


def split_quotas(
    quotas_df: DataFrame, num_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Split ``(source, quota)`` rows into ``(source, quota, shard, first_draw, draws)`` rows.

    ``num_blocks`` is the sum of the quotas. Shard sizes differ by at most one block. Each source's
    draws are numbered from 0, and each shard gets ``draws`` consecutive ones. Rows with zero draws
    are omitted.
    """
    offsets_df = scan_in_order(
        quotas_df, [], ["source"], start=sum_before(F.col("quota"))
    )
    zero = F.lit(0).cast("bigint")
    root = struct_of(
        low=zero,
        high=zero + num_shards,
        start=F.col("start"),
        draws=F.col("quota"),
        first_draw=zero,
    )
    nodes_df = offsets_df.where("quota > 0").select(
        "source", "quota", F.inline(F.array(root))
    )
    low, high, start, draws = map(F.col, ("low", "high", "start", "draws"))
    middle = F.shiftright(low + high, 1)

    def capacity_before(shard: Column) -> Column:
        return shard * (num_blocks // num_shards) + F.least(
            shard, F.lit(num_blocks % num_shards)
        )

    num_partitions = quotas_df.sparkSession.sparkContext.defaultParallelism
    node_offset = capacity_before(low)
    capacity_cols = {
        "room": capacity_before(high) - node_offset,
        "left": capacity_before(middle) - node_offset,
    }
    left_start = F.col("sent")[0]
    left_draws = F.col("sent")[1] - F.col("sent")[0]
    first_draw = F.col("first_draw")
    children = F.array(
        struct_of(
            low=low,
            high=middle,
            start=left_start,
            draws=left_draws,
            first_draw=first_draw,
        ),
        struct_of(
            low=middle,
            high=high,
            start=start - left_start,
            draws=draws - left_draws,
            first_draw=first_draw + left_draws,
        ),
    )
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition(num_partitions, low, start)
        split_df = with_column_evaluated_once(
            nodes_df.withColumns(capacity_cols), "sent", _count_left_blocks(seed)
        )
        nodes_df = split_df.select("source", "quota", F.inline(children)).where(
            draws > 0
        )
    return nodes_df.select("source", "quota", low.alias("shard"), "first_draw", "draws")


def hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of ``successes`` in ``draws`` taken without replacement from ``total``.

    Uses the Gumbel-max trick: select the outcome with the highest log-probability plus Gumbel
    noise. Outcomes beyond Hoeffding's bound for a probability of 10^-17 are skipped, leaving about
    9 sqrt(n) to evaluate.
    """
    mean = draws * F.try_divide(successes, total)
    max_deviation = 4.5 * F.sqrt(
        F.least(successes, draws, total - successes, total - draws)
    )
    lower_bound = F.greatest(
        F.lit(0), draws + successes - total, F.floor(mean - max_deviation)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + max_deviation))

    def update_argmax(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, outcome), 12) + 0.5) / float(
            1 << 52
        )
        partial_ratio = (successes - outcome) / (outcome + 1) * (draws - outcome)
        next_log_weight = acc["weight"] + F.ln(
            partial_ratio / (total - successes - draws + outcome + 1)
        )
        candidate = struct_of(
            score=acc["weight"] - F.ln(-F.ln(uniform)), outcome=outcome
        )
        return struct_of(
            weight=next_log_weight, entry=F.greatest(acc["entry"], candidate)
        )

    initial = struct_of(
        weight=0.0, entry=struct_of(score=float("-inf"), outcome=lower_bound)
    )
    return F.aggregate(F.sequence(lower_bound, upper_bound), initial, update_argmax)[
        "entry"
    ]["outcome"]


@cache_expression
def _count_left_blocks(seed: int) -> Column:
    """Count the blocks assigned to the left child before a source's start and end offsets."""
    capacity = F.col("room")
    zero = F.lit(0).cast("bigint")

    def count_left_before(offset: Column) -> Column:
        def bisect(acc: Column, _: Column) -> Column:
            start, size, left_count, prefix_count = (
                acc[n] for n in ("start", "size", "going", "passed")
            )
            half = F.shiftright(size, 1)

            def select_half(lower_count: Column) -> Column:
                lower_half = struct_of(
                    start=start, size=half, going=lower_count, passed=prefix_count
                )
                upper_half = struct_of(
                    start=start + half,
                    size=size - half,
                    going=left_count - lower_count,
                    passed=prefix_count + lower_count,
                )
                return F.when(offset < start + half, lower_half).otherwise(upper_half)

            draw_seed = F.xxhash64(F.lit(seed), "low", "high", start, size)
            draw = hypergeometric(size, left_count, half, draw_seed)
            return F.when(start == offset, acc).otherwise(let(draw, select_half))

        initial = struct_of(start=zero, size=capacity, going=F.col("left"), passed=zero)
        steps = F.sequence(F.lit(0), F.length(F.bin(capacity)))
        interior_count = F.aggregate(steps, initial, bisect)["passed"]
        return F.when(offset == capacity, F.col("left")).otherwise(interior_count)

    return F.transform(
        F.array("start", F.col("start") + F.col("draws")), count_left_before
    )
