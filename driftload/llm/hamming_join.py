"""Hamming distance self-join of 64-bit fingerprints, using per-segment bit counts.

A fingerprint is split into segments, and each segment's popcount is one coordinate of a point.
A flipped bit moves the point by one step, so the Manhattan distance of two points never exceeds the
Hamming distance of their fingerprints, and a range join on the points has no false negatives.

The range join uses grids. The axes are divided into ``max_distance + grid_bands`` bands. Points
within range differ in at most ``max_distance`` bands, so they share a cell in one of the grids
built from each combination of ``grid_bands`` bands. Within a cell, candidate pairs are filtered by
Manhattan distance and then verified by Hamming distance. Each task returns only a spanning forest
of the edges that it finds.

Oversized cells are searched in two passes. The first splits the cell into disjoint tiles, which is
enough to connect most of a large cluster of near-duplicates. The second compares only members
outside the cell's largest component with the rest, avoiding an all-pairs search of that cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations, count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.functions.columns import collection_literal
from driftload.operators.graph import connected_components
from driftload.operators.skew import salted_lookup_join
from driftload.sources.scratch import Scratch

# Estimated cost of shuffling one point to its cell, measured in pairwise comparisons.
_SHUFFLE_COST = 100


@dataclass(frozen=True)
class HammingJoin:
    """Links fingerprints that differ in at most ``max_distance`` bits.

    The other fields affect only performance. Narrow segments are the most selective: of all pairs
    of random fingerprints, 4 in 10^3 are within Manhattan distance 4 with ``segment_bits`` 8, and
    3 in 10^9 with 2. More ``grid_bands`` give sparser cells but more grids; the value is a minimum
    that is raised for large corpora. A task searches about ``tile_size`` fingerprints at a time.
    """

    max_distance: int = 4
    segment_bits: int = 2
    grid_bands: int = 3
    tile_size: int = 2048

    def __post_init__(self):
        if self.segment_bits not in (1, 2, 4, 8):
            raise ValueError("segment_bits must be 1, 2, 4 or 8")
        if self.max_distance < 0 or self.grid_bands < 1 or self.tile_size < 2:
            raise ValueError(
                "needs max_distance >= 0, grid_bands >= 1 and tile_size >= 2"
            )
        if self.max_distance + self.grid_bands > 64 // self.segment_bits:
            raise ValueError("max_distance + grid_bands exceeds the number of segments")

    def sized_for(self, n_fingerprints: int) -> "HammingJoin":
        """Return a copy with ``grid_bands`` raised as needed to minimize the estimated cost."""
        n_axes = 64 // self.segment_bits
        collision_prob = (
            comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )

        def estimate_cost(grid_bands: int) -> float:
            n_bands = self.max_distance + grid_bands
            expected_cell_size = n_fingerprints * collision_prob ** (
                n_axes * grid_bands / n_bands
            )
            return comb(n_bands, grid_bands) * (_SHUFFLE_COST + expected_cell_size)

        candidates = range(self.grid_bands, n_axes - self.max_distance + 1)
        return replace(self, grid_bands=min(candidates, key=estimate_cost))

    def points(self, fingerprints: np.ndarray) -> np.ndarray:
        """Replace each segment with its popcount, encoded in unary.

        In this encoding the Manhattan distance of two points is the popcount of their XOR.
        """
        width = self.segment_bits
        byte_values = np.arange(256)
        unary_table = np.zeros(256, np.int64)
        for shift in range(0, 8, width):
            popcounts = np.bitwise_count(
                byte_values >> shift & (1 << width) - 1
            ).astype(np.int64)
            unary_table |= (1 << popcounts) - 1 << shift
        return unary_table.astype(np.uint8)[fingerprints.view(np.uint8)].view(np.int64)

    def grid_masks(self) -> list[int]:
        """Return one bitmask per grid, selecting that grid's axes from a point."""
        shifts = range(0, 64, self.segment_bits)
        n_bands = self.max_distance + self.grid_bands
        axis_masks = [(1 << self.segment_bits) - 1 << shift for shift in shifts]
        band_masks = [sum(axis_masks[band::n_bands]) for band in range(n_bands)]
        masks = np.array(
            list(map(sum, combinations(band_masks, self.grid_bands))), np.uint64
        )
        return masks.view(np.int64).tolist()

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a spanning forest per tile from ``(tile, fingerprint)`` rows sorted by tile."""
        for tiles, fingerprints in _rebatch_by_tile(batches):
            roots = self._roots(tiles, fingerprints)
            has_edge = fingerprints[roots] != fingerprints
            yield pa.record_batch(
                {"a": fingerprints[has_edge], "b": fingerprints[roots[has_edge]]}
            )

    def _roots(self, tiles: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return the lowest row index in each row's connected component within its tile."""
        points = self.points(fingerprints)
        roots = np.arange(len(tiles))
        left = np.arange(len(tiles))
        tile_ends = np.searchsorted(tiles, tiles, side="right")
        for offset in count(1):
            left = left[left + offset < tile_ends[left]]
            if not len(left):
                return roots
            candidates = left[roots[left] != roots[left + offset]]
            for values in (points, fingerprints):
                candidates = candidates[
                    np.bitwise_count(_xor(values, candidates, offset))
                    <= self.max_distance
                ]
            roots = _union_components(roots, candidates, candidates + offset)


def find_links(
    fingerprints: DataFrame, join: HammingJoin, scratch: Scratch
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of matching pairs.
    """
    join = join.sized_for(fingerprints.count())
    cells = _assign_cells(fingerprints, join)
    tile_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / join.tile_size).alias("tiles")
    )
    oversized_cells = scratch.table(tile_counts.where("tiles > 1"))
    sized_cells = salted_lookup_join(cells, oversized_cells, ["cell"], "fingerprint")
    salt = F.pmod(F.xxhash64("cell", "fingerprint"), F.coalesce("tiles", F.lit(1)))
    edges = scratch.table(
        _search_tiles(sized_cells.withColumn("tile", F.xxhash64("cell", salt)), join)
    )
    if oversized_cells.isEmpty():
        return edges
    components = connected_components(edges).toDF("fingerprint", "component")
    members = (
        sized_cells.where("tiles > 1")
        .join(components.hint("merge"), "fingerprint", "left")
        .select(
            "cell",
            "fingerprint",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    tiles = remaining_tiles(scratch.table(members), join.tile_size, scratch)
    return edges.union(scratch.table(_search_tiles(tiles, join)))


def remaining_tiles(members: DataFrame, tile_size: int, scratch: Scratch) -> DataFrame:
    """Build second-pass ``(tile, fingerprint)`` rows from ``(cell, fingerprint, component)`` rows.

    Any two members of a cell share a tile, unless both are in its *core*, the largest component.
    Core and non-core members are hashed into separate blocks, and each tile pairs a non-core block
    with one other block.
    """
    size, rest_blocks, core_blocks = map(F.col, ("count", "rest_blocks", "core_blocks"))
    layouts = (
        members.groupBy("cell", "component")
        .count()
        .groupBy("cell")
        .agg(
            F.max(F.struct(size, "component"))["component"].alias("core"),
            F.ceil(2 * F.max(size) / tile_size).alias("core_blocks"),
            F.ceil(2 * (F.sum(size) - F.max(size)) / tile_size).alias("rest_blocks"),
        )
        .where(rest_blocks > 0)
    )
    in_core = F.col("component") == F.col("core")
    member_hash = F.xxhash64("fingerprint")
    core_block = rest_blocks + F.pmod(member_hash, core_blocks)
    paired_block = F.col("partner")
    block = F.when(in_core, core_block).otherwise(F.pmod(member_hash, rest_blocks))
    n_paired_blocks = F.when(in_core, rest_blocks).otherwise(rest_blocks + core_blocks)
    tile = F.xxhash64(
        "cell", F.least(block, paired_block), F.greatest(block, paired_block)
    )
    return (
        salted_lookup_join(
            members, scratch.table(layouts), ["cell"], "fingerprint", "inner"
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .where(paired_block != block)
        .select(tile.alias("tile"), "fingerprint")
    )


def _assign_cells(fingerprints: DataFrame, join: HammingJoin) -> DataFrame:
    """Return one ``(fingerprint, cell)`` row per fingerprint and grid."""

    @F.arrow_udf("bigint")
    def embed(values: pa.Array) -> pa.Array:
        return pa.array(join.points(values.to_numpy()))

    grids = F.explode(collection_literal(join.grid_masks(), "array<bigint>")).alias(
        "grid"
    )
    cell = F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid"))).alias("cell")
    points = fingerprints.select("fingerprint", embed("fingerprint").alias("point"))
    return points.select("*", grids).select("fingerprint", cell)


def _search_tiles(tiles: DataFrame, join: HammingJoin) -> DataFrame:
    partitioned = tiles.select("tile", "fingerprint").repartition("tile")
    ordered = partitioned.sortWithinPartitions("tile", "fingerprint")
    return ordered.mapInArrow(join.search, "a bigint, b bigint").distinct()


def _xor(values: np.ndarray, row_ids: np.ndarray, offset: int) -> np.ndarray:
    return (values[row_ids] ^ values[row_ids + offset]).view(np.uint64)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by tile so that no tile spans multiple batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the union-find roots after merging each pair of rows from ``left`` and ``right``."""
    while (is_disjoint := roots[left] != roots[right]).any():
        root_pairs = roots[left[is_disjoint]], roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
