"""Test SimHash fingerprints and groups against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from driftload.llm.hamming_join import HammingJoin, find_links, remaining_tiles
from driftload.llm.simhash import drop_near_duplicates, near_duplicate_groups
from driftload.sources.scratch import Scratch
from tests.llm import plain
from tests.llm.corpora import (
    preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(1), []
    for _ in range(12):
        words = generate_text(rng, 900).split(" ")
        for _ in range(8):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0].upper(), *["three short words"] * 40]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def test_groups_match_brute_force(large, rows):
    actual = near_duplicate_groups(
        add_conflicting_columns(table(large, rows), "fingerprint")
    ).collect()
    expected = plain.simhash_groups(rows)
    assert_same_rows(
        [(row[0], row.fingerprint % 2**64, row[2]) for row in actual], expected
    )
    assert (
        len({group for *_, group in expected})
        < len({value for _, value, _ in expected}) - 20
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    deduplicated = drop_near_duplicates(
        add_conflicting_columns(table(spark, rows))
    ).collect()
    groups = plain.components({plain.simhash(text) for _, text in rows}, 4)
    min_id_by_group = {
        min(groups[value]): doc_id for _, value, doc_id in plain.simhash_groups(rows)
    }
    assert_same_rows(
        [(min(groups[plain.simhash(r.text)]), r.doc_id) for r in deduplicated],
        min_id_by_group.items(),
    )
    assert all(
        preserves_conflicting_columns(row) and (row.doc_id, row.text) in rows
        for row in deduplicated
    )


@pytest.mark.parametrize(
    "join",
    [
        HammingJoin(),
        HammingJoin(4, 8, 1, tile_size=40),
        HammingJoin(4, 2, 1, tile_size=4),
        HammingJoin(6, 4, 2, 100),
        HammingJoin(0),
    ],
)
def test_links_preserve_components_across_grids_and_skewed_cells(large, join):
    rng = random.Random(2)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < 900:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 8)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    signed = np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()
    with Scratch(large, "test") as scratch:
        links = find_links(
            table(large, zip(signed), "fingerprint bigint"), join, scratch
        ).collect()
    groups = {value: {value} for value in fingerprints}
    for src, dst in links:
        merged = groups[src % 2**64] | groups[dst % 2**64]
        groups.update(dict.fromkeys(merged, merged))
    assert groups == plain.components(fingerprints, join.max_distance)


def test_component_is_tiled_only_against_other_components_in_its_cell(spark):
    large_component = range(2000)
    singletons = (-1, -2, -3)
    rows = [(cell, value, 0) for cell in (1, 2) for value in large_component] + [
        (1, n, n) for n in singletons
    ]
    members_df = table(spark, rows, "cell bigint, fingerprint bigint, component bigint")
    with Scratch(spark, "test") as scratch:
        assignments = remaining_tiles(members_df, 20, scratch).collect()
    assert len(assignments) < 2 * len(large_component)
    for singleton in singletons:
        tiles = {tile for tile, value in assignments if value == singleton}
        assert {value for tile, value in assignments if tile in tiles} == {
            *large_component,
            *singletons,
        }


def test_grid_bands_increase_with_corpus_size():
    bands = [HammingJoin().sized_for(10**power).grid_bands for power in (0, 7, 9, 11)]
    assert 3 == bands[0] == bands[1] < bands[2] < bands[3]
    assert HammingJoin(4, 8).sized_for(10**15).grid_bands == 4


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_point_hamming_distance_equals_manhattan_distance_of_segment_counts(bits):
    values = np.random.default_rng(3).integers(-(2**63), 2**63, 400)
    counts = (
        np.unpackbits(values.view(np.uint8))
        .reshape(400, -1, bits)
        .sum(axis=2, dtype=int)
    )
    points = HammingJoin(segment_bits=bits).points(values).view(np.uint64)
    manhattan = np.abs(np.diff(counts, axis=0)).sum(axis=1)
    assert (np.bitwise_count(points[1:] ^ points[:-1]) == manhattan).all()
    assert (
        manhattan <= np.bitwise_count((values[1:] ^ values[:-1]).view(np.uint64))
    ).all()


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
