"""Near-duplicate detection with 64-bit SimHash fingerprints of word shingles.

Fingerprints are deduplicated before the similarity search, so exact duplicates cost only one
aggregation. Distinct fingerprints are linked by :mod:`driftload.llm.hamming_join`, and each
connected component forms a group.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from driftload.llm.corpus import (
    document_key,
    fetch_documents,
    sanitize_text,
    use_small_batches,
)
from driftload.llm.hamming_join import HammingJoin, find_links
from driftload.operators.graph import connected_components
from driftload.operators.skew import salted_lookup_join
from driftload.sources.scratch import Scratch, materialize

_HASH_SEED = 42

# Maximum shingles per batch, so that the 16-bit counters cannot overflow.
_SHINGLES_PER_STEP = 2**16 - 1


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a ``bigint`` fingerprint whose bits are those set in over half the shingle hashes.

    Only ASCII letters are lowercased. Shingles are space-joined, hashed with XXH64 and weighted by
    frequency. A text with too few words forms one shingle; a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _compute_simhash(text_bytes or b"", shingle_words)
            for text_bytes in texts.to_pylist()
        ]
        return pa.array(values, pa.int64())

    return fingerprints(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, join_config: HammingJoin = HammingJoin()
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicates.

    ``component_id`` is the minimum id in the connected component, and is null only if all its ids
    are null. Null and empty texts have fingerprint 0 and are linked like any other text.
    """
    with Scratch(docs.sparkSession, "simhash") as scratch:
        fingerprints_df = _materialize_fingerprints(docs, shingle_words, scratch)
        leaders_df = scratch.table(
            _find_group_leaders(fingerprints_df, join_config, scratch)
        )
        groups_df = salted_lookup_join(
            fingerprints_df, leaders_df, ["fingerprint"], "key"
        ).select(
            "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
        )
        return materialize(groups_df, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, join_config: HammingJoin = HammingJoin()
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with columns unchanged.

    The row with the minimum id is kept. Ties are broken deterministically by content.
    """
    with Scratch(docs.sparkSession, "simhash") as scratch:
        leaders_df = _find_group_leaders(
            _materialize_fingerprints(docs, shingle_words, scratch),
            join_config,
            scratch,
        )
        leader_keys_df = leaders_df.where("first = leader").select(
            F.col("leader").alias("key")
        )
        return fetch_documents(
            docs, document_key(), materialize(leader_keys_df, "group-leaders")
        )


def _materialize_fingerprints(
    docs: DataFrame, shingle_words: int, scratch: Scratch
) -> DataFrame:
    use_small_batches(docs.sparkSession)
    fingerprints_df = docs.select(
        document_key(), simhash(sanitize_text(), shingle_words)
    )
    return scratch.table(fingerprints_df.toDF("key", "fingerprint"))


def _find_group_leaders(
    fingerprints_df: DataFrame, join_config: HammingJoin, scratch: Scratch
) -> DataFrame:
    """Return the minimum document key of each fingerprint (``first``) and its group (``leader``)."""
    distinct_df = scratch.table(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components_df = connected_components(find_links(distinct_df, join_config, scratch))
    members_df = distinct_df.join(
        components_df.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members_df = scratch.table(members_df)
    linked_df = members_df.where("component IS NOT NULL")
    singletons_df = members_df.where("component IS NULL")
    leaders_df = linked_df.groupBy("component").agg(F.min("first").alias("leader"))
    with_leader_df = salted_lookup_join(
        linked_df, leaders_df, ["component"], "fingerprint"
    )
    return with_leader_df.unionByName(
        singletons_df.withColumn("leader", F.col("first"))
    ).drop("component")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
