"""A Bloom filter over the stored content keys, persisted as a table so it scales to any size.

Each key sets five bits in one 64-bit word, with one word per five stored rows. This uses about
three bytes per row and gives a false positive rate of about 1%. Building is a ``bit_or``
aggregate and probing is an equi-join, so no single node ever holds an entire filter.
"""

import json
import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.frames import collect_metadata
from driftload.functions import message
from driftload.functions.columns import collection_literal
from driftload.operators.skew import salted_lookup_join
from driftload.sources.folder import Folder, escape_glob

_KEYS_PER_WORD = 5
_BITS_PER_KEY = 5
_MIN_WORDS = 1024
_SIZES_FILE = "sizes.json"
_WORDS_TABLE = "words"
_WORD_KEYS = ["word_no", "table"]


class KeyFilter:
    """Bloom filters for all entity tables, persisted in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @classmethod
    def build(cls, stored_keys: DataFrame, path: str) -> "KeyFilter":
        """Build filters from ``(entity, sha_key)`` rows in a new folder, partitioned by entity."""
        key_filter = cls(stored_keys.sparkSession, path)
        filter_sizes = {
            entity: max(_MIN_WORDS, math.ceil(row_count / _KEYS_PER_WORD))
            for entity, row_count in collect_metadata(
                stored_keys.groupBy("entity").count(), "tables"
            )
        }
        words = (
            _placed(stored_keys, filter_sizes)
            .groupBy(*_WORD_KEYS)
            .agg(F.bit_or("key_bits").alias("bits"))
        )
        words.write.parquet(key_filter.folder.path(_WORDS_TABLE), partitionBy="table")
        key_filter.folder.write_text(_SIZES_FILE, json.dumps(filter_sizes))
        return key_filter

    def screen(self, df: DataFrame, row_id: str) -> DataFrame:
        """Add ``maybe_stored``, false only if the key is definitely not in the entity's table."""
        filter_sizes = json.loads(self.folder.read_text(_SIZES_FILE))
        words = self.spark.read.schema(
            "word_no bigint, bits bigint, table string"
        ).parquet(escape_glob(self.folder.path(_WORDS_TABLE)))
        all_bits_set = (
            F.col("bits").bitwiseAND(F.col("key_bits")).eqNullSafe(F.col("key_bits"))
        )
        return salted_lookup_join(
            _placed(df, filter_sizes), words, _WORD_KEYS, row_id
        ).select(*df.columns, all_bits_set.alias("maybe_stored"))


def _placed(df: DataFrame, filter_sizes: dict[str, int]) -> DataFrame:
    """Add each key's word index (``word_no``) and its bit mask within that word (``key_bits``).

    Keys of entities without a filter are still distributed by hash, but match no word.
    """
    word_hash = F.xxhash64("sha_key")
    bit_hash = F.xxhash64(F.lit(1), "sha_key")
    num_words = collection_literal(filter_sizes, "map<string,bigint>")[F.col("entity")]
    # Each 6-bit chunk of the hash selects one of the word's 64 bits.
    shifts = (
        F.shiftright(bit_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), s.cast("int"))
        for s in shifts
    )
    return df.withColumns(
        {
            "table": message.entity_folder(F.col("entity")),
            "word_no": F.coalesce(F.pmod(word_hash, num_words), word_hash),
            "key_bits": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
        }
    )
