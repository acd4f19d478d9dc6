"""A classifier that predicts a payload's entity from its keys.

The model is a single table of training message counts per feature and entity. A key set seen in
training is assigned its most frequent entity. Unseen key sets are scored by naive Bayes over their
individual keys. Predictions are made once per distinct key set, not once per message.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftload.functions import message
from driftload.operators.skew import salted_lookup_join
from driftload.sources.folder import escape_glob

_SMOOTHING = 0.01

# Payload keys are lowercase, so they cannot collide with these two synthetic feature types.
_ANY_PAYLOAD = "ANY"
_KEY_SET_PREFIX = "SET "


class EntityModel:
    """Entity classifier backed by training ``messages`` counts per ``feature`` and ``entity``."""

    def __init__(self, counts: DataFrame):
        self.counts = counts

    @classmethod
    def train(cls, examples: DataFrame) -> "EntityModel":
        """Train on rows with an ``entity`` label and sorted, distinct payload ``keys``."""
        return cls(
            examples.groupBy("entity", "keys")
            .count()
            .withColumn("key_set", _key_set_feature())
            .withColumn("feature", _features())
            .groupBy("feature", "entity")
            .agg(F.sum("count").alias("messages"))
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory as Parquet."""
        self.counts.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EntityModel":
        """Read a saved model."""
        schema = "feature string, entity string, messages bigint"
        return cls(spark.read.schema(schema).parquet(escape_glob(path)))

    def predict(self, df: DataFrame, id_column: str) -> DataFrame:
        """Add ``predicted_entity`` and ``confidence`` to rows with ``keys``; null if untrained."""
        df = df.withColumn("key_set", _key_set_feature())
        key_set_window = Window.partitionBy("key_set")
        seen_in_training = F.max("same_set").over(key_set_window) > 0
        likelihood = F.exp(F.col("score") - F.max("score").over(key_set_window))
        predictions = (
            self._scores(df.select("key_set", "keys").distinct())
            .withColumn(
                "weight",
                F.when(seen_in_training, F.col("same_set")).otherwise(likelihood),
            )
            .groupBy("key_set")
            .agg(
                F.min_by("entity", F.struct(-F.col("weight"), "entity")).alias(
                    "predicted_entity"
                ),
                F.round(F.max("weight") / F.sum("weight"), 9).alias("confidence"),
            )
        )
        return salted_lookup_join(df, predictions, ["key_set"], id_column).drop(
            "key_set"
        )

    def _scores(self, key_sets: DataFrame) -> DataFrame:
        """Return the exact match count (``same_set``) and log ``score`` per key set and entity."""
        feature = F.col("feature")
        messages = F.col("messages")
        is_key_set = feature == F.col("key_set")
        is_any_payload = feature == _ANY_PAYLOAD
        entity_total = F.sum(F.when(is_any_payload, messages))
        # Decimal sums are order-independent, so near ties resolve deterministically.
        log_weight = F.log1p(messages / _SMOOTHING).cast("decimal(18,9)")
        key_score = F.sum(F.when(is_key_set | is_any_payload, 0).otherwise(log_weight))
        score = (
            F.ln(entity_total)
            + key_score
            - F.col("key_count") * F.ln(2 + entity_total / _SMOOTHING)
        )
        features = key_sets.select(
            "key_set", F.size("keys").alias("key_count"), _features().alias("feature")
        )
        return (
            salted_lookup_join(features, self.counts, ["feature"], "key_set", "inner")
            .groupBy("key_set", "key_count", "entity")
            .agg(
                F.sum(F.when(is_key_set, messages).otherwise(0)).alias("same_set"),
                score.alias("score"),
            )
        )


def _key_set_feature() -> Column:
    return F.concat(F.lit(_KEY_SET_PREFIX), message.digest(F.to_json("keys")))


def _features() -> Column:
    return F.explode(F.concat(F.array(F.lit(_ANY_PAYLOAD), "key_set"), "keys"))
