"""Bad-record triage: group quarantined rows by root cause and recover usable data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload import names
from driftload.frames import with_column_evaluated_once
from driftload.functions import damage, message, payload
from driftload.functions.columns import alias_columns, let, string_map
from driftload.operators.entity_model import EntityModel
from driftload.operators.envelopes import quarantine_to_intake
from driftload.sources.scratch import materialize

# Maps each defect to the part of the message it affects.
_LEVELS = {
    names.ENVELOPE_BAD: "envelope",
    names.UNROUTED: "entity",
    names.PAYLOAD_BAD: "payload",
}


def group_by_cause(bad_records: DataFrame) -> DataFrame:
    """Summarize bad records by ``level``, ``cause`` and ``pattern``, with counts and an example.

    Every record is revalidated, regardless of its stored rejection reason. Records that pass get
    the cause 'sound' and can be replayed unchanged.
    """
    defect = F.col("defect")
    entity_name = F.col("entitylogicalname")
    malformed_text = F.when(
        defect == names.ENVELOPE_BAD, F.col("record_text")
    ).otherwise(F.col("entitydata"))
    finding = (
        F.when(defect.isNull(), damage.finding("sound"))
        .when(defect != names.UNROUTED, let(malformed_text, damage.diagnose))
        .when(entity_name != "", damage.finding("unfit_name", entity_name))
        .otherwise(damage.finding("missing"))
    )
    shortest_record = F.min(F.struct(F.length("entitystring"), "entitystring"))[
        "entitystring"
    ]
    return (
        with_column_evaluated_once(
            quarantine_to_intake(bad_records), "finding", finding
        )
        .groupBy(
            F.coalesce(string_map(_LEVELS)[defect], F.lit("none")).alias("level"),
            F.col("finding.cause").alias("cause"),
            damage.mask_variable_parts(F.col("finding.evidence")).alias("pattern"),
        )
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("process__id").alias("runs"),
            F.min("load_date").alias("first_rejected"),
            F.max("load_date").alias("last_rejected"),
            shortest_record.alias("example"),
        )
    )


def salvage(bad_records: DataFrame, min_confidence: float = 0.9) -> DataFrame:
    """Recover usable data from each distinct record that still fails validation.

    Only complete JSON members are kept; truncated values are never guessed. Truncation often drops
    the entity name, in which case it is inferred from the payload keys by a model trained on the
    other quarantined messages. ``repaired_record`` is a loadable envelope, or null if the entity
    or payload could not be recovered.
    """
    distinct_records = bad_records.groupBy("entitystring").agg(
        F.count("*").alias("copies"), F.min("load_date").alias("load_date")
    )
    intake = quarantine_to_intake(distinct_records)
    is_valid = F.isnull("defect")
    keys = F.coalesce(F.sort_array(payload.keys()), F.array())
    has_keys = F.size("keys") > 0
    recovered_df = materialize(
        _recover_fields(intake.where(~is_valid)).withColumn("keys", keys), "salvage"
    )
    labeled_df = recovered_df.where(F.isnotnull("entity") & has_keys).select(
        "entity", "keys"
    )
    model = EntityModel.train(
        labeled_df.union(intake.where(is_valid).select("entity", keys))
    )

    inferred_entity = F.when(
        has_keys & (F.col("confidence") >= min_confidence), F.col("predicted_entity")
    )
    entity = F.col("entitylogicalname")
    repaired_record = F.to_json(F.struct(*names.STANDARD_ENVELOPE_FIELDS))
    return (
        model.predict(recovered_df, "entitystring")
        .withColumn("entitylogicalname", F.coalesce("entity", inferred_entity))
        .select(
            "entitystring",
            "copies",
            F.col("load_date").alias("first_rejected"),
            entity.alias("entity"),
            (F.isnull("entity") & entity.isNotNull()).alias("entity_inferred"),
            F.col("messageid").alias("message__id"),
            F.size("keys").alias("fields_recovered"),
            "payload_complete",
            F.col("entitydata").alias("payload"),
            F.when(entity.isNotNull() & has_keys, repaired_record).alias(
                "repaired_record"
            ),
        )
    )


def _recover_fields(invalid_df: DataFrame) -> DataFrame:
    record = F.col("record_text")
    is_corrupt = F.col("defect") == names.ENVELOPE_BAD
    embedded_payload = let(
        damage.extract_text_after_key(record, "entitydata"), damage.unquote
    )
    raw_payload = F.when(is_corrupt, embedded_payload).otherwise(F.col("entitydata"))
    # Unquote again to handle double-encoded payloads.
    df = with_column_evaluated_once(
        invalid_df, "text", damage.extract_object_text(let(raw_payload, damage.unquote))
    )
    df = with_column_evaluated_once(df, "outline", damage.outline(F.col("text")))
    df = with_column_evaluated_once(
        df, "saved", damage.recover_json_object(F.col("text"), F.col("outline"))
    )

    full_payload = F.left("text", F.col("outline.length"))
    # Strip an unescaped payload first so that its keys are not mistaken for envelope fields.
    envelope_text = F.replace(record, F.coalesce(full_payload, F.lit("")))
    envelope_fields = {
        name: F.when(
            is_corrupt, damage.extract_string_field(envelope_text, name)
        ).otherwise(F.col(name))
        for name in names.STANDARD_ENVELOPE_FIELDS
        if name != "entitydata"
    }
    return (
        df.withColumnRenamed("message__id", "messageid")
        .select(
            "entitystring",
            "copies",
            "load_date",
            *alias_columns(envelope_fields),
            F.col("saved").alias("entitydata"),
            F.coalesce(F.col("saved") == full_payload, F.lit(False)).alias(
                "payload_complete"
            ),
        )
        .withColumn("entity", message.entity())
    )
