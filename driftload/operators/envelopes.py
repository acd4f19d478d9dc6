"""Normalize raw records and queue rows into *intake* rows, the common input schema for loads.

An intake row has a unique ``position`` in arrival order, its ``batch_path``, the ``record_text``
(null for queue rows), the five envelope columns, ``entitydata``, an ``extras`` map of any
additional envelope fields, the payload's ``member_names``, its ``entity``, and a ``defect`` that is
null for a valid message.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload import names
from driftload.frames import with_column_evaluated_once, repartition_for_parsing
from driftload.functions import json_text, message, payload, times
from driftload.functions.columns import cache_expression, let, string_array, string_map
from driftload.stamp import RunStamp

_MAIN_FIELDS = ("messageid", "entitylogicalname", "eventtype", "entitydata")

# Row number field that older runs added to quarantined envelopes.
_LEGACY_ROW_INDEX = "columnindex"


def with_envelope(records: DataFrame) -> DataFrame:
    """Add ``envelope``, a map of the record's fields, null unless it is exactly one JSON object."""
    return with_column_evaluated_once(records, "envelope", _parse_record_fields())


@cache_expression
def _parse_record_fields() -> Column:
    return json_text.texts(F.col("record_text"))


@cache_expression
def _extra_envelope_fields(*ignored: str) -> Column:
    known_fields = sorted(
        {*names.STANDARD_ENVELOPE_FIELDS, *names.SYSTEM_COLUMNS, *ignored}
    )
    extra_fields = F.map_filter(
        "envelope", lambda name, _: ~F.lower(name).isin(known_fields)
    )
    return json_text.rename_keys_keep_last(extra_fields, F.lower)


def records_to_intake(
    records: DataFrame,
    id_fields: Sequence[str] = ("messageid",),
    ignored: Sequence[str] = (),
) -> DataFrame:
    """Convert raw records to intake rows.

    The message ID is the first non-null value of ``id_fields``. ``ignored`` fields are dropped.
    """
    envelope = F.col("envelope")
    fields = {name: envelope[name] for name in (*names.ENVELOPE_COLUMNS, "entitydata")}
    fields["message__id"] = F.coalesce(*(envelope[name] for name in id_fields))
    fields["extras"] = _extra_envelope_fields(*ignored)
    return _with_entity_and_defect(
        with_envelope(records).withColumns(fields), envelope.isNull()
    ).drop("envelope")


def feed_to_intake(feed: DataFrame) -> DataFrame:
    """Convert queue messages to intake rows, using ``msg_seq`` as the position."""
    intake = _with_envelope_columns(feed).select(
        F.col("msg_seq").alias("position"),
        F.col("batch_id").cast("string").alias("batch_path"),
        F.lit(None).cast("string").alias("record_text"),
        *names.ENVELOPE_COLUMNS,
        "entitydata",
        string_map({}).alias("extras"),
    )
    return _with_entity_and_defect(intake, is_corrupt=F.lit(False))


def quarantine_to_intake(quarantined: DataFrame) -> DataFrame:
    """Convert quarantined messages to intake rows, oldest first, without their old run stamps.

    The quarantine table's own columns are retained alongside the intake columns.
    """
    # The generated ID only breaks ties between identical texts, so order is stable across retries.
    position = F.struct(
        "load_date", F.xxhash64("entitystring"), F.monotonically_increasing_id()
    )
    records = repartition_for_parsing(quarantined).withColumns(
        {
            "position": position,
            "batch_path": F.lit(names.BAD_RECORDS),
            "record_text": F.col("entitystring"),
        }
    )
    return records_to_intake(
        records, ("messageid", "message__id"), ignored=[_LEGACY_ROW_INDEX]
    )


def _with_envelope_columns(feed: DataFrame) -> DataFrame:
    changed_at = times.format_instant(F.col("operationcreatedon"))
    return feed.withColumns(
        {"message__id": F.col("messageid"), "operationcreatedon": changed_at}
    )


def _with_entity_and_defect(df: DataFrame, is_corrupt: Column) -> DataFrame:
    defect = (
        F.when(is_corrupt, names.ENVELOPE_BAD)
        .when(message.entity().isNull(), names.UNROUTED)
        .when(F.isnull("member_names"), names.PAYLOAD_BAD)
    )
    parsed = with_column_evaluated_once(df, "member_names", payload.member_names())
    return parsed.withColumns({"entity": message.entity(), "defect": defect})


def unroute_reserved_entities(
    intake: DataFrame, reserved: Collection[str]
) -> DataFrame:
    """Mark rows with a reserved entity name as unrouted and set their ``entity`` to null."""
    if not reserved:
        return intake
    is_reserved = F.col("entity").isin(*reserved)
    defect = F.when(is_reserved, names.UNROUTED).otherwise(F.col("defect"))
    return intake.withColumns(
        {"entity": F.when(~is_reserved, F.col("entity")), "defect": defect}
    )


def strip_payload_from_record(intake: DataFrame) -> DataFrame:
    """For records that start with their payload, keep only the suffix, as ``record_rest``."""
    record = F.col("record_text")

    def strip_prefix(prefix: Column) -> Column:
        return F.when(record.startswith(prefix), F.substr(record, F.length(prefix) + 1))

    suffix = F.when(record.isNotNull(), let(_standard_record_prefix(), strip_prefix))
    with_suffix = with_column_evaluated_once(intake, "record_rest", suffix)
    return with_suffix.withColumn(
        "record_text", F.when(F.isnull("record_rest"), record)
    )


def restore_full_record(df: DataFrame) -> DataFrame:
    """Rebuild ``record_text``, reversing :func:`strip_payload_from_record`."""
    full_record = F.when(
        F.isnotnull("record_rest"), F.concat(_standard_record_prefix(), "record_rest")
    )
    return df.withColumn("record_text", full_record.otherwise(F.col("record_text")))


@cache_expression
def _standard_record_prefix() -> Column:
    return F.concat(F.lit(names.RECORD_MARKER), json_text.quote(F.col("entitydata")))


@cache_expression
def entitystring(stamp_columns: tuple[str, str] = names.STAMP_COLUMNS) -> Column:
    """Serialize a stamped intake row for quarantine: its envelope, or the raw record if corrupt."""
    return (
        F.when(F.col("defect") == names.ENVELOPE_BAD, F.col("record_text"))
        .when(F.isnull("record_text"), _stamped_columns(stamp_columns))
        .otherwise(_stamped_record(stamp_columns))
    )


def _stamped_columns(stamp_columns: tuple[str, str] = names.STAMP_COLUMNS) -> Column:
    fields = F.struct("entitydata", *names.ENVELOPE_COLUMNS, *stamp_columns)
    return F.to_json(fields, {"ignoreNullFields": "true"})


def _stamped_record(stamp_columns: tuple[str, str]) -> Column:
    """Serialize non-null fields with their JSON types, renaming the ID and adding the run stamp."""

    def serialize_member(name: Column, tagged_value: Column) -> Column:
        return F.concat(
            json_text.quote(name), F.lit(":"), json_text.to_json(tagged_value)
        )

    def serialize_record(fields: Column) -> Column:
        replaced_names = ("messageid", "message__id", *stamp_columns)
        passthrough_fields = F.map_filter(
            fields, lambda name, _: ~name.isin(*replaced_names)
        )
        members = F.concat_ws(
            ",",
            F.map_values(F.transform_values(passthrough_fields, serialize_member)),
            serialize_member(
                F.lit("message__id"),
                F.coalesce(fields["messageid"], fields["message__id"]),
            ),
            F.substr(F.to_json(F.struct(*stamp_columns)), F.lit(2)),
        )
        return F.concat(F.lit("{"), members)

    return let(json_text.parse_tagged_map(F.col("record_text")), serialize_record)


def stamp_feed(feed: DataFrame, stamp: RunStamp | None = None) -> DataFrame:
    """Return each queue message with the run stamp and its JSON text in quarantine format."""
    stamped = _with_envelope_columns(feed).withColumns((stamp or RunStamp()).columns())
    envelope_json = _stamped_columns().alias("entitystring")
    return stamped.select("msg_seq", "message__id", *names.STAMP_COLUMNS, envelope_json)


def envelope_columns(records: DataFrame) -> DataFrame:
    """Return each record's main envelope fields and other field names, or its text if corrupt."""
    envelope = F.col("envelope")
    other_fields = F.sort_array(
        F.array_except(F.map_keys(envelope), string_array(_MAIN_FIELDS))
    )
    return with_envelope(records).select(
        "position.*",
        *(envelope[name].alias(name) for name in _MAIN_FIELDS),
        other_fields.alias("other_fields"),
        F.when(envelope.isNull(), F.col("record_text")).alias("corrupt_record"),
    )


def infer_envelope_types(records: DataFrame) -> DataFrame:
    """Count occurrences and infer a common type for each batch and envelope field."""
    kind, value_type = F.col("kind"), F.col("type")
    spark_type = (
        F.when(
            (kind == "integer") & F.col("value").try_cast("bigint").isNotNull(),
            "bigint",
        )
        .when(kind.isin("integer", "decimal"), "double")
        .when(kind == "object", "struct")
        .otherwise(kind)
    )
    common_type = (
        F.when(F.count(value_type) == 1, F.max(value_type))
        .when(F.bool_and(value_type.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    fields = F.explode(json_text.parse_tagged_map(F.col("record_text"))).alias(
        "field_name", "value"
    )
    return (
        records.select("batch_path", fields)
        .withColumn("kind", json_text.kind(F.col("value")))
        .groupBy("batch_path", "field_name", spark_type.alias("type"))
        .count()
        .groupBy("batch_path", "field_name")
        .agg(
            F.sum("count").alias("records"),
            F.sum(F.when(value_type.isNull(), F.col("count")).otherwise(0)).alias(
                "null_values"
            ),
            common_type.alias("inferred_type"),
        )
    )
