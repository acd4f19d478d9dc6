"""Purge instances deleted in the CRM from the append-only tables, including quarantine tables.

An id can appear anywhere in a malformed record. Comparing every record with every id would require
a cross join, so substrings matching the character set and lengths of the ids are extracted and used
as join keys instead. Only ids and hashes are staged, never the rows being erased.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload import names
from driftload.frames import collect_metadata, map_in_parallel
from driftload.functions import json_text, message
from driftload.functions.columns import column_array, collection_literal, let
from driftload.operators.messages import (
    CHANGE_ORDER,
    get_change_events,
    filter_valid_messages,
)
from driftload.operators.skew import salted_lookup_join
from driftload.plans.journal import Journal
from driftload.sources.scratch import Scratch
from driftload.sources.warehouse import Warehouse
from driftload.stamp import RunStamp

RECEIPTS_TABLE = "erasure_receipts"

_COUNTS = ("stored_rows", "bad_rows", "duplicate_rows")
_ID_COLUMNS = ("primaryentityid", "id")
_FIRST_NON_ASCII = 128


class _ErasureTarget(NamedTuple):
    """A table to purge, the columns to match on, and an expression for their candidate ids."""

    table: str
    columns: tuple[str, ...]
    named_ids: Column


def find_deleted_instances(feed: DataFrame, entity: str) -> DataFrame:
    """``(erased_id, delete_seq)`` of an entity's instances whose last change is a delete."""
    latest_change = F.max(F.struct(*CHANGE_ORDER, "is_delete")).alias("last")
    return (
        filter_valid_messages(
            get_change_events(feed, entity).where("primaryentityid != ''")
        )
        .groupBy(F.col("primaryentityid").alias("erased_id"))
        .agg(latest_change)
        .where("last.is_delete")
        .select("erased_id", F.col("last.msg_seq").alias("delete_seq"))
    )


def erase(warehouse: Warehouse, entity: str, deleted_df: DataFrame) -> DataFrame:
    """Purge deleted instances and return the stored receipts, with rows deleted per table.

    ``deleted_df`` is the output of :func:`find_deleted_instances`. An entity row is deleted if its
    primaryentityid or id matches a deleted id. A quarantined row is deleted if its text contains
    one, unless it is a valid envelope for another entity. A table is replaced only if its row
    counts reconcile. Erased rows remain in :meth:`Warehouse.superseded` until those folders are
    deleted.
    """
    Journal(warehouse).require_idle()
    stamp = RunStamp()
    with Scratch(warehouse.spark, "erasure") as scratch:
        receipts = scratch.table(deleted_df)
        ids = receipts.select(F.col("erased_id").cast("binary").alias("named"))
        candidate_ids = F.when(
            _may_belong_to_entity(entity), _candidate_id_substrings(receipts)
        )
        targets = [
            _ErasureTarget(
                names.entity_table_name(entity), _ID_COLUMNS, column_array(_ID_COLUMNS)
            ),
            _ErasureTarget(names.BAD_RECORDS, ("entitystring",), candidate_ids),
            _ErasureTarget(names.DUPLICATE_RECORDS, ("entitystring",), candidate_ids),
        ]
        table_matches = map_in_parallel(
            warehouse.spark,
            partial(_delete_matching_rows, warehouse, ids, scratch),
            targets,
        )
        for name, matches in zip(_COUNTS, table_matches):
            counts = (
                matches.groupBy(F.col("named").cast("string"))
                .count()
                .toDF("erased_id", name)
            )
            receipts = receipts.join(counts, "erased_id", "left")
        stamped_df = receipts.fillna(0).withColumns(
            {"entity": F.lit(entity)} | stamp.columns()
        )
        warehouse.append(RECEIPTS_TABLE, stamped_df, stamp.run_id)
    numeric_columns = ("delete_seq", *_COUNTS)
    stored_df = warehouse.read_parts(
        [RECEIPTS_TABLE], [stamp.run_id], ["erased_id", *numeric_columns]
    )
    return stored_df.select(
        "erased_id", *(F.col(name).cast("bigint") for name in numeric_columns)
    )


def _delete_matching_rows(
    warehouse: Warehouse, ids: DataFrame, scratch: Scratch, search: _ErasureTarget
) -> DataFrame:
    """Rewrite a table without its matching rows; return one row per deleted row and matched id."""
    table, columns, candidate_ids = search
    match_columns_df = warehouse.read(table, columns)
    candidate_id = F.explode(
        F.array_distinct(candidate_ids.cast("array<string>"))
    ).alias("named")
    candidates = match_columns_df.select(
        _signature(column_array(columns)), candidate_id
    )
    candidates = candidates.withColumn("named", F.col("named").cast("binary"))
    matches = scratch.table(
        salted_lookup_join(candidates, ids, ["named"], "signature", "left_semi")
    )
    if matches.isEmpty():
        return matches
    existing_columns = warehouse.schema(table).columns
    values = F.array(
        *(F.col(name) if name in existing_columns else F.lit("") for name in columns)
    )
    df = warehouse.read(table).select(F.struct("*").alias("row"), _signature(values))
    df = df.withColumn("run", F.col("row.process__id"))
    delete_keys = matches.select("signature").distinct()
    deleted_count = salted_lookup_join(
        df, delete_keys, ["signature"], "run", "left_semi"
    ).count()
    retained_df = salted_lookup_join(
        df, delete_keys, ["signature"], "run", "left_anti"
    ).select("row.*")
    warehouse.replace(
        table, retained_df, expected_rows=match_columns_df.count() - deleted_count
    )
    return matches


def _signature(values: Column) -> Column:
    return message.fingerprint(F.to_json(values)).alias("signature")


def _may_belong_to_entity(entity: str) -> Column:
    entity_name = json_text.parse_untyped_map(F.col("entitystring"))[
        "entitylogicalname"
    ]
    return F.coalesce(
        let(entity_name, message.normalize_entity_name) == entity, F.lit(True)
    )


def _candidate_id_substrings(deleted_df: DataFrame) -> Column:
    """Return substrings of ``entitystring`` matching the deleted ids' character set and lengths."""
    char_code = F.least(F.ascii("character"), F.lit(_FIRST_NON_ASCII))
    characters = deleted_df.select(
        F.explode(F.split("erased_id", "")).alias("character")
    )
    char_codes = [row[0] for row in characters.select(char_code).distinct().collect()]
    lengths_df = deleted_df.groupBy(F.octet_length("erased_id")).agg(
        F.min(F.length("erased_id"))
    )
    id_lengths = dict(collect_metadata(lengths_df, "lengths of ids"))
    if not id_lengths:
        return F.array().cast("array<binary>")
    char_class = "".join(
        r"\P{ASCII}" if c == _FIRST_NON_ASCII else rf"\x{c:02x}"
        for c in sorted(char_codes)
    )
    token_pattern = f"[{char_class}]{{{min(id_lengths.values())},}}+"
    tokens = F.regexp_extract_all("entitystring", F.lit(token_pattern), 0)

    def extract_substrings(token: Column) -> Column:
        def extract_ngrams(size: Column) -> Column:
            starts = F.sequence(F.lit(1), F.length(token) - size + 1)
            return F.transform(starts, lambda start: token.substr(start, size))

        valid_sizes = F.filter(
            collection_literal(list(id_lengths), "array<int>"),
            lambda size: size <= F.length(token),
        )
        return F.flatten(F.transform(valid_sizes, extract_ngrams))

    # Cast to binary so that substr uses byte offsets instead of scanning the preceding characters.
    return F.flatten(F.transform(tokens.cast("array<binary>"), extract_substrings))
