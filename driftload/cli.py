"""The command line: scheduled and continuous loads, repairs, and the ready-made jobs."""

import argparse
import sys
from collections.abc import Sequence

from pyspark import SparkConf
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from driftload import names
from driftload.errors import LoadError
from driftload.jobs import all_jobs
from driftload.plans import erasure, maintenance, migration
from driftload.plans.ingest import BATCHES_PER_RUN, ingest, drain_backlog
from driftload.plans.load import LoadOptions
from driftload.plans.reconcile import read_load_report
from driftload.sources.avro_warehouse import AvroWarehouse
from driftload.sources.catalog_warehouse import CatalogNames, CatalogWarehouse
from driftload.sources.landing import FolderLanding
from driftload.sources.snapshot import FEED_SCHEMA, Snapshot
from driftload.sources.target import LoadTarget
from driftload.sources.warehouse import Sandbox, Warehouse
from driftload.streaming.ingest import StreamingLoad

_PREVIEW_ROWS = 200

_REPAIRS = {
    "clear-nulls": maintenance.clear_null_texts,
    "compact": maintenance.compact,
    "rekey": maintenance.rekey,
    "replay": maintenance.replay_quarantine,
    "roll-back": maintenance.roll_back_unaudited,
}

# Streaming file listing launches one task per new file unless capped by this setting.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if a job aborts or a streaming query fails."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(_get_spark_session(), args)
    except (LoadError, FileNotFoundError, StreamingQueryException) as error:
        print(f"driftload: {error}", file=sys.stderr)
        return 1
    return 0


def _get_spark_session() -> SparkSession:
    conf = SparkConf().setIfMissing("spark.ui.enabled", "false")
    return SparkSession.builder.appName("driftload").config(conf=conf).getOrCreate()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    landing = FolderLanding(spark, args.landing, args.marker)
    warehouse = _build_load_target(spark, args)
    ingest_kwargs = {
        "max_batches": args.max_batches or None,
        "options": _build_load_options(args),
    }
    if args.backlog:
        results = drain_backlog(landing, warehouse, **ingest_kwargs)
    else:
        results = filter(
            None, [ingest(landing, warehouse, reload=args.reload, **ingest_kwargs)]
        )
    result = None
    for result in results:
        print(f"Run {result.run_id} loaded {', '.join(sorted(result.run.batches))}")
        report_df = read_load_report(warehouse, result.run_id)
        report_df.show(report_df.count(), truncate=False)
    if result is None:
        print("No batch is pending.")


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    spark.conf.set(_LISTING_TASKS, spark.sparkContext.defaultParallelism)
    landing = FolderLanding(spark, args.landing, args.marker)
    load = StreamingLoad(
        landing, _build_load_target(spark, args), _build_load_options(args)
    )
    load.start(interval=args.interval).awaitTermination()


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(_REPAIRS[args.repair](_warehouse(spark, args)), args.output)


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _warehouse(spark, args)
    feed_df = spark.read.schema(FEED_SCHEMA).parquet(args.feed)
    deleted_df = erasure.find_deleted_instances(feed_df, args.entity)
    _write_or_show(erasure.erase(warehouse, args.entity, deleted_df), args.output)
    for folder in warehouse.superseded():
        print(f"Delete to finish the erasure: {folder}")


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.data_dir:
        snapshot = Snapshot(spark, args.data_dir)
        tables = {table: snapshot.read(table) for table in snapshot.warehouse_tables()}
    else:
        tables = migration.catalog_tables(spark, args.from_database)
    if args.audit_table:
        tables[names.LOAD_AUDIT] = spark.table(args.audit_table)
    migration.import_tables(tables, _warehouse(spark, args), dict(args.rename))
    print(f"Imported {', '.join(tables) or 'nothing'}")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(all_jobs()[args.job](spark, args.data_dir), args.output)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse, args.database)
    return Sandbox(warehouse) if args.dry_run else warehouse


def _build_load_target(spark: SparkSession, args: argparse.Namespace) -> LoadTarget:
    """Validate the target options and build the target that a load writes to."""
    stamp_columns = tuple(args.stamp_columns)
    if args.warehouse:
        if (
            stamp_columns != names.STAMP_COLUMNS
            or args.audit_table
            or args.table_prefix
        ):
            raise LoadError(
                "a warehouse has fixed names; use --avro-tables or --catalog-tables"
            )
        return _warehouse(spark, args)
    if args.dry_run or args.database:
        raise LoadError("--dry-run and --database need --warehouse")
    if args.avro_tables:
        if args.audit_table or args.table_prefix:
            raise LoadError("--audit-table and --table-prefix need --catalog-tables")
        return AvroWarehouse(spark, args.avro_tables, stamp_columns)
    audit_database, _, audit_table = (args.audit_table or names.LOAD_AUDIT).rpartition(
        "."
    )
    catalog_names = CatalogNames(
        args.catalog_tables,
        audit_database or args.catalog_tables,
        audit_table,
        entity_prefix=args.table_prefix,
        stamp_columns=stamp_columns,
    )
    return CatalogWarehouse(spark, catalog_names)


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    key_columns = tuple(args.key_column)
    return LoadOptions(
        key_columns, args.batch_wide_keys, args.null_text, args.max_columns
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_PREVIEW_ROWS, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="driftload", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    load_parser = subparsers.add_parser(
        "load", help="load the oldest pending batch folders"
    )
    load_parser.set_defaults(command=_load)
    _add_load_arguments(load_parser)
    load_parser.add_argument(
        "--max-batches", type=int, default=BATCHES_PER_RUN, help="0 for no limit"
    )
    mode_group = load_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--backlog", action="store_true", help="repeat until nothing is pending"
    )
    mode_group.add_argument(
        "--reload", action="store_true", help="take audited batches too"
    )

    watch_parser = subparsers.add_parser("watch", help="load files as they arrive")
    watch_parser.set_defaults(command=_run_watch)
    _add_load_arguments(watch_parser)
    watch_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )

    repair_parser = subparsers.add_parser(
        "repair", help="repair the tables of a warehouse"
    )
    repair_parser.set_defaults(command=_run_repair)
    repair_parser.add_argument("repair", choices=_REPAIRS)
    _add_warehouse_arguments(repair_parser)

    erase_parser = subparsers.add_parser(
        "erase", help="erase the instances that a feed has deleted"
    )
    erase_parser.set_defaults(command=_run_erase)
    erase_parser.add_argument("entity")
    erase_parser.add_argument(
        "--feed", required=True, help="Parquet file or folder of queue messages"
    )
    _add_warehouse_arguments(erase_parser)

    import_parser = subparsers.add_parser(
        "import", help="start a warehouse from existing tables"
    )
    import_parser.set_defaults(command=_run_import)
    _add_warehouse_arguments(import_parser)
    source_group = import_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data-dir", help="folder of <table>.parquet files")
    source_group.add_argument(
        "--from-database", help="catalog database with a table per entity"
    )
    import_parser.add_argument(
        "--audit-table", help="catalog table that lists the finished batches"
    )
    import_parser.add_argument(
        "--rename", nargs=2, action="append", default=[], metavar=("OLD", "NEW")
    )

    job_parser = subparsers.add_parser(
        "job", help="run a ready-made job on exported tables"
    )
    job_parser.set_defaults(command=_run_job)
    job_parser.add_argument(
        "job", choices=sorted(all_jobs()), metavar="name", help="%(choices)s"
    )
    job_parser.add_argument(
        "--data-dir", required=True, help="folder of <table>.parquet files"
    )

    for subparser in (repair_parser, erase_parser, job_parser):
        subparser.add_argument(
            "--output", help="new folder for the whole result, not a preview"
        )
    return parser


def _add_warehouse_arguments(
    parser: argparse.ArgumentParser, in_place: bool = False
) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--warehouse", help="folder of the tables")
    if in_place:
        target_group.add_argument(
            "--avro-tables", help="folder of Avro tables to load in place"
        )
        target_group.add_argument(
            "--catalog-tables", help="catalog database to load in place"
        )
        parser.add_argument(
            "--audit-table", help="with --catalog-tables: [database.]table"
        )
        parser.add_argument("--table-prefix", default="", help="with --catalog-tables")
        parser.add_argument(
            "--stamp-columns",
            nargs=2,
            default=names.STAMP_COLUMNS,
            metavar=("RUN", "TIME"),
        )
    parser.add_argument(
        "--database", help="also keep the tables in this catalog database"
    )
    parser.add_argument(
        "--dry-run", action="store_true", help="write to a sandbox instead"
    )


def _add_load_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--landing", required=True, help="folder with one subfolder per batch"
    )
    _add_warehouse_arguments(parser, in_place=True)
    parser.add_argument("--max-columns", type=int, default=LoadOptions.max_columns)
    parser.add_argument(
        "--marker", default=names.RECORD_MARKER, help="text that opens a message"
    )
    parser.add_argument(
        "--null-text", default=names.NULL_TEXT, help="stored for JSON null"
    )
    key_group = parser.add_mutually_exclusive_group()
    key_group.add_argument(
        "--batch-wide-keys", action="store_true", help="use the older content key"
    )
    key_group.add_argument(
        "--key-column",
        action="append",
        default=[],
        choices=names.ENVELOPE_COLUMNS,
        help="envelope column that also tells contents apart",
    )
