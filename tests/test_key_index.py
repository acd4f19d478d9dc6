"""The key index finds every stored key, limits bytes read, and refreshes after table rewrites."""

from pyspark.sql import functions as F

from driftload import names, settings
from driftload.plans.ingest import ingest
from driftload.sources.key_index import KeyIndex
from driftload.sources.landing import FolderLanding
from driftload.sources.warehouse import Warehouse
from tests.support import (
    envelope,
    write_landing_batch,
    create_large_data_session,
    capture_spark_events,
)


def keys(spark, *range_args):
    return spark.range(*range_args).select(
        F.sha2(F.col("id").cast("string"), 256).alias("sha_key")
    )


def test_lookup_bytes_read_grow_sublinearly_with_table_size(spark, tmp_path):
    session = create_large_data_session(spark)
    part_paths = []
    bytes_read = []
    session.conf.set(settings.KEYS_PER_BUCKET.key, "3000")
    # Vectored reads run in other threads, so the tasks' bytes-read metric does not count them.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    lookup_df = keys(session, -3, 2)
    for start, end in ((0, 20_000), (20_000, 200_000)):
        part_paths.append(str(tmp_path / f"part-{start}"))
        keys(session, start, end).write.parquet(part_paths[-1])
        index = KeyIndex(session, str(tmp_path / "index"), part_paths)
        index.catch_up()

        def check_lookup():
            assert index.candidates(lookup_df, 5).intersect(lookup_df).count() == 2

        bytes_read.append(capture_spark_events(session, check_lookup).bytes_read)
    full_scan_bytes = capture_spark_events(
        session, session.read.parquet(*part_paths).intersect(lookup_df).count
    ).bytes_read
    assert (
        0 < bytes_read[1] < 3 * bytes_read[0] and bytes_read[1] < full_scan_bytes / 10
    ), (bytes_read, full_scan_bytes)
    assert len(index.superseded()) == 1


def test_loads_deduplicate_against_indexed_keys_until_rewrite_removes_them(
    large, landing_dir, tmp_path
):
    landing = FolderLanding(large, str(landing_dir))
    warehouse = Warehouse(large, str(tmp_path / "w"))

    def load_batch(batch, *numbers):
        write_landing_batch(
            landing_dir,
            batch,
            "".join(envelope("a", {"n": number}) for number in numbers),
        )
        return ingest(landing, warehouse).records[
            str(landing_dir / batch), names.LOADED
        ]

    assert [
        load_batch("first", 1, 2),
        load_batch("second", 2, 3),
        load_batch("third", 1, 3, 4),
    ] == [2, 1, 1]
    assert list((tmp_path / "w/_keys/stored_a").glob("*/bucket=*"))
    warehouse.replace("stored_a", warehouse.read("stored_a").where("n != '1'"))
    assert load_batch("fourth", 1, 2, 3, 4) == 1
