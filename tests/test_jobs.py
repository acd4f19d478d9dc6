"""Compare each exact-result job with its Python reference and, where available, its SQL."""

from functools import cache, partial

import duckdb
import pytest

from driftload.jobs import all_jobs, equivalent_sql, ingestion
from driftload.sources.landing import ArchiveLanding
from driftload.sources.scratch import new_scratch_path
from driftload.sources.snapshot import Snapshot
from driftload.sources.warehouse import Sandbox, Warehouse
from tests import odd_snapshot
from tests.bruteforce import get_reference_implementation
from tests.bruteforce.data import SnapshotData
from tests.bruteforce.loads import normalize_envelope
from tests.support import assert_same_rows, run_concurrently


def load_into_sandbox(load, spark, data_dir):
    snapshot = Snapshot(spark, data_dir)
    return load(snapshot.landing(), Sandbox(snapshot))


def load_into_new_warehouse(spark, data_dir):
    landing = ArchiveLanding.of_files(Snapshot(spark, data_dir).landing_files())
    return ingestion.load_archive(
        landing, Warehouse(spark, new_scratch_path(spark, "warehouse"))
    )


JOBS = {
    "ingest_backlog": partial(load_into_sandbox, ingestion.load_backlog),
    "ingest_reload": partial(load_into_sandbox, ingestion.reload_twice),
    "ingest_run": partial(load_into_sandbox, ingestion.load_next_batches),
    "ingest_first_load": load_into_new_warehouse,
} | all_jobs()

# These jobs have no exact expected result; their guarantees are tested in other modules.
OPEN_ENDED = {
    "approx_frequent_values",
    "approx_key_cardinality",
    "approx_payload_sizes",
    "cluster_bad_records",
    "learn_entity_routing",
    "salvage_broken_records",
    "sampled_key_discovery",
    "stored_key_filter",
}


@pytest.fixture(scope="module")
def run_all(spark, large, data_root, odd_dir, tmp_path_factory):
    """Return a cached function mapping a test case to its data and a result future per job."""
    cases = {
        "sample": (spark, data_root / "sf0.001"),
        "odd rows": (spark, odd_dir),
        "odd rows, plans for large data": (large, odd_dir),
        "no rows": (
            spark,
            odd_snapshot.write_empty_snapshot(
                odd_dir, tmp_path_factory.mktemp("empty")
            ),
        ),
    }

    @cache
    def run_case(case):
        session, data_dir = cases[case]

        def collect_rows(job):
            return job(session, str(data_dir)).collect()

        return SnapshotData(data_dir), run_concurrently(
            {name: partial(collect_rows, JOBS[name]) for name in JOBS}
        )

    return run_case


@pytest.mark.parametrize("job", sorted(JOBS.keys() - OPEN_ENDED))
@pytest.mark.parametrize(
    "case", ["sample", "odd rows", "odd rows, plans for large data", "no rows"]
)
def test_job_matches_reference_implementation(run_all, case, job):
    data, futures = run_all(case)
    rows = futures[job].result()
    if job == "quarantine_bad_records":
        rows = [(*row[:-1], normalize_envelope(row.entitystring)) for row in rows]
    assert_same_rows(rows, get_reference_implementation(job)(data))


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_returns_rows_for_edge_case_data(run_all, job):
    _, futures = run_all("odd rows")
    assert futures[job].result()


@pytest.mark.parametrize("job", sorted(OPEN_ENDED))
def test_open_ended_job_returns_no_rows_for_empty_input(run_all, job):
    _, futures = run_all("no rows")
    assert futures[job].result() == []


@pytest.mark.parametrize("job", sorted(filter(equivalent_sql, JOBS)))
@pytest.mark.parametrize("case", ["sample", "odd rows"])
def test_job_matches_equivalent_sql(run_all, case, job):
    data, futures = run_all(case)
    with duckdb.connect() as connection:
        for table_path in data.folder.glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(equivalent_sql(job))
        rows = futures[job].result()
        assert_same_rows(rows, expected.fetchall())
        assert all(list(row.asDict()) == expected.columns for row in rows[:1])
