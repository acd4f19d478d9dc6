"""Entry points for loading a warehouse from landing folders or the queue feed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row

from driftload import names
from driftload.frames import collect_metadata
from driftload.operators import batches
from driftload.operators.envelopes import feed_to_intake, records_to_intake
from driftload.plans.journal import Journal
from driftload.plans.load import DEFAULT_OPTIONS, LoadOptions, RunResult, complete_run
from driftload.sources.landing import Landing
from driftload.sources.target import LoadTarget
from driftload.stamp import RunStamp

BATCHES_PER_RUN = 3

_LANDING = "landing"


def ingest(
    landing: Landing,
    warehouse: LoadTarget,
    *,
    max_batches: int | None = BATCHES_PER_RUN,
    reload: bool = False,
    stamp: RunStamp | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> RunResult | None:
    """Load the oldest pending batches, or return None without writing if none are pending.

    If the last run was interrupted before its audit, resume it instead, with its original stamp.
    ``max_batches=None`` loads all pending batches; ``reload`` treats audited batches as pending.
    """
    if unfinished_run := Journal(warehouse).unfinished(_LANDING):
        return _load(landing, warehouse, unfinished_run.batches, stamp, options)
    pending_batches = _get_pending_batches(landing, warehouse, max_batches, reload)
    return (
        _load(landing, warehouse, dict(pending_batches), stamp, options)
        if pending_batches
        else None
    )


def drain_backlog(
    landing: Landing,
    warehouse: LoadTarget,
    *,
    max_batches: int | None = BATCHES_PER_RUN,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> Iterator[RunResult]:
    """Run loads until no batches are pending, yielding each result once its run is audited.

    The landing area is listed once, and again only after all listed batches have been processed.
    """
    if unfinished_run := Journal(warehouse).unfinished(_LANDING):
        yield _load(landing, warehouse, unfinished_run.batches, None, options)
    while backlog := _get_pending_batches(landing, warehouse, None, reload=False):
        chunk_size = max_batches or len(backlog)
        for start in range(0, len(backlog), chunk_size):
            yield _load(
                landing,
                warehouse,
                dict(backlog[start : start + chunk_size]),
                None,
                options,
            )


def ingest_feed(
    feed: DataFrame,
    warehouse: LoadTarget,
    name: str,
    *,
    stamp: RunStamp | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> RunResult:
    """Load queue messages in a single run, recorded in the audit table under ``name``."""
    return ingest_named(
        feed_to_intake(feed), warehouse, name, stamp=stamp, options=options
    )


def ingest_named(
    intake: DataFrame,
    warehouse: LoadTarget,
    name: str,
    *,
    stamp: RunStamp | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> RunResult:
    """Load intake rows from any source in one run, resuming an unfinished run of the same name."""
    stamp = stamp or RunStamp()
    run = Journal(warehouse).begin(name, {name: stamp.started.partition(" ")[0]}, stamp)
    return complete_run(warehouse, run, intake, options)


def _get_pending_batches(
    landing: Landing, warehouse: LoadTarget, limit: int | None, reload: bool
) -> list[Row]:
    pending_df = landing.batches()
    if not reload:
        pending_df = batches.pending(
            pending_df, warehouse.read(names.LOAD_AUDIT, ["id"])
        )
    return collect_metadata(batches.get_oldest_batches(pending_df, limit), "batches")


def _load(
    landing: Landing,
    warehouse: LoadTarget,
    batch_dates: dict[str, str],
    stamp: RunStamp | None,
    options: LoadOptions,
) -> RunResult:
    run = Journal(warehouse).begin(_LANDING, batch_dates, stamp)
    intake = records_to_intake(landing.records(list(run.batches)))
    return complete_run(warehouse, run, intake, options)
