"""Run journal that lets a restarted job resume its in-progress run."""

import json
from dataclasses import asdict, dataclass, replace

from driftload.errors import LoadError, UnfinishedRunError
from driftload.frames import from_records
from driftload.names import LOAD_AUDIT
from driftload.sources.target import LoadTarget
from driftload.stamp import RunStamp

_FILE = "_open_run.json"


@dataclass(frozen=True)
class Run:
    """Run metadata: the stamp, the source type, and the date of each batch to audit."""

    stamp: RunStamp
    source: str
    batches: dict[str, str]


class Journal:
    """Tracks a warehouse's single in-progress run."""

    def __init__(self, warehouse: LoadTarget):
        self._warehouse = warehouse

    def unfinished(self, source: str | None = None) -> Run | None:
        """The run to resume, if there is one. That of another source must not be overtaken."""
        entry = json.loads(self._warehouse.folder.read_text(_FILE) or "null")
        if entry is None:
            return None
        run = Run(
            self._own(RunStamp(**entry["stamp"])), entry["source"], entry["batches"]
        )
        if run.source != source:
            raise UnfinishedRunError(
                f"run {run.stamp.run_id} ({run.source}) is unfinished: repeat it or roll it back"
            )
        return run

    def require_idle(self) -> None:
        """Raise :class:`UnfinishedRunError` if any run is unfinished."""
        self.unfinished(source=None)

    def begin(
        self, source: str, batches: dict[str, str], stamp: RunStamp | None = None
    ) -> Run:
        """Record a new run before it writes any data, or return the source's unfinished run."""
        unfinished_run = self.unfinished(source)
        if unfinished_run:
            return unfinished_run
        run = Run(self._own(stamp or RunStamp()), source, batches)
        if self._warehouse.has_part(LOAD_AUDIT, run.stamp.run_id):
            raise LoadError(f"run id {run.stamp.run_id} was used before")
        self._warehouse.folder.write_text(_FILE, json.dumps(asdict(run)))
        return run

    def commit(self, run: Run) -> None:
        """Mark a run's batches as processed. This is the final write of a reconciled run."""
        audit_records = (
            {"id": path, "date_": date} for path, date in run.batches.items()
        )
        audit_df = from_records(
            self._warehouse.spark, audit_records, "id string, date_ string"
        )
        self._warehouse.append(
            LOAD_AUDIT, audit_df.withColumns(run.stamp.columns()), run.stamp.run_id
        )
        self.close()

    def close(self) -> None:
        """Clear the journal to indicate that no run is in progress."""
        self._warehouse.folder.write_text(_FILE, "null")

    def _own(self, stamp: RunStamp) -> RunStamp:
        return replace(stamp, column_names=self._warehouse.stamp_columns)
