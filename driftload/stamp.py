"""Run metadata (run ID and start time) written to every row."""

import re
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftload.names import STAMP_COLUMNS


def _now() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


@dataclass(frozen=True)
class RunStamp:
    """A run's ID and start time.

    Defaults are generated once, so they are identical across all rows and task retries.
    """

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started: str = field(default_factory=_now)
    column_names: tuple[str, str] = STAMP_COLUMNS

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", self.run_id):
            raise ValueError(
                f"run id {self.run_id!r} may hold only letters, digits, '-' and '_'"
            )

    def columns(self) -> dict[str, Column]:
        """Return the run ID and start time as literal columns, keyed by column name."""
        return dict(zip(self.column_names, map(F.lit, (self.run_id, self.started))))
