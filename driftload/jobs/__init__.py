"""Built-in jobs that run on a snapshot of a CRM warehouse.

A job takes ``(spark, data_dir)`` and returns its result as a DataFrame. ``data_dir`` points to a
read-only :class:`~driftload.sources.snapshot.Snapshot`. Unless ``out_dir`` is given, any output is
written to a :class:`~driftload.sources.warehouse.Sandbox` or a new directory under
``spark.checkpoint.dir``.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs in this package, keyed by name."""
    modules = (
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def equivalent_sql(job: str) -> str | None:
    """Return a job's equivalent DuckDB query, or None if it has no exact plain SQL equivalent."""
    sql_file = resources.files(__name__) / "sql" / f"{job}.sql"
    return sql_file.read_text() if sql_file.is_file() else None
