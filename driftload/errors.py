"""Exceptions raised to abort a job deliberately."""


class LoadError(RuntimeError):
    """A job was aborted. Stored data remains consistent, and the job can be rerun."""


class QualityError(LoadError):
    """The input violates a data quality rule that the job relies on."""


class ReconciliationError(LoadError):
    """The rows written by a run do not reconcile with the messages it read."""


class UnfinishedRunError(LoadError):
    """Another run is incomplete and must be finished or rolled back first."""
