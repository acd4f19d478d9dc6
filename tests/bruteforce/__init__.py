"""Pure-Python reference implementations of the jobs, using plain loops and the stdlib JSON parser.

They share no code with the library. Each takes a :class:`tests.bruteforce.data.SnapshotData` and
returns the job's rows as tuples, in the job's column order.
"""

from tests.bruteforce import feed, instances, loads, stored


def get_reference_implementation(job_name: str):
    """Return a job's reference implementation, or None if the job has no fixed expected result."""
    candidates = (
        getattr(module, job_name, None) for module in (feed, instances, loads, stored)
    )
    return next(filter(None, candidates), None)
