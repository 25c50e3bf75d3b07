"""Run independent table builds as concurrent Spark jobs.

The tables of one layer do not depend on each other (the child silver tables
given silver patients, the facts given the patient dimension), so their jobs
are submitted together from driver threads. Spark's scheduler then fills the
executors with tasks of all of them, and one table's slow tail no longer
leaves the rest of the cluster idle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

#: Upper bound on table builds in flight at once.
DEFAULT_WORKERS = 6


def run_all(tasks: Sequence[Callable[[], T]], max_workers: int | None = None) -> list[T]:
    """Run the callables concurrently and return their results in order; the first error is raised."""
    workers = min(max_workers or DEFAULT_WORKERS, len(tasks))
    if workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=workers, thread_name_prefix="caregrid-job") as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
