"""Fault injection helpers for testing job crash recovery."""

from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException

from pricewalk.sources.runs import Run
from pricewalk.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


def crash_after_every_step(
    warehouse: Warehouse, job: Callable[[Warehouse], object]
) -> int:
    """Run a job to completion, crashing once after each step runs but before it is marked done.

    Each attempt uses a new ``Warehouse`` instance. Returns the number of injected crashes.
    """
    original_mark_done = Run.mark_done
    crashed_steps = set()

    def crash_once(run: Run, step: str) -> None:
        if (run.id, step) not in crashed_steps:
            crashed_steps.add((run.id, step))
            raise SimulatedCrash
        original_mark_done(run, step)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Run, "mark_done", crash_once)
        while True:
            n_crashes = len(crashed_steps)
            try:
                job(Warehouse(warehouse.spark, warehouse.root.path))
                return n_crashes
            except (SimulatedCrash, StreamingQueryException):
                if len(crashed_steps) == n_crashes:
                    raise
