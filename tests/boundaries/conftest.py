"""Fixture for running a job on small input tables."""

from collections.abc import Callable

import pytest

from tests.builders import write_dataset
from tests.compare import collect_tuples
from tramyard.plans.catalog import JOBS


@pytest.fixture
def report(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Return a function that runs a named job and collects the selected columns as sorted tuples."""

    def run_job(job: str, columns: str, **tables: list[dict]) -> list[tuple]:
        return collect_tuples(
            JOBS[job](spark, write_dataset(tmp_path / job, **tables)), *columns.split()
        )

    return run_job
