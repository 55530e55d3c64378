"""Fixture for running a job on small inline datasets."""

from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyard.catalog import JOBS


def _normalize_value(value: object) -> object:
    if isinstance(value, Decimal | float):
        return round(float(value), 6)
    if isinstance(value, datetime):
        return value.isoformat(" ").removesuffix(":00").removesuffix(" 00:00")
    return value.isoformat() if isinstance(value, date) else value


@pytest.fixture
def run(spark, inputs) -> Callable[..., list[tuple]]:
    """Return a function that runs a job and collects the given columns, preserving row order.

    Decimals are converted to floats, and dates and timestamps to strings.
    """

    def run_job(job: str, columns: str, **tables: list[dict]) -> list[tuple]:
        result_rows = JOBS[job](spark, inputs(**tables)).collect()
        return [
            tuple(_normalize_value(row[name]) for name in columns.split())
            for row in result_rows
        ]

    return run_job
