"""Registry of jobs by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tallyard.plans import ad_hoc
from tallyard.plans.compliance import gating, lookups, trail
from tallyard.plans.compliance import reports as compliance_reports
from tallyard.plans.consumption import patterns
from tallyard.plans.consumption import reports as consumption_reports
from tallyard.plans.forecasting import demand, supply
from tallyard.plans.posting import all_feeds, cycles, receipts, usage
from tallyard.plans.purchasing import orders, statuses
from tallyard.plans.purchasing import reports as purchasing_reports
from tallyard.plans.stock import metrics
from tallyard.plans.stock import reports as stock_reports
from tallyard.plans.upkeep import checks, merges, storage
from tallyard.streaming import compliance, mirrors, stock

Job = Callable[..., DataFrame]

_MODULES = {
    "Stock": (stock_reports, metrics),
    "Consumption": (consumption_reports, patterns),
    "Posting": (usage, receipts, cycles, all_feeds),
    "Purchasing": (orders, statuses, purchasing_reports),
    "Compliance": (gating, trail, compliance_reports),
    "Upkeep": (storage, checks, merges),
    "Forecasting": (demand, supply),
    "Streaming": (stock, mirrors, compliance),
}

# A job is any public function defined in one of these modules that returns a DataFrame.
JOBS_BY_AREA: dict[str, dict[str, Job]] = {
    area: {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(member).return_annotation is DataFrame
    }
    for area, modules in _MODULES.items()
}

JOBS: dict[str, Job] = {
    name: job for jobs in JOBS_BY_AREA.values() for name, job in jobs.items()
}

# The CLI also exposes the queries that have required arguments.
COMMANDS: dict[str, Job] = JOBS | {
    "read_audit_trail": lookups.read_audit_trail,
    "run_sql": ad_hoc.run_sql,
}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query for the job's default output from its adjacent SQL file, if any."""
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
