"""The result type returned by jobs."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

_LOG = logging.getLogger("gleanhouse")


class JobReport(NamedTuple):
    """The rows that a job wrote or selected, and its counters."""

    rows: DataFrame
    counts: dict[str, float]


def log_job_report(job_name: str, rows: DataFrame, **counts: float) -> JobReport:
    """Log a finished job's counters and return them with its rows."""
    _LOG.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={value}" for name, value in counts.items()),
    )
    return JobReport(rows, counts)
