"""Job results and run metrics."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame

from fleetlake.functions.columns import alias_columns

log = logging.getLogger("fleetlake")


@dataclass(frozen=True)
class JobResult:
    rows: DataFrame
    metrics: dict[str, Any]


def finish_job(job: str, rows: DataFrame, **metrics: Any) -> JobResult:
    """Log a job's metrics and return them with its output DataFrame."""
    log.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    return JobResult(rows, metrics)


def compute_metrics(rows: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Compute several aggregates over all rows in one pass."""
    return rows.agg(*alias_columns(aggregates)).first().asDict()
