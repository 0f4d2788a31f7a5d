"""Temporary views that expose DataFrames to jobs that read tables by name."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def temporary_view(rows: DataFrame, label: str) -> Iterator[str]:
    """Register ``rows`` as a uniquely named temporary view, yield its name and drop it on exit."""
    view_name = f"{label}_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)
