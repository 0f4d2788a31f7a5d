"""Deliveries: input files, their outputs and their error copies, matched by feed and stem."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, substr, when

from fleetlake.functions.columns import alias_columns, total
from fleetlake.functions.object_keys import stem, top_folder
from fleetlake.functions.times import seconds_between
from fleetlake.operators.quantiles import compute_distribution, quantile

ERROR_PREFIX = "ERROR/"


@dataclass(frozen=True)
class DeliveryScope:
    inbound: str = "inbound"
    """Bucket for input files, with copies of failed inputs under ``ERROR/``."""
    processed: str = "processed"
    """Bucket for output files."""
    hold: str = "hold"
    """Bucket containing the keys of inputs that must not be resent."""
    feeds: Sequence[str] = ()
    """Feeds to include; defaults to all."""


def select_delivery_files(
    listing: DataFrame, scope: DeliveryScope = DeliveryScope()
) -> DataFrame:
    """Select the objects that belong to a delivery and add ``feed``, ``stem`` and ``role``.

    The role is input, output or error. Empty files are ignored as inputs but still count as
    outputs or error copies.
    """
    key = col("object_key")
    bucket = col("bucket_name")
    is_error = (bucket == scope.inbound) & key.startswith(ERROR_PREFIX)
    role = (
        when(is_error, "error")
        .when(bucket == scope.processed, "output")
        .when(col("size_bytes") > 0, "input")
    )
    feed_key = when(is_error, substr(key, lit(len(ERROR_PREFIX) + 1))).otherwise(key)
    files = (
        listing.where(bucket.isin(scope.inbound, scope.processed))
        .withColumns({"feed": top_folder(feed_key), "stem": stem(key), "role": role})
        .where(col("role").isNotNull())
    )
    return files.where(col("feed").isin(*scope.feeds)) if scope.feeds else files


def has_role(role: str) -> Column:
    return col("role") == role


def aggregate_deliveries(files: DataFrame) -> DataFrame:
    """Aggregate ``select_delivery_files`` rows by feed and stem; also supports streaming input."""
    last_modified = col("last_modified")
    return files.groupBy("feed", "stem").agg(
        count_if(has_role("input")).alias("input_files"),
        count_if(has_role("output")).alias("output_files"),
        count_if(has_role("error")).alias("error_files"),
        F.min(when(has_role("input"), last_modified)).alias("first_input"),
        F.min(when(has_role("output"), last_modified)).alias("first_output"),
        F.sum(when(has_role("input"), col("size_bytes"))).alias("input_bytes"),
    )


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep deliveries that have an input and add ``file_state``: processed, failed or waiting."""
    state = (
        when(col("output_files") > 0, "processed")
        .when(col("error_files") > 0, "failed")
        .otherwise("waiting")
    )
    return deliveries.where(col("input_files") > 0).withColumn("file_state", state)


def summarize_feeds(
    listing: DataFrame, scope: DeliveryScope = DeliveryScope()
) -> DataFrame:
    """Summarize each feed's inputs, resent and unprocessed deliveries, and median delay."""
    deliveries = classify_deliveries(
        aggregate_deliveries(select_delivery_files(listing, scope))
    ).withColumn("delay", seconds_between("first_input", "first_output"))
    is_unprocessed = col("output_files") == 0
    aggregations = {
        "input_files": F.sum("input_files"),
        "deliveries": count("*"),
        "resent": count_if(col("input_files") > 1),
        "waiting": count_if(is_unprocessed),
        "waiting_bytes": F.sum(when(is_unprocessed, col("input_bytes"))),
    }
    oldest_unprocessed = F.min(when(is_unprocessed, col("first_input")))
    return (
        compute_distribution(
            deliveries, ["feed"], "delay", **aggregations, oldest=oldest_unprocessed
        )
        .groupBy("feed")
        .agg(
            *alias_columns({name: total(name) for name in aggregations}),
            F.min("oldest").alias("oldest_waiting"),
            quantile("delay", 50).alias("median_delay"),
        )
    )
