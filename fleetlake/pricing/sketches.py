"""Single-pass approximate quote aggregations that use fixed-size sketches to avoid big shuffles."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
)

from fleetlake.functions.columns import fingerprint
from fleetlake.pricing.quotes import OFFER_KEY, WINDOW_DAYS, channel, filter_euro_quotes

_SKETCH_GROUPS = 1024


def estimate_price_bands(quotes: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the p10, p50 and p90 prices per country of sale, vehicle size and rental length."""
    percentiles = (10, 50, 90)
    probabilities = [percentile / 100 for percentile in percentiles]
    price_quantiles = percentile_approx(
        "price", probabilities, math.ceil(1 / rank_error)
    )
    return (
        filter_euro_quotes(quotes)
        .groupBy("point_of_sales", "mapped_scrs", "length_of_rent")
        .agg(
            count("*").alias("quotes"),
            *[
                price_quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def estimate_distinct_offers(quotes: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct offers per seller for each partition date and its lookback window.

    Daily HyperLogLog sketches per seller are merged over the rolling window, which avoids reading
    each quote 16 times. The default precision gives a standard error of 0.8 percent.
    """
    daily_sketches = (
        quotes.withColumn("channel", channel())
        .select("competitor", "folder_date", fingerprint(OFFER_KEY).alias("offer"))
        .groupBy("competitor", "folder_date")
        .agg(
            count("*").alias("quotes"),
            hll_sketch_agg("offer", precision).alias("offers"),
        )
    )
    window = (
        Window.partitionBy("competitor")
        .orderBy(unix_date("folder_date"))
        .rangeBetween(1 - WINDOW_DAYS, 0)
    )
    return daily_sketches.select(
        "competitor",
        "folder_date",
        "quotes",
        hll_sketch_estimate("offers").alias("day_offers"),
        hll_sketch_estimate(hll_union_agg("offers").over(window)).alias(
            "window_offers"
        ),
    )


def find_frequent_stations(
    quotes: DataFrame, min_share: float = 0.004, max_error: float = 0.001
) -> DataFrame:
    """Find stations with at least ``min_share`` of all quotes, estimated by a frequent-items sketch.

    Each count is off by at most ``max_error`` times the total quote count: a sketch tracking m
    items has an error bound of 3.5 / m of the total. Per-task sketches are merged in two stages,
    so no single task receives them all.
    """
    max_stations = math.ceil(1 / (min_share - max_error))
    max_items_tracked = max(math.ceil(3.5 / max_error), max_stations)
    partial_sketches = (
        quotes.where(col("pickup_station").isNotNull())
        .groupBy(spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(pickup_station, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("quotes"),
        )
    )
    merged_sketch_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    summary = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_estimate({merged_sketch_sql}, {max_stations})").alias(
            "busiest"
        ),
        F.sum("quotes").alias("total_quotes"),
    )
    stations = summary.select(
        inline("busiest").alias("pickup_station", "estimated_quotes"), "total_quotes"
    )
    return stations.where(col("estimated_quotes") >= min_share * col("total_quotes"))
