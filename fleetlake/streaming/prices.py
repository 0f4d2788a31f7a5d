"""Streaming jobs for price files. Late quotes are always accepted, so there are no watermarks."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    window,
)

from fleetlake.functions.columns import fingerprint
from fleetlake.plans.metrics import JobResult, finish_job
from fleetlake.pricing.quotes import (
    OFFER_KEY,
    PACKED_OFFER_TEXTS,
    PACKED_OFFER_KEY,
    channel,
    final_price,
    quote_ranking_key,
    unpack_offers,
)
from fleetlake.sinks.buckets import NUM_BUCKETS, BucketedTable
from fleetlake.sources.tables import QUOTES
from fleetlake.streaming.running import (
    FILES_PER_BATCH,
    read_table_stream,
    run_available_now,
)

# Quote columns required by the hourly monitor.
MONITORED_COLUMNS = (
    "competitor",
    "shop_date_time",
    "created_at",
    "original_price",
    "converted_price",
)


def track_best_offers(
    spark: SparkSession,
    source: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = NUM_BUCKETS,
) -> JobResult:
    """Upsert the best quote and the quote count for each offer as price files arrive."""
    quote = struct("created_at", "shop_date_time", final_price().alias("final_price"))
    quotes = read_table_stream(spark, QUOTES, source, files_per_batch).withColumn(
        "channel", channel()
    )
    offers = unpack_offers(
        PACKED_OFFER_TEXTS.pack(quotes)
        .groupBy(fingerprint(PACKED_OFFER_KEY).alias("offer_hash"), *PACKED_OFFER_KEY)
        .agg(
            max_by(quote, quote_ranking_key()).alias("best"),
            count("*").alias("quotes_seen"),
        )
        .select(*PACKED_OFFER_KEY, "best.*", "quotes_seen")
    )
    table = BucketedTable(spark, target, offers.schema, OFFER_KEY, buckets)
    num_batches = run_available_now(
        offers, target, lambda updates, _: table.upsert(updates)
    )
    return finish_job("track_best_offers", table.read(), batches=num_batches)


def monitor_quote_hours(
    spark: SparkSession,
    source: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = NUM_BUCKETS,
) -> JobResult:
    """Maintain total, unpriced and late quote counts per competitor and hourly event-time window.

    A quote is late if it was loaded more than 24 hours after it was observed.
    """
    is_late = col("created_at") - col("shop_date_time") > expr("INTERVAL 24 HOURS")
    hourly_counts = (
        read_table_stream(spark, QUOTES, source, files_per_batch)
        .select(*MONITORED_COLUMNS)
        .groupBy(
            "competitor",
            window("shop_date_time", "1 hour")["start"].alias("window_start"),
        )
        .agg(
            count("*").alias("quotes"),
            count_if(coalesce(final_price(), lit(0)) <= 0).alias("unpriced"),
            count_if(is_late).alias("late"),
            F.max("created_at").alias("last_loaded"),
        )
    )
    table = BucketedTable(
        spark, target, hourly_counts.schema, ["competitor", "window_start"], buckets
    )
    num_batches = run_available_now(
        hourly_counts, target, lambda updates, _: table.upsert(updates)
    )
    return finish_job("monitor_quote_hours", table.read(), batches=num_batches)
