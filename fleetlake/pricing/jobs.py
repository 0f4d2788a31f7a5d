"""Pricing jobs that read from and write to storage."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    format_string,
    lit,
    when,
)

from fleetlake.filesystem import join_path
from fleetlake.functions.columns import total
from fleetlake.functions.object_keys import day_partition, safe_name
from fleetlake.functions.times import date_of
from fleetlake.operators.changes import apply_changes, compute_changes
from fleetlake.plans.metrics import JobResult, finish_job
from fleetlake.plans.scratch import materialize_with_metrics
from fleetlake.pricing.mart import COUNTRY_COLUMN, build_full_mart, build_monitored_mart
from fleetlake.pricing.quotes import (
    PACKED_OFFER_TEXTS,
    PACKED_OFFER_KEY,
    WINDOW_DAYS,
    is_upcoming,
    select_packed_best_quotes,
    unpack_offers,
)
from fleetlake.sinks.staging import Staging, is_published
from fleetlake.sinks.tables import publish, publish_day_folders, write_files
from fleetlake.sources.day_folders import read_day_window, window_days
from fleetlake.sources.tables import QUOTES


def store_quotes_by_day(
    spark: SparkSession, source: str, target: str, rebalance: bool = False
) -> JobResult:
    """Write an unpartitioned quote table to the daily partitions that the daily jobs read."""
    quotes = QUOTES.read(spark, source)
    published = publish_day_folders(quotes, target, col("folder_date"), rebalance)
    return finish_job(
        "store_quotes_by_day", published.read(), rows_written=published.rows_written
    )


def read_quote_window(spark: SparkSession, run_date: date, source: str) -> DataFrame:
    """Read quotes for the run date and the previous 15 days, from a partitioned or flat table."""
    return read_day_window(spark, source, QUOTES.schema, run_date, WINDOW_DAYS)


def report_day_window(spark: SparkSession, run_date: date, source: str) -> JobResult:
    """Count the quotes in each daily partition of the window, with zeros for missing days.

    A quote is late-arriving if its shop date is more than one day before its partition date.
    """
    is_late = datediff("folder_date", date_of("shop_date_time")) > 1
    daily_counts = (
        read_quote_window(spark, run_date, source)
        .groupBy("folder_date")
        .agg(
            count("*").alias("quotes"),
            count_if(is_upcoming(run_date)).alias("upcoming"),
            count_if(is_late).alias("late"),
        )
    )
    days = spark.tvf.explode(lit(window_days(run_date, WINDOW_DAYS))).toDF(
        "folder_date"
    )
    date_spine = days.withColumn("folder", day_partition("folder_date"))
    report = date_spine.join(daily_counts, "folder_date", "left").fillna(0)
    return finish_job("report_day_window", report, days=WINDOW_DAYS)


def publish_full_mart(
    spark: SparkSession,
    run_date: date,
    source: str,
    target: str,
    branches_table: str = "branches",
    vehicle_groups_table: str = "vehicle_groups",
) -> JobResult:
    """Build the daily price mart from the last 16 days of quotes and replace the published one."""
    mart = build_full_mart(
        read_quote_window(spark, run_date, source),
        spark.table(branches_table),
        spark.table(vehicle_groups_table),
        run_date,
        run_time=datetime.now(timezone.utc).replace(tzinfo=None),
    )
    published = publish(mart, target)
    return finish_job(
        "publish_full_mart", published.read(), rows_written=published.rows_written
    )


def publish_limited_mart(
    spark: SparkSession,
    full_target: str,
    target: str,
    monitoring_table: str = "price_monitoring",
) -> JobResult:
    """Publish the monitored subset of the full mart, partitioned by branch country.

    Reads the published full mart to avoid recomputing the best quotes.
    """
    limited = build_monitored_mart(
        spark.read.parquet(full_target), spark.table(monitoring_table)
    )
    published = publish(limited, target, partition_by=[COUNTRY_COLUMN])
    # A monitored country is never null; Spark reads the partition value '' back as null.
    rows = published.read().fillna({COUNTRY_COLUMN: ""})
    return finish_job("publish_limited_mart", rows, rows_written=published.rows_written)


def publish_price_marts(
    spark: SparkSession,
    run_date: date,
    source: str,
    full_target: str,
    limited_target: str,
    branches_table: str = "branches",
    vehicle_groups_table: str = "vehicle_groups",
    monitoring_table: str = "price_monitoring",
) -> JobResult:
    """Run the daily pipeline: publish the full mart, then its monitored subset."""
    full_result = publish_full_mart(
        spark, run_date, source, full_target, branches_table, vehicle_groups_table
    )
    limited_result = publish_limited_mart(
        spark, full_target, limited_target, monitoring_table
    )
    return finish_job(
        "publish_price_marts",
        limited_result.rows,
        full_rows=full_result.metrics["rows_written"],
        limited_rows=limited_result.metrics["rows_written"],
    )


def export_countries(
    spark: SparkSession,
    full_target: str,
    template: str,
    monitoring_table: str = "price_monitoring",
) -> JobResult:
    """Export the monitored mart as one dataset per country and return its control totals.

    ``template`` is a path containing ``{country}``. All datasets are staged by a single
    partitioned write and then committed one by one. A previously exported country that no longer
    has any rows gets an empty dataset. The totals are computed from the exported files.
    """
    if "{country}" not in template:
        raise ValueError("the template must contain {country}")
    limited = build_monitored_mart(
        spark.read.parquet(full_target), spark.table(monitoring_table)
    )
    batch = Staging.begin(spark, template.format(country="all~countries"))
    write_files(
        limited.withColumn("dataset", safe_name(COUNTRY_COLUMN)),
        batch.folder,
        ["dataset"],
    )

    # Empty marker directories track which datasets may contain rows.
    fs = batch.store
    markers_dir = join_path(batch.versions, "delivered")
    fs.make_folder(markers_dir)
    dataset_names = [
        partition.removeprefix("dataset=") for partition in fs.folders(batch.folder)
    ]
    paths = []
    for name in dataset_names:
        fs.make_folder(join_path(markers_dir, name))
        staging = Staging.begin(spark, template.format(country=name))
        fs.move(join_path(batch.folder, f"dataset={name}"), staging.folder)
        staging.commit()
        paths.append(staging.target)
    stale_names = sorted(set(fs.folders(markers_dir)).difference(dataset_names))
    for name in stale_names:
        publish(limited.limit(0), template.format(country=name))
        fs.move(join_path(markers_dir, name), join_path(batch.new_version(), name))

    exported = spark.read.schema(limited.schema).parquet(*paths)
    totals = exported.groupBy(col(COUNTRY_COLUMN).alias("country")).agg(
        count("*").alias("row_count"),
        count_distinct("brnc_handover_code").alias("stations"),
        total((col("ycpr_final_price") * 100).cast("bigint")).alias("price_cents"),
        F.min("ycpr_handover_datm").alias("first_pickup"),
        F.max("ycpr_handover_datm").alias("last_pickup"),
    )
    return finish_job(
        "export_countries", totals, datasets=len(paths), emptied=len(stale_names)
    )


def relayout_by_shop_day(
    spark: SparkSession, source: str, target: str, rebalance: bool = False
) -> JobResult:
    """Rewrite the quotes partitioned by shop date and return counts for each new partition.

    A quote with a null shop time keeps its original partition date. ``folder_date`` is retained
    as a column to preserve the delivery date.
    """
    shop_date = coalesce(date_of("shop_date_time"), "folder_date")
    published = publish_day_folders(
        QUOTES.read(spark, source), target, shop_date, rebalance
    )
    source_counts = (
        published.read().groupBy("year", "month", "day", "folder_date").count()
    )
    partition = format_string("year=%s/month=%s/day=%s", "year", "month", "day")
    report = source_counts.groupBy(partition.alias("folder")).agg(
        F.sum("count").alias("quotes"),
        total(when(day_partition("folder_date") != partition, col("count"))).alias(
            "moved"
        ),
        count("*").alias("source_folders"),
    )
    return finish_job(
        "relayout_by_shop_day", report, rows_written=published.rows_written
    )


def store_best_prices(
    spark: SparkSession, run_date: date, source: str, table: str
) -> JobResult:
    """Create or replace the table of best prices maintained by ``update_best_prices``."""
    published = publish(
        unpack_offers(_read_best_prices(spark, run_date, source)), table
    )
    return finish_job(
        "store_best_prices", published.read(), rows_written=published.rows_written
    )


def update_best_prices(
    spark: SparkSession, run_date: date, source: str, table: str
) -> JobResult:
    """Merge the run date's best prices into the table; return the inserts, updates and deletes."""
    current = _read_best_prices(spark, run_date, source)
    if not is_published(spark, table):
        publish(unpack_offers(current).limit(0), table)
    previous = PACKED_OFFER_TEXTS.pack(spark.read.parquet(table))
    changes, counts = materialize_with_metrics(
        compute_changes(previous, current, PACKED_OFFER_KEY),
        inserts=count_if(col("change_kind") == "insert"),
        updates=count_if(col("change_kind") == "update"),
        deletes=count_if(col("change_kind") == "delete"),
    )
    if any(counts.values()):
        publish(
            unpack_offers(apply_changes(previous, changes, PACKED_OFFER_KEY)), table
        )
    report = changes.select(
        *PACKED_OFFER_KEY,
        "change_kind",
        col("old.final_price").alias("old_price"),
        col("new.final_price").alias("new_price"),
    )
    return finish_job("update_best_prices", unpack_offers(report), **counts)


def _read_best_prices(spark: SparkSession, run_date: date, source: str) -> DataFrame:
    """Return the best quote for each upcoming offer in the run date's lookback window."""
    quotes = read_quote_window(spark, run_date, source)
    return select_packed_best_quotes(quotes.where(is_upcoming(run_date)))
