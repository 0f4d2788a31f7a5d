"""Entry points that run the pricing jobs and reports on a directory of raw tables.

Queries that write output use a new scratch directory; call ``fleetlake.pricing.jobs`` directly
to choose the paths.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans.scratch import create_scratch_dir
from fleetlake.pricing import jobs, markets, mart, models, sketches, trends
from fleetlake.pricing.quotes import select_best_quotes
from fleetlake.sources.day_folders import has_day_partitions
from fleetlake.sources.tables import (
    BRANCHES,
    DEFAULT_RUN_DATE,
    PRICE_MONITORING,
    QUOTES,
    VEHICLE_GROUPS,
)
from fleetlake.sources.views import temporary_view

_SCORING_PERIOD = timedelta(days=3)


def price_mart_full(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Publish the 52-column competitor price mart from the last 16 daily partitions."""
    target = f"{create_scratch_dir(spark, 'prices')}/full"
    return _publish_full_mart(
        spark, data_dir, run_date, _ensure_partitioned_quotes(spark, data_dir), target
    )


def _ensure_partitioned_quotes(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the date-partitioned quotes, writing a partitioned copy if needed."""
    source = QUOTES.location(data_dir)
    if has_day_partitions(spark, source):
        return source
    partitioned_path = f"{create_scratch_dir(spark, 'prices')}/quotes"
    jobs.store_quotes_by_day(spark, source, partitioned_path)
    return partitioned_path


def price_mart_limited(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Publish the monitored subset of the price mart, partitioned by branch country."""
    work_dir = create_scratch_dir(spark, "prices")
    _publish_full_mart(
        spark, data_dir, run_date, QUOTES.location(data_dir), f"{work_dir}/full"
    )
    with temporary_view(
        PRICE_MONITORING.load(spark, data_dir), "monitoring"
    ) as monitoring:
        return jobs.publish_limited_mart(
            spark, f"{work_dir}/full", f"{work_dir}/limited", monitoring
        ).rows


def price_country_exports(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Export the monitored mart as one dataset per country and return the control totals."""
    work_dir = create_scratch_dir(spark, "prices")
    _publish_full_mart(
        spark, data_dir, run_date, QUOTES.location(data_dir), f"{work_dir}/full"
    )
    template = f"{work_dir}/limited_{{country}}"
    with temporary_view(
        PRICE_MONITORING.load(spark, data_dir), "monitoring"
    ) as monitoring:
        return jobs.export_countries(
            spark, f"{work_dir}/full", template, monitoring
        ).rows


def _publish_full_mart(
    spark: SparkSession, data_dir: str, run_date: date, source: str, target: str
) -> DataFrame:
    with (
        temporary_view(BRANCHES.load(spark, data_dir), "branches") as branches,
        temporary_view(
            VEHICLE_GROUPS.load(spark, data_dir), "vehicle_groups"
        ) as groups,
    ):
        return jobs.publish_full_mart(
            spark, run_date, source, target, branches, groups
        ).rows


def price_day_window(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the quotes in each of the last 16 daily partitions, including missing days."""
    return jobs.report_day_window(
        spark, run_date, _ensure_partitioned_quotes(spark, data_dir)
    ).rows


def price_folder_relayout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite all quotes partitioned by shop date and return counts for each partition."""
    target = f"{create_scratch_dir(spark, 'prices')}/by_shop_day"
    return jobs.relayout_by_shop_day(spark, QUOTES.location(data_dir), target).rows


def price_daily_changes(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Store the previous day's best prices, merge in the run date's and return the changes."""
    source = QUOTES.location(data_dir)
    table = f"{create_scratch_dir(spark, 'prices')}/best_prices"
    jobs.store_best_prices(spark, run_date - timedelta(days=1), source, table)
    return jobs.update_best_prices(spark, run_date, source, table).rows


def price_best_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each offer, breaking ties by lowest price."""
    detail_columns = ("shop_detail", "original_sample_vehicle", "rate_level")
    return select_best_quotes(QUOTES.load(spark, data_dir), detail_columns)


def price_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the mart's price, protection, channel and vehicle labels for each quote."""
    return mart.derive_quote_labels(
        QUOTES.load(spark, data_dir), VEHICLE_GROUPS.load(spark, data_dir)
    )


def price_calendar_fields(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Derive the mart's date keys and week, month and weekday labels for each quote."""
    return mart.derive_quote_dates(QUOTES.load(spark, data_dir), run_date)


def price_branch_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each quote's branch, region and pool, with one-way and domestic/inbound flags."""
    return mart.derive_quote_locations(
        QUOTES.load(spark, data_dir), BRANCHES.load(spark, data_dir)
    )


def price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company's price rank and cheapest competitor in each market it serves."""
    return markets.compute_market_positions(QUOTES.load(spark, data_dir))


def price_index_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price index against the cheapest competitors, per country and pickup week."""
    return markets.compute_weekly_price_index(
        price_position(spark, data_dir), BRANCHES.load(spark, data_dir)
    )


def price_channel_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's GDS and non-GDS prices with the same shop time."""
    return markets.compute_channel_parity(QUOTES.load(spark, data_dir))


def price_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up quote counts and own and competitor daily rates by pool, region and country."""
    return markets.compute_region_rollup(
        QUOTES.load(spark, data_dir), BRANCHES.load(spark, data_dir)
    )


def price_monitoring_coverage(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count recent quotes per monitored country, rental length and class."""
    return markets.compute_monitoring_coverage(
        QUOTES.load(spark, data_dir),
        BRANCHES.load(spark, data_dir),
        PRICE_MONITORING.load(spark, data_dir),
        run_date,
    )


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each offer's observations into periods of constant price."""
    return trends.compute_price_periods(QUOTES.load(spark, data_dir))


def price_lead_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's daily rate by lead time in weeks."""
    return trends.compute_lead_time_curve(QUOTES.load(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that differ from the median of comparable quotes by more than a factor of 5."""
    return trends.find_price_outliers(QUOTES.load(spark, data_dir))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per point of sale, vehicle size and rental length."""
    return sketches.estimate_price_bands(QUOTES.load(spark, data_dir))


def offer_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct offers per seller, by day and by 16-day window, to size the mart."""
    return sketches.estimate_distinct_offers(QUOTES.load(spark, data_dir))


def busy_stations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent stations in the price feed, with approximate counts."""
    return sketches.find_frequent_stations(QUOTES.load(spark, data_dir))


def price_model(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Predict market prices for the latest quotes with a model trained on earlier ones."""
    return models.predict_prices(
        QUOTES.load(spark, data_dir), run_date - _SCORING_PERIOD
    ).rows


def vehicle_class_model(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Predict the class code of each recently quoted vehicle description, mapped or unmapped."""
    return models.predict_vehicle_classes(
        QUOTES.load(spark, data_dir), run_date - _SCORING_PERIOD
    ).rows
