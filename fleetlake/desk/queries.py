"""Run the service-desk jobs and reports against a directory of raw tables.

Queries that write use a new scratch directory; call ``fleetlake.desk.jobs`` to set output paths.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from fleetlake.desk import (
    availability,
    causes,
    downtime,
    jobs,
    offerings,
    outages,
    services,
)
from fleetlake.desk.landing import PAGED_AVAILABILITY, PAGED_OUTAGES
from fleetlake.functions.text import joined_line
from fleetlake.plans.scratch import create_scratch_dir
from fleetlake.sources.pages import (
    ENDPOINTS,
    OFFERING_PAGES,
    audit_pages,
    classify_pages,
)
from fleetlake.sources.tables import (
    API_PAGES,
    AVAILABILITY,
    DEFAULT_RUN_DATE,
    OUTAGES,
    SITE_OUTAGES,
)


def outages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw outages as pages and load them into the flattened table with UTC timestamps."""
    scratch_dir = create_scratch_dir(spark, "desk")
    PAGED_OUTAGES.land(OUTAGES.load(spark, data_dir), f"{scratch_dir}/pages")
    return jobs.load_outages(
        spark, f"{scratch_dir}/pages", f"{scratch_dir}/outages"
    ).rows


def outages_delta_merge(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load historical outages, upsert those updated yesterday or today, and flag the changes."""
    source = OUTAGES.location(data_dir)
    table = f"{create_scratch_dir(spark, 'desk')}/outages"
    jobs.store_outages(spark, run_date, source, table)
    return jobs.merge_outage_delta(spark, run_date, source, table).rows


def availability_ingest(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Land the raw availability as pages and load the recently updated daily records."""
    scratch_dir = create_scratch_dir(spark, "desk")
    PAGED_AVAILABILITY.land(AVAILABILITY.load(spark, data_dir), f"{scratch_dir}/pages")
    return jobs.load_availability(
        spark, run_date, f"{scratch_dir}/pages", f"{scratch_dir}/availability"
    ).rows


def offerings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed service-offering pages into the nine-column offering table."""
    target = f"{create_scratch_dir(spark, 'desk')}/offerings"
    return jobs.load_offerings(spark, API_PAGES.location(data_dir), target).rows


def page_envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landed response page, reporting its kind and the records actually delivered."""
    return audit_pages(API_PAGES.load(spark, data_dir), *ENDPOINTS)


def outage_scope(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the outages in the full load, with their inclusion reasons and a daily delta flag."""
    return outages.get_load_scope(
        OUTAGES.load(spark, data_dir), _load_offerings(spark, data_dir), run_date
    )


def outage_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outage versions that cannot be loaded, each with its rejection reason."""
    target = f"{create_scratch_dir(spark, 'desk')}/quarantine"
    return jobs.quarantine_outages(spark, OUTAGES.location(data_dir), target).rows


def availability_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the availability versions that cannot be loaded, each with its invalid value."""
    return availability.summarize_malformed_versions(AVAILABILITY.load(spark, data_dir))


def desk_plain_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header and valid rows of each flattened table as unquoted CSV lines."""
    availability_df = AVAILABILITY.load(spark, data_dir)
    pages = API_PAGES.load(spark, data_dir)
    flat_tables = {
        "outages": outages.flatten(outages.check(OUTAGES.load(spark, data_dir))),
        "availability": availability.flatten(availability.validate(availability_df)),
        "offerings": offerings.flatten(classify_pages(pages, OFFERING_PAGES)),
    }
    data_lines = [
        df.select(
            lit(name).alias("table_name"), joined_line(*df.columns).alias("plain_line")
        )
        for name, df in flat_tables.items()
    ]
    output_column_names = (
        outages.STORED_NAMES | availability.OUTPUT_COLUMN_NAMES | offerings.STORED_NAMES
    )
    headers = [
        struct(
            lit(name), lit(",".join(df.withColumnsRenamed(output_column_names).columns))
        )
        for name, df in flat_tables.items()
    ]
    header_lines = spark.tvf.inline(array(*headers)).withColumn("is_header", lit(True))
    return (
        reduce(DataFrame.union, data_lines)
        .withColumn("is_header", lit(False))
        .union(header_lines)
    )


def outages_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the outages as CSV, preserving commas, quotes and line breaks, and read them back."""
    target = f"{create_scratch_dir(spark, 'desk')}/csv"
    return jobs.export_outages_csv(spark, OUTAGES.location(data_dir), target).rows


def secret_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask parameter values and identifiers in outage text fields so they can be shared."""
    return outages.mask_secrets(OUTAGES.load(spark, data_dir))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's merged downtime episodes, with the time between failures."""
    return downtime.merge_outage_episodes(OUTAGES.load(spark, data_dir))


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outages by affected service, with its criticality and owner."""
    return downtime.summarize_impact(
        OUTAGES.load(spark, data_dir), _load_offerings(spark, data_dir)
    )


def availability_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly availability and downtime per parent service."""
    availability_df = AVAILABILITY.load(spark, data_dir)
    return availability.build_monthly_report(
        availability_df, _load_offerings(spark, data_dir)
    )


def downtime_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a service's reported downtime differs from its recorded outages."""
    return downtime.find_downtime_mismatches(
        AVAILABILITY.load(spark, data_dir), OUTAGES.load(spark, data_dir)
    )


def service_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each offering to its root ancestor and flag cycles."""
    return services.resolve_hierarchy(_load_offerings(spark, data_dir))


def service_outage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up outage counts to every ancestor in the service hierarchy."""
    return services.roll_up_outages(
        _load_offerings(spark, data_dir), OUTAGES.load(spark, data_dir)
    )


def service_impact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group services that are linked by shared outages, directly or transitively."""
    return services.find_impact_groups(OUTAGES.load(spark, data_dir))


def outage_cause_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group outages across services by probable common cause."""
    return causes.assign_cause_groups(OUTAGES.load(spark, data_dir))


def site_outage_cause_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group site outages by probable common cause, using symptoms from their task descriptions."""
    site_outages = SITE_OUTAGES.load(spark, data_dir).withColumnRenamed(
        "outage_id", "outage_number"
    )
    with_description = site_outages.withColumn(
        "short_description", outages.task_description()
    )
    return causes.assign_cause_groups(with_description).withColumnRenamed(
        "outage_number", "outage_id"
    )


def _load_offerings(spark: SparkSession, data_dir: str) -> DataFrame:
    return offerings.get_latest_offerings(API_PAGES.load(spark, data_dir))
