"""End-to-end service-desk run: load all three tables from page files for selected parents."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, lit, struct, when

from fleetlake.desk import availability, offerings, outages
from fleetlake.desk.landing import PAGED_AVAILABILITY, PAGED_OFFERINGS, PAGED_OUTAGES
from fleetlake.desk.loading import read_all_pages, replace_table
from fleetlake.errors import RejectedRowsError
from fleetlake.functions.columns import alias_columns, total
from fleetlake.functions.text import is_filled
from fleetlake.operators.best_rows import top_n_per_key
from fleetlake.operators.joins import lookup_join
from fleetlake.plans.evaluation import run_concurrently
from fleetlake.plans.metrics import JobResult, finish_job
from fleetlake.plans.scratch import materialize, materialize_with_metrics
from fleetlake.sinks.tables import publish_unquoted_csv
from fleetlake.sources.pages import read_page_files

OUTCOMES = ("dropped", "quarantined", "out_of_scope", "written")


@dataclass(frozen=True)
class _TableLoad:
    records: DataFrame
    """All input records, with ``parent_service`` and ``outcome`` columns."""
    flat: DataFrame
    rejected: DataFrame
    stored_names: Mapping[str, str]
    down_seconds: Column


def lines_path(target: str) -> str:
    return f"{target.rstrip('/')}_lines"


def run_service_desk(
    spark: SparkSession,
    run_date: date,
    offering_pages: str,
    availability_pages: str,
    outage_pages: str,
    offering_target: str,
    availability_target: str,
    outage_target: str,
    parents: Sequence[str] = (),
    parent_table: str | None = None,
    strict: bool = False,
) -> JobResult:
    """Overwrite the offering, availability and outage tables, and count records by outcome.

    Each record inherits the parent service of the offering it references. If parents are selected
    through ``parents`` or the ``parent`` column of the table at ``parent_table``, the scope is
    limited to their records, plus outages that are planned or affect other services. Availability
    records must also match the daily load filter. Each table is also exported as unquoted CSV to
    ``<target>_lines``.

    All pages are read before writing, so a failed page, or an invalid record in strict mode, leaves
    all three tables unchanged. Returns the dropped, quarantined, out-of-scope and written record
    counts per table and parent, along with the total downtime of the written records.
    """
    inputs = _read_pages(spark, offering_pages, availability_pages, outage_pages)
    rejected_counts = {
        name: counts.get("rows_quarantined", 0) for name, (_, counts) in inputs.items()
    }
    if strict and any(rejected_counts.values()):
        raise RejectedRowsError(f"records that cannot be loaded: {rejected_counts}")
    validated = {name: df for name, (df, _) in inputs.items()}
    parent_lookup = materialize(
        _resolve_parent_services(
            validated["offerings"], _build_selection(spark, parents, parent_table)
        )
    )
    loads = _build_table_loads(validated, parent_lookup, run_date)
    targets = dict(zip(loads, (offering_target, availability_target, outage_target)))
    run_concurrently(
        spark,
        {
            name: partial(_write_table_load, loads[name], targets[name])
            for name in loads
        },
    )
    summary, totals = materialize_with_metrics(
        reduce(
            DataFrame.unionByName,
            [_summarize_load(name, load) for name, load in loads.items()],
        ),
        **{name: total(name) for name in ("records", *OUTCOMES)},
    )
    return finish_job("run_service_desk", summary, **totals)


def _read_pages(
    spark: SparkSession, offering_pages: str, availability_pages: str, outage_pages: str
) -> dict[str, tuple[DataFrame, dict[str, Any]]]:
    offerings_df = PAGED_OFFERINGS.rows_of(read_page_files(spark, offering_pages))
    availability_df = PAGED_AVAILABILITY.rows_of(
        read_page_files(spark, availability_pages)
    )
    outages_df = PAGED_OUTAGES.rows_of(read_page_files(spark, outage_pages))
    sequenced_offerings = offerings_df.withColumn(
        "delivery", struct("page_file", "position")
    )
    is_malformed = col("reason").isNotNull()
    should_quarantine = outages.should_quarantine()
    read_tasks = {
        "offerings": partial(read_all_pages, sequenced_offerings),
        "availability": partial(
            read_all_pages,
            availability.validate(availability_df),
            rows_quarantined=is_malformed,
        ),
        "outages": partial(
            read_all_pages,
            outages.check(outages_df),
            rows_quarantined=should_quarantine,
        ),
    }
    return run_concurrently(spark, read_tasks)


def _build_selection(
    spark: SparkSession, parents: Sequence[str], parent_table: str | None
) -> DataFrame | None:
    parents_df = spark.tvf.explode(lit(list(parents)).cast("array<string>")).toDF(
        "parent"
    )
    if parent_table is not None:
        return parents_df.unionByName(spark.read.parquet(parent_table).select("parent"))
    return parents_df if parents else None


def _resolve_parent_services(
    offerings_df: DataFrame, selected_parents: DataFrame | None
) -> DataFrame:
    """Return ``parent_service`` and ``is_chosen`` for the latest record of each ``offering``.

    If ``selected_parents`` is None, ``is_chosen`` is omitted and records do not need a parent to be
    in scope.
    """
    latest = top_n_per_key(
        offerings_df.where(is_filled("name")), ["name"], [desc("delivery")]
    )
    parent_lookup = latest.selectExpr("name AS offering", "parent AS parent_service")
    if selected_parents is None:
        return parent_lookup
    selection_flags = selected_parents.selectExpr(
        "parent AS parent_service", "true AS is_chosen"
    ).distinct()
    return lookup_join(parent_lookup, selection_flags, ["parent_service"])


def _build_table_loads(
    validated: Mapping[str, DataFrame], parent_lookup: DataFrame, run_date: date
) -> dict[str, _TableLoad]:
    is_selected = (
        col("is_chosen") if "is_chosen" in parent_lookup.columns else lit(True)
    )

    def classify_records(
        table: str, offering: Column, reason: Column, in_scope: Column
    ) -> DataFrame:
        outcome = (
            when(reason == outages.EMPTY_EXPORT_REASON, "dropped")
            .when(reason.isNotNull(), "quarantined")
            .when(in_scope, "written")
            .otherwise("out_of_scope")
        )
        enriched = lookup_join(
            validated[table].withColumn("offering", offering),
            parent_lookup,
            ["offering"],
        )
        return enriched.withColumn("outcome", outcome)

    reason = col("reason")
    should_write = col("outcome") == "written"
    availability_in_scope = is_selected & availability.in_daily_load(run_date)
    outage_in_scope = is_selected | outages.is_planned() | outages.affects_services()
    offerings_df = classify_records(
        "offerings", col("name"), lit(None).cast("string"), is_selected
    )
    availability_df = classify_records(
        "availability", availability.offering_name(), reason, availability_in_scope
    )
    outages_df = classify_records("outages", col("cmdb_ci"), reason, outage_in_scope)
    return {
        "offerings": _TableLoad(
            offerings_df,
            offerings_df.where(should_write).select(*offerings.SOURCE_FIELDS),
            offerings_df.select(*offerings.SOURCE_FIELDS).limit(0),
            offerings.STORED_NAMES,
            lit(0),
        ),
        "availability": _TableLoad(
            availability_df,
            availability.flatten(availability_df.where(should_write)),
            availability.get_malformed_rows(validated["availability"]),
            availability.OUTPUT_COLUMN_NAMES,
            col("parsed.absolute_downtime"),
        ),
        "outages": _TableLoad(
            outages_df,
            outages.flatten(outages_df.where(should_write)),
            outages.to_quarantine_rows(
                validated["outages"].where(outages.should_quarantine())
            ),
            outages.STORED_NAMES,
            outages.duration(),
        ),
    }


def _write_table_load(load: _TableLoad, target: str) -> None:
    published, _ = replace_table(load.flat, load.stored_names, load.rejected, target)
    publish_unquoted_csv(
        published.withColumnsRenamed(load.stored_names), lines_path(target)
    )


def _summarize_load(table: str, load: _TableLoad) -> DataFrame:
    outcome = col("outcome")
    group_keys = alias_columns({"desk_table": lit(table), "parent": "parent_service"})
    return load.records.groupBy(*group_keys).agg(
        count("*").alias("records"),
        *alias_columns({name: count_if(outcome == name) for name in OUTCOMES}),
        total(when(outcome == "written", load.down_seconds)).alias("down_seconds"),
    )
