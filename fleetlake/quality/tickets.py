"""Support tickets enriched with their complaint, reason and status history.

Each ticket has three foreign keys, all stored as strings:

    stst_complaint_id       -> complaints.stcp_id (bigint)
    stst_reason_id          -> reasons.stcr_id (string)
    stst_status_history_id  -> history.stsh_id (string), with one row per stsh_index
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from fleetlake.filesystem import join_path
from fleetlake.functions.text import whole_number
from fleetlake.operators.joins import lookup_join
from fleetlake.plans.metrics import JobResult, finish_job
from fleetlake.quality.relations import ForeignKeyRelation, check_referential_integrity
from fleetlake.sinks.tables import publish
from fleetlake.sources.tables import RawTable

# The four source tables. Their schemas declare only the columns used here.
TICKETS = RawTable(
    "tickets",
    """
    stst_id string, stst_complaint_id string, stst_reason_id string, stst_status_history_id string
    """,
)
COMPLAINTS = RawTable("complaints", "stcp_id bigint, stcp_category_text string")
REASONS = RawTable("complaint_reasons", "stcr_id string, stcr_reason_text string")
HISTORY = RawTable(
    "ticket_status_history",
    "stsh_id string, stsh_index int, stsh_change_datm timestamp_ntz, stsh_status string",
)


def publish_ticket_overview(spark: SparkSession, source: str, output: str) -> JobResult:
    """Join support tickets to their referenced records and report orphan foreign keys.

    ``source`` is the directory containing the four tables. Results are written to
    ``output/tickets`` and ``output/dangling``.
    """
    tickets, complaints, reasons, history = (
        table.load(spark, source) for table in (TICKETS, COMPLAINTS, REASONS, HISTORY)
    )
    relations = [
        ForeignKeyRelation(
            "complaint",
            tickets,
            "stst_complaint_id",
            complaints,
            "stcp_id",
            whole_number,
        ),
        ForeignKeyRelation("reason", tickets, "stst_reason_id", reasons, "stcr_id"),
        ForeignKeyRelation(
            "history", tickets, "stst_status_history_id", history, "stsh_id"
        ),
    ]
    integrity_result = check_referential_integrity(
        relations, join_path(output, "dangling")
    )
    overview = build_ticket_overview(tickets, complaints, reasons, history)
    overview_table = publish(overview, join_path(output, "tickets"))
    return finish_job(
        "publish_ticket_overview",
        overview_table.read(),
        tickets=overview_table.rows_written,
        **integrity_result.metrics
    )


def build_ticket_overview(
    tickets: DataFrame, complaints: DataFrame, reasons: DataFrame, history: DataFrame
) -> DataFrame:
    """Return one enriched row per ticket, including its number of unmatched foreign keys.

    The history is aggregated to one row per ID before the join to avoid duplicating tickets.
    """
    latest_entry = F.max(struct("stsh_index", "stsh_change_datm", "stsh_status"))
    lookups = {
        "history_id": history.groupBy(col("stsh_id").alias("history_id")).agg(
            struct(count("*").alias("rows"), latest_entry.alias("newest")).alias(
                "history"
            )
        ),
        "complaint_id": complaints.select(
            col("stcp_id").alias("complaint_id"),
            struct("stcp_category_text").alias("complaint"),
        ),
        "reason_id": reasons.select(
            col("stcr_id").alias("reason_id"),
            struct("stcr_reason_text").alias("reason"),
        ),
    }
    joined = tickets.select(
        col("stst_id").alias("ticket_id"),
        col("stst_status_history_id").alias("history_id"),
        whole_number("stst_complaint_id").alias("complaint_id"),
        col("stst_reason_id").alias("reason_id"),
    )
    for join_key, lookup_df in lookups.items():
        joined = lookup_join(joined, lookup_df, [join_key])
    lookup_columns = ("history", "complaint", "reason")
    unmatched_count = sum(col(name).isNull().cast("int") for name in lookup_columns)
    return joined.select(
        "ticket_id",
        col("complaint.stcp_category_text").alias("complaint_category"),
        col("reason.stcr_reason_text").alias("reason_text"),
        coalesce("history.rows", lit(0)).alias("history_rows"),
        col("history.newest.stsh_status").alias("last_status"),
        unmatched_count.alias("broken_links"),
    )
