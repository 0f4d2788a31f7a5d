"""Jobs that dispatch backlogs to the file processor through an outbox of event documents."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    format_string,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from fleetlake.files import backlog
from fleetlake.files.deliveries import DeliveryScope, select_delivery_files, has_role
from fleetlake.filesystem import FileSystem, join_path
from fleetlake.functions.columns import total
from fleetlake.plans.metrics import JobResult, finish_job, compute_metrics
from fleetlake.plans.scratch import materialize_with_metrics
from fleetlake.sinks.documents import document_path, publish_documents
from fleetlake.sinks.staging import is_published
from fleetlake.sinks.tables import JSON_LINES, publish, write_files
from fleetlake.sources.tables import LAKE_FILES

LEGACY_SINCE = date(2023, 11, 1)

_LEDGER_SCHEMA = (
    "object_key string, feed string, size_bytes bigint, batch_no bigint, slot_no int"
)


def emit_backlog_events(
    spark: SparkSession,
    listing: str,
    output: str,
    inbound_bucket: str = DeliveryScope.inbound,
    processed_bucket: str = DeliveryScope.processed,
    hold_bucket: str = DeliveryScope.hold,
    feeds: Sequence[str] = (),
    limit: int = 20,
    dry_run: bool = False,
) -> JobResult:
    """Write one event document per feed for the first ``limit`` files of its backlog.

    Documents are written to ``output/events/<feed>.json``. Unless this is a dry run, the files are
    also logged in ``output/dispatched``. A file stays in the backlog until its output exists.
    ``feeds`` restricts the run to the given feeds.
    """
    scope = DeliveryScope(inbound_bucket, processed_bucket, hold_bucket, feeds)
    objects = LAKE_FILES.read(spark, listing)
    batch, batch_metrics = materialize_with_metrics(
        backlog.get_queue_head(objects, scope, limit),
        backlog=total(when(col("queue_no") == 1, col("backlog_files"))),
        emitted=count("*"),
    )
    documents = backlog.build_batch_events(
        backlog.assign_batches(batch, limit), scope.inbound
    )
    publish_documents(
        documents, join_path(output, "events"), document_path("feed"), "event"
    )
    if not dry_run:
        dispatched_at = current_timestamp().alias("dispatched_at")
        write_files(
            batch.select("object_key", "feed", dispatched_at),
            join_path(output, "dispatched"),
        )

    role_counts = compute_metrics(
        select_delivery_files(objects, scope),
        inputs=count_if(has_role("input")),
        outputs=count_if(has_role("output")),
        error_copies=count_if(has_role("error")),
    )
    event = backlog.event_document(array(backlog.queue_message(scope.inbound)))
    report = batch.select(
        "object_key",
        "feed",
        "queue_no",
        "size_bytes",
        "backlog_files",
        event.alias("event_json"),
    )
    return finish_job("emit_backlog_events", report, **role_counts, **batch_metrics)


def emit_legacy_events(
    spark: SparkSession,
    listing: str,
    output: str,
    input_bucket: str = "legacy-in",
    output_bucket: str = "legacy-out",
    modified_from: date = LEGACY_SINCE,
    events_per_file: int = 1000,
) -> JobResult:
    """Write the full backlog of the legacy feeds as flat events, one per line.

    Reading the files in ``output/<feed>`` in name order yields the events in queue order.
    """
    queue = backlog.build_legacy_queue(
        LAKE_FILES.read(spark, listing), input_bucket, output_bucket, modified_from
    )
    events, metrics = materialize_with_metrics(
        queue.withColumn("event_json", backlog.object_event(input_bucket)),
        backlog=count("*"),
    )
    sorted_events = sort_array(collect_list(struct("queue_no", "event_json")))[
        "event_json"
    ]
    documents = (
        backlog.assign_batches(events, events_per_file)
        .groupBy("feed", format_string("%012d", "batch_no").alias("name"))
        .agg(concat_ws("\n", sorted_events, lit("")).alias("lines"))
    )
    path = document_path("feed", "name", extension=".jsonl")
    files_written = publish_documents(documents, output, path, "lines")
    return finish_job(
        "emit_legacy_events", events, **metrics, files_written=files_written
    )


def drain_backlog(
    spark: SparkSession,
    listing: str,
    output: str,
    inbound_bucket: str = DeliveryScope.inbound,
    processed_bucket: str = DeliveryScope.processed,
    hold_bucket: str = DeliveryScope.hold,
    feeds: Sequence[str] = (),
    batch_size: int = 10,
    batches_per_wave: int = 100_000,
    max_waves: int | None = None,
) -> JobResult:
    """Dispatch each file in every feed's backlog exactly once and return the ledger.

    The first run snapshots the backlog to ``output/plan``. Each wave then takes the next batches
    of all feeds, publishes their events together to ``output/outbox`` (one JSON line per batch)
    and updates the ledger from that outbox. If a run is interrupted or reaches ``max_waves``, the
    next run resumes after the last batch in the ledger and never rewrites an existing outbox.
    """
    plan_location = join_path(output, "plan")
    ledger_location = join_path(output, "ledger")
    if not is_published(spark, plan_location):
        scope = DeliveryScope(inbound_bucket, processed_bucket, hold_bucket, feeds)
        queue = backlog.build_backlog_queue(LAKE_FILES.read(spark, listing), scope)
        publish(backlog.assign_batches(queue, batch_size), plan_location)
    plan = spark.read.schema(_LEDGER_SCHEMA).parquet(plan_location)
    FileSystem(spark, ledger_location).make_folder(ledger_location)

    def read_ledger() -> DataFrame:
        return (
            spark.read.schema(_LEDGER_SCHEMA)
            .parquet(ledger_location)
            .select(plan.columns)
        )

    last_planned = _get_last_batch_no(plan)
    last_committed = _get_last_batch_no(read_ledger())
    wave_count = file_count = 0
    while last_committed < last_planned and wave_count != max_waves:
        wave_partition = f"first_batch={last_committed + 1}"
        wave_files = plan.where(
            col("batch_no").between(
                last_committed + 1, last_committed + batches_per_wave
            )
        )
        events = backlog.build_batch_events(wave_files, inbound_bucket)
        outbox_events = _write_outbox_once(
            events, join_path(output, "outbox", wave_partition)
        )
        ledger_entries = outbox_events.select(
            "feed", "batch_no", inline("files")
        ).select(plan.columns)
        write_result = publish(
            ledger_entries, join_path(ledger_location, wave_partition)
        )
        last_committed = _get_last_batch_no(write_result.read())
        wave_count = wave_count + 1
        file_count = file_count + write_result.rows_written
    is_done = last_committed >= last_planned
    return finish_job(
        "drain_backlog",
        read_ledger(),
        waves=wave_count,
        dispatched=file_count,
        done=is_done,
    )


def _get_last_batch_no(files: DataFrame) -> int:
    return compute_metrics(files, last=F.max("batch_no"))["last"] or 0


def _write_outbox_once(events: DataFrame, location: str) -> DataFrame:
    """Write the events unless the outbox is already published, then return its contents."""
    spark = events.sparkSession
    if not is_published(spark, location):
        publish(events, location, file_format=JSON_LINES)
    return spark.read.schema(events.schema).options(**JSON_LINES.options).json(location)
