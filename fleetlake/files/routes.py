"""Routes: inputs, outputs and error copies stored under separately configured key prefixes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    format_string,
    inline,
    left,
    length,
    lit,
    struct,
    when,
)

from fleetlake.files import backlog
from fleetlake.files.deliveries import DeliveryScope, has_role
from fleetlake.filesystem import join_path
from fleetlake.functions.columns import alias_columns, total
from fleetlake.functions.object_keys import stem
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.ordered import OrderedGroups, row_number
from fleetlake.plans.metrics import JobResult, finish_job, compute_metrics
from fleetlake.plans.scratch import materialize, materialize_with_metrics
from fleetlake.sinks.documents import document_path, publish_documents
from fleetlake.sinks.tables import publish
from fleetlake.sources.tables import LAKE_FILES, RawTable

ROUTE_KEY = ("feed", "route_name")
ROUTES = RawTable(
    "routes",
    """
    feed string, route_name string, input_bucket string, input_prefix string,
    output_bucket string, output_prefix string, error_prefix string
    """,
)

_COUNTED_ROLES = {
    "files": "input",
    "outputs": "output",
    "errors": "error",
    "due": "due",
}


def reconcile_routes(
    spark: SparkSession,
    listing: str,
    routes: str,
    output: str,
    hold_bucket: str = DeliveryScope.hold,
    events_per_file: int = 1000,
) -> JobResult:
    """Classify each route's input files and write events for those due for processing.

    ``routes`` is a table keyed by ``feed`` and ``route_name``, with input and output buckets and
    prefixes and an optional ``error_prefix`` in the input bucket. A prefix is any leading substring
    of a key, and routes may overlap. A file is ``done`` if its route has an output with the same
    stem, ``not_failed`` if the route has error copies but none for this file, ``held`` if its key
    is in the hold bucket, and ``due`` otherwise.

    Read in name order, the documents in ``output/events/<feed>/<route>`` list the due files in
    queue order. ``output/counts`` holds the input, output, error and due file counts per route.
    """
    objects = LAKE_FILES.read(spark, listing)
    route_config = ROUTES.read(spark, routes)
    route_objects = materialize(match_objects_to_routes(objects, route_config))
    held_keys = objects.where(col("bucket_name") == hold_bucket).select("object_key")
    files = materialize(classify_input_files(route_objects, held_keys))

    is_due = col("file_state") == "due"
    ordered_files = OrderedGroups.of(files.where(is_due), ROUTE_KEY, ["object_key"])
    queue = ordered_files.scan(queue_no=row_number()).rows
    batched = backlog.assign_batches(queue, events_per_file)
    events = backlog.build_batch_events(batched, col("bucket_name"), ROUTE_KEY)
    path = document_path(*ROUTE_KEY, format_string("%012d", "batch_no"))
    publish_documents(events, join_path(output, "events"), path, "event")

    counts = publish(
        _count_files_by_route(route_config, route_objects, files.where(is_due)),
        join_path(output, "counts"),
    )
    totals = compute_metrics(
        counts.read(), **{name: total(name) for name in _COUNTED_ROLES}
    )
    all_inputs = queue.unionByName(files.where(~is_due), allowMissingColumns=True)
    states = all_inputs.select(*ROUTE_KEY, "object_key", "file_state", "queue_no")
    return finish_job("reconcile_routes", states, routes=counts.rows_written, **totals)


def match_objects_to_routes(objects: DataFrame, routes: DataFrame) -> DataFrame:
    """Join each object to every matching route, adding its ``role`` in that route and ``stem``.

    Keys are truncated to each of the few distinct prefix lengths, making the match an equi-join.
    """

    def build_location(role: str, bucket_col: str) -> Column:
        fields = {
            "role": lit(role),
            "bucket_name": bucket_col,
            "prefix": f"{role}_prefix",
        }
        return struct(*alias_columns(fields))

    bucket_cols = {
        "input": "input_bucket",
        "output": "output_bucket",
        "error": "input_bucket",
    }
    locations = inline(
        array(*(build_location(role, column) for role, column in bucket_cols.items()))
    )
    route_prefixes, metrics = materialize_with_metrics(
        routes.select(*ROUTE_KEY, locations).where("prefix IS NOT NULL").distinct(),
        lengths=collect_set(length("prefix")),
    )
    lengths = lit(sorted(metrics["lengths"])).cast("array<int>")
    key_prefixes = (
        objects.select(
            "bucket_name", "object_key", "size_bytes", explode(lengths).alias("cut")
        )
        .where(col("cut") <= length("object_key"))
        .withColumn("prefix", left("object_key", "cut"))
    )
    return (
        lookup_join(key_prefixes, route_prefixes, ["bucket_name", "prefix"], "inner")
        .where(~has_role("input") | (col("size_bytes") > 0))
        .withColumn("stem", stem("object_key"))
        .drop("cut", "prefix")
    )


def classify_input_files(route_objects: DataFrame, held_keys: DataFrame) -> DataFrame:
    """Return the input files from ``match_objects_to_routes`` with their ``file_state``."""
    stem_status = (
        route_objects.where(~has_role("input"))
        .groupBy(*ROUTE_KEY, "stem")
        .agg(bool_or(has_role("output")).alias("has_output"))
    )
    routes_with_errors = route_objects.where(has_role("error")).select(
        *ROUTE_KEY, lit(True).alias("has_errors")
    )
    files = lookup_join(
        route_objects.where(has_role("input")), stem_status, [*ROUTE_KEY, "stem"]
    )
    files = lookup_join(files, routes_with_errors.distinct(), ROUTE_KEY)
    files = lookup_join(
        files, held_keys.distinct().withColumn("is_held", lit(True)), ["object_key"]
    )
    state = (
        when(col("has_output"), "done")
        .when(col("has_errors") & col("has_output").isNull(), "not_failed")
        .when(col("is_held"), "held")
        .otherwise("due")
    )
    return files.select(
        *ROUTE_KEY, "bucket_name", "object_key", "size_bytes", state.alias("file_state")
    )


def _count_files_by_route(
    routes: DataFrame, route_objects: DataFrame, due_files: DataFrame
) -> DataFrame:
    roles = route_objects.select(*ROUTE_KEY, "role").union(
        due_files.select(*ROUTE_KEY, lit("due"))
    )
    counts = {name: count_if(has_role(role)) for name, role in _COUNTED_ROLES.items()}
    with_empty_routes = roles.unionByName(
        routes.select(*ROUTE_KEY), allowMissingColumns=True
    )
    return with_empty_routes.groupBy(*ROUTE_KEY).agg(*alias_columns(counts))
