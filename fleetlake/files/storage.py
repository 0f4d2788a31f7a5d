"""Jobs that access the object store directly: listing a bucket and copying planned files."""

import uuid

import pyarrow
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when
from pyspark.sql.types import StructType

from fleetlake.errors import JobError
from fleetlake.filesystem import make_filesystem_factory
from fleetlake.plans.metrics import JobResult, finish_job
from fleetlake.plans.scratch import materialize_with_metrics
from fleetlake.sinks.staging import is_published
from fleetlake.sinks.tables import publish
from fleetlake.sources.manifest import list_files, repartition_paths, try_read_footers
from fleetlake.sources.tables import LAKE_FILES

_PATH_TRAVERSAL_PATTERN = r"(^|/)\.\.(/|\z)"


def list_bucket(
    spark: SparkSession,
    location: str,
    bucket: str,
    listing: str,
    with_footers: bool = False,
) -> JobResult:
    """Replace one bucket's rows in the listing with the files currently under ``location``."""
    files = list_files(spark, location, min_size=0)
    if with_footers:
        files = files.join(try_read_footers(files, location), "relative_path", "left")
    objects = (
        files.withColumnsRenamed(
            {"relative_path": "object_key", "modified_at": "last_modified"}
        )
        .withColumn("bucket_name", lit(bucket))
        .to(StructType.fromDDL(LAKE_FILES.schema))
    )
    if is_published(spark, listing):
        other_buckets = LAKE_FILES.read(spark, listing).where(
            col("bucket_name") != bucket
        )
        objects = objects.unionByName(other_buckets)
    write_result = publish(objects, listing)
    return finish_job(
        "list_bucket", write_result.read(), objects=write_result.rows_written
    )


def copy_planned_files(
    spark: SparkSession, plan: str, source: str, target: str
) -> JobResult:
    """Copy each ``source_key`` in the plan from the ``source`` bucket to its ``target_key``.

    Each copy is atomic and existing targets are skipped, so the job is safe to interrupt and
    rerun. If several sources share a target, the one with the greatest key is copied.
    Source files are not deleted.
    """
    open_source_fs = make_filesystem_factory(spark, source)
    open_target_fs = make_filesystem_factory(spark, target)

    def copy_files(batches):
        source_fs, source_base = open_source_fs()
        target_fs, target_base = open_target_fs()

        def copy_if_absent(source_key, target_key):
            target_path = target_base + target_key
            if target_fs.get_file_info(target_path).type != fs.FileType.NotFound:
                return False
            target_dir = target_path.rpartition("/")[0]
            temp_path = f"{target_dir}/.copy-{uuid.uuid4().hex}"
            target_fs.create_dir(target_dir)
            fs.copy_files(source_base + source_key, temp_path, source_fs, target_fs)
            target_fs.move(temp_path, target_path)
            return True

        for batch in batches:
            copied = [copy_if_absent(**row) for row in batch.to_pylist()]
            yield batch.append_column("copied", pyarrow.array(copied))

    combined_keys = concat_ws("/", "source_key", "target_key")
    copies, plan_metrics = materialize_with_metrics(
        spark.read.parquet(plan)
        .groupBy("target_key")
        .agg(F.max("source_key").alias("source_key")),
        files=count("*"),
        escaping=F.min(
            when(combined_keys.rlike(_PATH_TRAVERSAL_PATTERN), col("source_key"))
        ),
    )
    if plan_metrics["escaping"]:
        raise JobError(f"the copy of {plan_metrics['escaping']} would leave its bucket")
    results, copy_metrics = materialize_with_metrics(
        repartition_paths(copies, plan_metrics["files"]).mapInArrow(
            copy_files, "target_key string, source_key string, copied boolean"
        ),
        copied=count_if("copied"),
    )
    return finish_job(
        "copy_planned_files", results, planned=plan_metrics["files"], **copy_metrics
    )
