"""Find archived table versions that exceed the retention limit."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat, count, desc, lit

from fleetlake.functions.columns import total
from fleetlake.functions.object_keys import top_folder
from fleetlake.plans.metrics import JobResult, finish_job
from fleetlake.plans.scratch import materialize_with_metrics
from fleetlake.sinks.staging import Staging
from fleetlake.sources.manifest import list_files

_VERSION_NAME_PATTERN = r"^\d{8}T\d{12}-[0-9a-f]{8}\z"


def list_expired_versions(spark: SparkSession, target: str, keep: int = 3) -> JobResult:
    """List a table's expired version directories, retaining the latest ``keep`` versions.

    The result covers older replaced versions and all staged files from interrupted runs, with their
    ``files`` and ``size_bytes``. The library never deletes stored data, so pass the list to your
    storage cleanup tool. An in-progress swap is never listed.
    """
    versions_dir = Staging(spark, target).versions
    relative_path = col("relative_path")
    version_stats = (
        list_files(spark, versions_dir, min_size=0)
        .where(top_folder(relative_path).rlike(_VERSION_NAME_PATTERN))
        .groupBy(
            concat(lit(f"{versions_dir}/"), top_folder(relative_path)).alias("location")
        )
        .agg(
            bool_or(relative_path.rlike("^[^/]+/old/")).alias("was_published"),
            count("*").alias("files"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )
    retained_versions = (
        version_stats.where("was_published").orderBy(desc("location")).limit(keep)
    )
    expired_versions, metrics = materialize_with_metrics(
        version_stats.join(retained_versions, "location", "anti"),
        versions=count("*"),
        size_bytes=total("size_bytes"),
    )
    return finish_job("list_expired_versions", expired_versions, **metrics)
