"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fleetlake.errors import JobError
from fleetlake.filesystem import FileSystem, join_path
from fleetlake.functions.columns import alias_columns


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise JobError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlake-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory on shared storage that lasts until the application exits."""
    scratch_dir = join_path(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")
    fs = FileSystem(spark, scratch_dir)
    fs.make_temporary_folder(scratch_dir)
    return fs.qualified(scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, truncating its lineage.

    Unlike a checkpoint, Parquet supports column pruning and has accurate size statistics, which
    Spark compares with its broadcast threshold.
    """
    spark = rows.sparkSession
    path = join_path(create_scratch_dir(spark, "table"), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and compute aggregates over it in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, *alias_columns(aggregates)))
    return materialized, observation.get
