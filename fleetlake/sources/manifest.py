"""Distributed file listing and Parquet footer reads.

Spark's file sources hold the whole listing on the driver and omit empty files. This module keeps
the pending directories in a DataFrame so that executors can list them in parallel.
"""

from datetime import datetime
from functools import reduce
from itertools import islice

import pyarrow
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, count_if, lit

from fleetlake.filesystem import make_filesystem_factory
from fleetlake.functions.object_keys import file_name
from fleetlake.plans.scratch import materialize_with_metrics
from fleetlake.sources.arrow_types import spark_type_name, stored_schema

_ENTRIES_PER_BATCH = 10_000
_PATHS_PER_TASK = 1000
_ENTRY_SCHEMA = "relative_path string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz"
_FOOTER_SCHEMA = """
    relative_path string, row_count bigint, footer array<struct<name string, type string>>,
    fault string
"""
# Paths that Spark's readers skip: hidden files and markers such as _SUCCESS.
_NON_DATA_FILE_PATTERN = r"(^|/)(\.|_[^/=]*(/|\z))"


def list_files(
    spark: SparkSession,
    root: str,
    prefix: str = "",
    min_size: int = 1,
    name_pattern: str | None = None,
    modified_from: datetime | None = None,
) -> DataFrame:
    """Recursively list the files under ``root`` without opening them.

    Returns ``relative_path``, ``file_name``, ``size_bytes`` and ``modified_at`` (UTC) for files
    whose relative path starts with ``prefix`` and whose name contains a match for the regular
    expression ``name_pattern``. Checksum files are excluded; a missing root or prefix returns no
    rows.
    """
    path = col("relative_path")
    files = _walk(spark, root, prefix).select(
        path, file_name(path).alias("file_name"), "size_bytes", "modified_at"
    )
    name = col("file_name")
    predicate = (col("size_bytes") >= min_size) & ~(
        name.startswith(".") & name.endswith(".crc")
    )
    if name_pattern is not None:
        predicate &= name.rlike(name_pattern)
    if modified_from is not None:
        predicate &= col("modified_at") >= lit(modified_from.isoformat()).cast(
            "timestamp_ntz"
        )
    return files.where(predicate)


def _walk(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Return all files whose relative path starts with ``prefix``.

    Traverses the tree breadth-first, with one job per level to list its directories in parallel.
    """
    filesystem_factory = make_filesystem_factory(spark, root)
    names = ["relative_path", "is_folder", "size_bytes", "modified_at"]
    types = [
        pyarrow.string(),
        pyarrow.bool_(),
        pyarrow.int64(),
        pyarrow.timestamp("us"),
    ]

    def iter_entries(folders):
        filesystem, base_path = filesystem_factory()
        for folder in folders:
            for info in filesystem.get_file_info(
                fs.FileSelector(base_path + folder, allow_not_found=True)
            ):
                path = f"{folder}/{info.base_name}" if folder else info.base_name
                if path.startswith(prefix):
                    is_folder = info.type == fs.FileType.Directory
                    yield path, is_folder, info.size or 0, (info.mtime_ns or 0) // 1000

    def list_folders(batches):
        entries = iter_entries(
            folder for batch in batches for folder in batch.column(0).to_pylist()
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pyarrow.record_batch(
                list(map(pyarrow.array, zip(*chunk), types)), names
            )

    start_folder = lit(prefix.rpartition("/")[0])
    folders = spark.range(1, numPartitions=1).select(
        start_folder.alias("relative_path")
    )
    files_by_level = []
    while True:
        entries, counts = materialize_with_metrics(
            folders.mapInArrow(list_folders, _ENTRY_SCHEMA),
            folders=count_if("is_folder"),
        )
        files_by_level.append(entries.where(~col("is_folder")))
        if not counts["folders"]:
            return reduce(DataFrame.unionByName, files_by_level)
        folders = repartition_paths(
            entries.where("is_folder").select("relative_path"), counts["folders"]
        )


def repartition_paths(paths: DataFrame, num_paths: int) -> DataFrame:
    """Repartition by path count, since cost depends on the number of requests, not on row size."""
    parallelism = paths.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(1, min(num_paths, parallelism), num_paths // _PATHS_PER_TASK)
    return paths.repartition(num_partitions, *paths.columns)


def try_read_footers(manifest: DataFrame, root: str) -> DataFrame:
    """Read the footers of the data files in a manifest of ``root``, without scanning any rows.

    Returns ``relative_path``, the declared ``row_count`` and ``footer``, an ordered list of column
    names and Spark types. If a file is not readable Parquet, ``fault`` holds the error instead.
    """
    filesystem_factory = make_filesystem_factory(manifest.sparkSession, root)
    field_struct = pyarrow.struct({"name": pyarrow.string(), "type": pyarrow.string()})
    schema = pyarrow.schema(
        {
            "relative_path": pyarrow.string(),
            "row_count": pyarrow.int64(),
            "footer": pyarrow.list_(field_struct),
            "fault": pyarrow.string(),
        }
    )

    def read_footer_batches(batches):
        filesystem, base_path = filesystem_factory()

        def read_footer(path):
            try:
                metadata = parquet.read_metadata(
                    base_path + path, filesystem=filesystem
                )
            except (OSError, pyarrow.ArrowException) as error:
                return {
                    "relative_path": path,
                    "fault": f"unreadable Parquet file {path}: {error}",
                }
            footer = [
                {"name": field.name, "type": spark_type_name(field)}
                for field in stored_schema(metadata)
            ]
            return {
                "relative_path": path,
                "row_count": metadata.num_rows,
                "footer": footer,
            }

        for batch in batches:
            footers = [read_footer(path) for path in batch.column(0).to_pylist()]
            yield pyarrow.RecordBatch.from_pylist(footers, schema)

    is_data_file = (col("size_bytes") > 0) & ~col("relative_path").rlike(
        _NON_DATA_FILE_PATTERN
    )
    paths = manifest.where(is_data_file).select("relative_path")
    return repartition_paths(paths, paths.count()).mapInArrow(
        read_footer_batches, _FOOTER_SCHEMA
    )


def read_footers(spark: SparkSession, root: str) -> DataFrame:
    """Run ``try_read_footers`` on a whole dataset, failing the job if any file is unreadable."""
    footers = try_read_footers(list_files(spark, root), root)
    assert_readable = assert_true(col("fault").isNull(), col("fault")).isNull()
    return footers.where(assert_readable).drop("fault")
