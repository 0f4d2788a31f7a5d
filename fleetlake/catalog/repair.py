"""Repair a Parquet dataset whose files have conflicting column types."""

import json
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow
from pyarrow import compute, fs, parquet, types
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import count, count_if, exists, lit

from fleetlake.errors import JobError
from fleetlake.filesystem import make_filesystem_factory
from fleetlake.functions.columns import alias_columns, total
from fleetlake.plans.metrics import JobResult, finish_job, compute_metrics
from fleetlake.plans.scratch import materialize_with_metrics
from fleetlake.sinks.staging import Staging
from fleetlake.sources.arrow_types import stored_schema
from fleetlake.sources.manifest import read_footers, repartition_paths

# Spark reads a file's schema from this footer metadata key when it is present.
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"


def repair_as_text(
    spark: SparkSession, location: str, columns: Sequence[str]
) -> JobResult:
    """Rewrite the given columns as strings in place and return the full dataset.

    Numbers are formatted without exponents or trailing fractional zeros; other columns keep their
    types. Affected files are identified from their footers, and an unreadable footer fails the job
    before anything is modified. Tasks then rewrite those files, back up each original under
    ``_versions`` and replace it atomically. The dataset therefore stays complete throughout, and a
    rerun after an interruption processes only the remaining files.
    """
    staging = Staging.begin(spark, location)
    if not staging.store.exists(location):
        raise JobError(f"there is no dataset at {location}")

    def needs_repair(column: Column) -> Column:
        return column["name"].isin(*columns) & (column["type"] != "string")

    files, scan_metrics = materialize_with_metrics(
        read_footers(spark, location).select(
            "relative_path", exists("footer", needs_repair).alias("is_wrong")
        ),
        files=count("*"),
        files_repaired=count_if("is_wrong"),
    )
    open_dataset = make_filesystem_factory(spark, location)
    open_version = make_filesystem_factory(spark, staging.new_version())

    def rewrite_files(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        (filesystem, dataset_dir), (_, version_dir) = open_dataset(), open_version()
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            row_count = _repair_file(
                filesystem, dataset_dir + path, f"{version_dir}old/{path}", columns
            )
            yield pyarrow.record_batch({"rows": [row_count]})

    repair_paths = repartition_paths(
        files.where("is_wrong").select("relative_path"), scan_metrics["files_repaired"]
    )
    rewrite_metrics = compute_metrics(
        repair_paths.mapInArrow(rewrite_files, "rows bigint"),
        rows_rewritten=total("rows"),
    )
    if scan_metrics["files"]:
        df = spark.read.parquet(location)
    else:
        df = spark.range(0).select(
            alias_columns(dict.fromkeys(columns, lit(None).cast("string")))
        )
    return finish_job("repair_as_text", df, **scan_metrics, **rewrite_metrics)


def _repair_file(
    filesystem: fs.FileSystem, path: str, backup_path: str, columns: Sequence[str]
) -> int:
    """Rewrite one file in batches, unless it is already repaired, and return its row count."""
    footer = parquet.read_metadata(path, filesystem=filesystem)
    source_schema = stored_schema(footer)
    target_schema = _with_string_columns(source_schema, columns, footer.metadata or {})
    if target_schema.equals(source_schema):
        return footer.num_rows

    filesystem.create_dir(posixpath.dirname(backup_path))
    temp_path = f"{backup_path}.{uuid.uuid4().hex}.draft"
    with (
        parquet.ParquetFile(
            path, filesystem=filesystem, coerce_int96_timestamp_unit="us"
        ) as reader,
        parquet.ParquetWriter(
            temp_path, target_schema, filesystem=filesystem
        ) as writer,
    ):
        for batch in reader.iter_batches():
            arrays = [
                (
                    _cast_to_string(column)
                    if field.name in columns
                    else column.cast(field.type)
                )
                for field, column in zip(target_schema, batch.columns)
            ]
            writer.write_batch(pyarrow.record_batch(arrays, schema=target_schema))
    filesystem.copy_file(path, backup_path)
    if filesystem.get_file_info(_checksum_path(path)).is_file:
        filesystem.move(_checksum_path(path), _checksum_path(backup_path))
    filesystem.move(temp_path, path)
    return footer.num_rows


def _checksum_path(path: str) -> str:
    """Return the path of the CRC sidecar that Hadoop's local file system uses to verify a file."""
    directory, filename = posixpath.split(path)
    return f"{directory}/.{filename}.crc"


def _with_string_columns(
    schema: pyarrow.Schema, columns: Sequence[str], metadata: dict[bytes, bytes]
) -> pyarrow.Schema:
    """Return the schema with ``columns`` as strings, updating or dropping stale type metadata."""
    metadata = {
        key: metadata[key] for key in metadata.keys() - {b"pandas", b"ARROW:schema"}
    }
    if _SPARK_SCHEMA_KEY in metadata:
        spark_schema = json.loads(metadata[_SPARK_SCHEMA_KEY])
        for field in spark_schema["fields"]:
            if field["name"] in columns:
                field["type"] = "string"
        metadata[_SPARK_SCHEMA_KEY] = json.dumps(spark_schema)
    string_type = pyarrow.string()
    fields = [
        field.with_type(string_type) if field.name in columns else field
        for field in schema
    ]
    return pyarrow.schema(fields, metadata)


def _cast_to_string(values: pyarrow.Array) -> pyarrow.Array:
    if types.is_nested(values.type):
        json_strings = [json.dumps(value, default=str) for value in values.to_pylist()]
        return compute.if_else(
            values.is_valid(), pyarrow.array(json_strings, "string"), None
        )
    strings = values.cast("string")
    if not (types.is_floating(values.type) or types.is_decimal(values.type)):
        return strings
    needs_formatting = compute.match_substring_regex(
        strings, r"[A-Za-z]|\.\d*0$|^-0$"
    ).fill_null(False)
    formatted = [
        _format_plain_decimal(text)
        for text in strings.filter(needs_formatting).to_pylist()
    ]
    return compute.replace_with_mask(
        strings, needs_formatting, pyarrow.array(formatted, "string")
    )


def _format_plain_decimal(number: str) -> str:
    digits = format(Decimal(number) or Decimal(0), "f")
    return digits.rstrip("0").rstrip(".") if "." in digits else digits
