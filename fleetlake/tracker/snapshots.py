"""Raw JSON snapshots partitioned by board, used to rebuild the marts without the tracker.

Snapshots use JSON Lines rather than one document per board, so that multiple tasks can read and
write a large board in parallel.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    flatten,
    lit,
    posexplode,
    shiftleft,
    struct,
    substring_index,
    to_json,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from fleetlake.functions.columns import alias_columns
from fleetlake.sinks.tables import (
    JSON_LINES,
    PublishedTable,
    publish,
    replace_partitions,
)
from fleetlake.sources.pages import SPRINT_PAGES
from fleetlake.sources.tables import ISSUES
from fleetlake.tracker.fields import STORY_POINTS
from fleetlake.tracker.sprints import SPRINT_FIELDS

# Maps raw table field names to tracker API field names where they differ.
_SOURCE_FIELD_NAMES = {
    "issue_id": "id",
    "issue_key": "key",
    "issue_fields": "fields",
    "fix_versions": "fixVersions",
    "display_name": "displayName",
    "from_string": "fromString",
    "to_string": "toString",
    "from_value": "from",
    "to_value": "to",
}

_ISSUE_SCHEMA = f"{ISSUES.schema}, epic_name string"
_SPRINT_SCHEMA = f"page_id bigint, position int, board_id bigint, {SPRINT_FIELDS}"


def write_snapshot(
    rows: DataFrame, target: str, board_ids: DataFrame | None = None
) -> PublishedTable:
    """Overwrite an issue or sprint snapshot, or only the partitions in ``board_ids`` if given."""
    records = _cast_to_schema(rows, _to_source_schema(rows.schema))
    if board_ids is None:
        return publish(records, target, ["board_id"], JSON_LINES)
    return replace_partitions(records, target, "board_id", board_ids, JSON_LINES)


def read_issue_snapshot(
    spark: SparkSession, path: str, board_id: int | None = None
) -> DataFrame:
    """Read the issues of one or all boards, with the raw table schema plus ``epic_name``.

    The epic's name is archived with its issues because the epic may be out of every board's scope.
    """
    return _read_snapshot(spark, path, _ISSUE_SCHEMA, board_id)


def read_sprint_snapshot(
    spark: SparkSession, path: str, board_id: int | None = None
) -> DataFrame:
    """Read the raw sprint records of one or all boards."""
    return _read_snapshot(spark, path, _SPRINT_SCHEMA, board_id)


def read_issue_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<board id>.json`` files containing ``{"issues": [...]}`` into the raw table schema.

    ``fetch_seq`` is ordered by board, then by array position. Unknown fields are ignored; a
    type mismatch fails the job.
    """
    schema = StructType.fromDDL(ISSUES.schema)
    source_schema = _to_source_schema(schema)
    field_names = ("key", "fields", "changelog")
    issue_schema = StructType(
        [
            StructField("id", StringType()),
            *[source_schema[name] for name in field_names],
        ]
    )
    documents = _read_board_documents(spark, path, "issues", issue_schema)
    exploded = documents.select("board_id", posexplode("issues"))
    fetch_seq = shiftleft("board_id", 32) + col("pos")
    issues = exploded.select(fetch_seq.alias("fetch_seq"), "board_id", "col.*")
    return _cast_to_schema(issues.select(source_schema.names), schema)


def read_sprint_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<board id>.json`` files containing ``{"sprints": [...]}`` as one API page each."""
    documents = _read_board_documents(
        spark, path, "sprints", StructType.fromDDL(SPRINT_FIELDS)
    )
    page_columns = {
        "page_id": "board_id",
        "fetch_id": "board_id",
        "endpoint": lit(SPRINT_PAGES.name),
        "board_id": "board_id",
        "body": to_json(struct(col("sprints").alias(SPRINT_PAGES.list_key))),
    }
    return documents.select(alias_columns(page_columns))


def _read_board_documents(
    spark: SparkSession, path: str, list_key: str, record_schema: StructType
) -> DataFrame:
    reader = spark.read.schema(StructType().add(list_key, ArrayType(record_schema)))
    documents = reader.options(**JSON_LINES.options).json(path, multiLine=True)
    board_id = substring_index("_metadata.file_name", ".", 1).cast("bigint")
    return documents.withColumn("board_id", board_id)


def compute_reconciliation_metrics(issues: DataFrame) -> DataFrame:
    """Compute metrics per issue record for reconciling a snapshot with its source."""
    histories = col("changelog.histories")
    item_count = array_size(flatten(array_compact(histories["items"])))
    return issues.select(
        "fetch_seq",
        "board_id",
        "issue_id",
        "issue_key",
        col("issue_fields.summary").alias("summary"),
        col(STORY_POINTS).alias("story_points"),
        array_size("issue_fields.labels").alias("label_count"),
        array_size(histories).alias("history_count"),
        coalesce(item_count, lit(0)).cast("bigint").alias("item_count"),
    )


def _read_snapshot(
    spark: SparkSession, path: str, ddl: str, board_id: int | None
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    source_schema = _to_source_schema(schema)
    records = spark.read.schema(source_schema).options(**JSON_LINES.options).json(path)
    if board_id is not None:
        records = records.where(col("board_id") == board_id)
    return _cast_to_schema(records.select(source_schema.names), schema)


def _to_source_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_source_schema(data_type.elementType))
    if isinstance(data_type, StructType):
        renamed = StructType()
        for field in data_type:
            renamed.add(
                _SOURCE_FIELD_NAMES.get(field.name, field.name),
                _to_source_schema(field.dataType),
            )
        return renamed
    return data_type


def _cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Rename columns and nested fields by position, relying on struct casts being positional."""
    return rows.select(
        [
            col(name).cast(field.dataType).alias(field.name)
            for name, field in zip(rows.columns, schema)
        ]
    )
