"""Map Parquet column types from Arrow to the types that Spark reads them as."""

from collections.abc import Mapping

import pyarrow
from pyarrow import parquet, types
from pyspark.errors import PySparkTypeError
from pyspark.sql.pandas.types import from_arrow_type

# Spark has no unsigned types and reads each as the next wider signed one.
_WIDENED_TYPES = {
    pyarrow.uint8(): pyarrow.int16(),
    pyarrow.uint16(): pyarrow.int32(),
    pyarrow.uint32(): pyarrow.int64(),
    pyarrow.uint64(): pyarrow.decimal128(20, 0),
}
# Spark writes UTC instants as INT96, which Arrow reads as timezone-naive timestamps.
_INT96_AS_INSTANT = {pyarrow.timestamp("ns"): pyarrow.timestamp("us", "UTC")}


def stored_schema(footer: parquet.FileMetaData) -> pyarrow.Schema:
    """Return the file's Arrow schema, using types that keep their Spark semantics on rewrite."""
    schema = footer.schema.to_arrow_schema()
    if not any(column.physical_type == "INT96" for column in footer.schema):
        return schema
    return pyarrow.schema(
        [_replace_types(field, _INT96_AS_INSTANT) for field in schema]
    )


def spark_type_name(field: pyarrow.Field) -> str:
    """Return the field's Spark type name, falling back to the Arrow name if unsupported."""
    try:
        return from_arrow_type(
            _replace_types(field, _WIDENED_TYPES).type, True
        ).simpleString()
    except PySparkTypeError:
        return str(field.type)


def _replace_types(field: pyarrow.Field, type_mapping: Mapping) -> pyarrow.Field:
    """Recursively replace the field's primitive types according to ``type_mapping``."""
    data_type = field.type
    if types.is_struct(data_type):
        data_type = pyarrow.struct(
            [_replace_types(child, type_mapping) for child in data_type]
        )
    elif types.is_map(data_type):
        data_type = pyarrow.map_(
            _replace_types(data_type.key_field, type_mapping),
            _replace_types(data_type.item_field, type_mapping),
        )
    elif types.is_list(data_type) or types.is_large_list(data_type):
        data_type = pyarrow.list_(_replace_types(data_type.value_field, type_mapping))
    return field.with_type(type_mapping.get(data_type, data_type))
