"""Parallel reader for text files whose line order matters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

_ROW_INDEX_BITS = 33


def read_numbered_lines(spark: SparkSession, file: str) -> DataFrame:
    """Read a single text file into ``line_no`` and ``line_text`` columns.

    Line numbers increase in file order but are not consecutive. Each combines the split's start
    offset in kilobytes with the row index within the task, so no counting pass is needed and the
    numbers are stable across task retries.
    """
    lines = spark.read.text(file)
    if len(lines.inputFiles()) > 1:
        raise ValueError(
            f"{file} holds several files, whose lines have no common order"
        )
    split_start_kb = shiftright("_metadata.file_block_start", 10)
    index_in_task = monotonically_increasing_id() % (1 << _ROW_INDEX_BITS)
    line_no = split_start_kb * (1 << _ROW_INDEX_BITS) + index_in_task
    return lines.select(line_no.alias("line_no"), col("value").alias("line_text"))
