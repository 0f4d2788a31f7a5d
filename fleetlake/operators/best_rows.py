"""Top-N row selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from fleetlake.functions.columns import ColumnOrName, fingerprint, unique_column_name


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    keep: int = 1,
) -> DataFrame:
    """Return the first ``keep`` rows per key with all their columns; null keys compare equal.

    Spark applies a small limit like this on both sides of the shuffle, so even a hot key with a
    third of all rows shuffles only ``keep`` of them per task.

    String keys get a leading hash, so that sorts compare one number instead of many similar
    strings. Other keys do not, so that downstream steps on those keys can reuse the partitioning.
    """
    dtypes = dict(rows.dtypes)
    hash_col, rank_col = (
        unique_column_name(name, rows.columns) for name in ("_key_hash", "_rank")
    )
    prefix_cols = [hash_col] if any(dtypes[key] == "string" for key in keys) else []
    window = Window.partitionBy(*prefix_cols, *keys).orderBy(*order_by)
    return (
        rows.withColumn(hash_col, fingerprint(keys))
        .withColumn(rank_col, row_number().over(window))
        .where(col(rank_col) <= keep)
        .drop(hash_col, rank_col)
    )
