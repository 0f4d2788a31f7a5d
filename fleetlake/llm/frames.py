"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, xxhash64

from fleetlake.functions.columns import quoted
from fleetlake.plans.scratch import materialize_with_metrics

BROADCAST_KEY_BYTES = 64 << 20


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    struct_df = df.withColumn("_record", struct_col)
    names = struct_df.schema["_record"].dataType.names
    return struct_df.withColumns({name: col("_record")[name] for name in names}).drop(
        "_record"
    )


def content_hash(df: DataFrame) -> Column:
    """Hash all columns. Maps and variants are cast to strings because Spark cannot hash them."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        column = col(quoted(name))
        is_hashable = "map<" not in dtype and "variant" not in dtype
        hash_inputs += [
            column if is_hashable else column.cast("string"),
            column.isNull(),
        ]
    return xxhash64(*hash_inputs)


def materialize_join_keys(
    keys: DataFrame, broadcast_bytes: int = BROADCAST_KEY_BYTES
) -> DataFrame:
    """Materialize numeric join keys before joining them to full documents.

    Shuffling text costs far more than Spark's default broadcast threshold assumes, so the keys are
    broadcast if their estimated size is within ``broadcast_bytes``. Larger sets use a shuffle join.
    """
    materialized, metrics = materialize_with_metrics(keys, count=count("*"))
    can_broadcast = metrics["count"] * len(keys.columns) * 8 <= broadcast_bytes
    return broadcast(materialized) if can_broadcast else materialized
