"""Joins that remain eligible for Spark's adaptive skew join optimization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``lookup`` to ``rows`` on shared join keys, which may be skewed in ``rows``.

    No broadcast hint is used: Spark broadcasts the lookup table if it is below the size threshold
    and otherwise shuffles, splitting skewed partitions at run time. It splits them only if both
    sides come directly from a shuffle, which is not the case for a table just aggregated by the
    same keys. Null-safe equality partitions differently from plain equality, which forces a
    separate shuffle on that side.
    """
    if not match_nulls:
        lookup = lookup.where(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    aliases = {key: f"_table_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = rows.join(lookup.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())
