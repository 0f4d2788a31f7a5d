"""General-purpose helpers for building column expressions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots, spaces or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(candidate: str, existing_names: Sequence[str]) -> str:
    """Return a temporary column name that collides with no existing name, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Convert ``{name: expression}`` into a list of aliased columns for ``select``."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), lambda x: body(x))[0]


def fingerprint(column_names: Sequence[str]) -> Column:
    """Compute a 64-bit hash of the columns that, unlike plain ``xxhash64``, is null-aware."""
    hash_args = ", ".join(
        f"{name}, isnull({name})" for name in map(quoted, column_names)
    )
    return expr(f"xxhash64({hash_args or 0})")


def total(value: ColumnOrName) -> Column:
    """Sum the values in a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
