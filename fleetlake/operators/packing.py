"""Pack multiple string key columns into one to speed up sorts and shuffles.

Without packing, rows with equal keys are repeatedly compared column by column. Packing the 18
string columns of a price offer cuts the time to select the best quotes to about a third.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# The ASCII unit and record separators, as SQL literals.
_SEPARATOR = r"'\u001F'"
_NULL_SENTINEL = r"'\u001E'"


@dataclass(frozen=True)
class PackedTextColumns:
    """Losslessly encodes string columns as one column that preserves null-safe equality.

    The rare row that contains the separator or the null sentinel is encoded as a JSON array instead.
    """

    name: str
    columns: Sequence[str]

    def pack(self, rows: DataFrame) -> DataFrame:
        """Replace the original columns with the packed column."""
        column_list = ", ".join(f"`{name}`" for name in self.columns)
        coalesced = ", ".join(
            f"coalesce(`{name}`, {_NULL_SENTINEL})" for name in self.columns
        )
        packed_sql = f"""
            CASE WHEN contains(_plain, {_SEPARATOR}) OR contains(_plain, {_NULL_SENTINEL})
            THEN to_json(array({column_list})) ELSE concat_ws({_SEPARATOR}, {coalesced}, '') END
        """
        return (
            rows.withColumn("_plain", expr(f"concat_ws('', {column_list})"))
            .withColumn(self.name, expr(packed_sql))
            .drop("_plain", *self.columns)
        )

    def unpack(self, rows: DataFrame) -> DataFrame:
        """Replace the packed column with the original columns."""
        parts_sql = f"""
            CASE WHEN endswith(`{self.name}`, ']') THEN from_json(`{self.name}`, 'array<string>')
            ELSE transform(split(`{self.name}`, {_SEPARATOR}), part -> nullif(part, {_NULL_SENTINEL}))
            END
        """
        column_exprs = [
            f"get(_parts, {index}) AS `{name}`"
            for index, name in enumerate(self.columns)
        ]
        unpacked = rows.withColumn("_parts", expr(parts_sql)).selectExpr(
            "*", *column_exprs
        )
        return unpacked.drop("_parts", self.name)
