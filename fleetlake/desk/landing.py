"""Read and write landing page files for service-desk outages, availability and offerings."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from fleetlake.desk.offerings import SOURCE_FIELDS
from fleetlake.sinks.pages import PAGE_ROWS, write_pages
from fleetlake.sources.pages import Endpoint, parse_page_files
from fleetlake.sources.tables import AVAILABILITY, OUTAGES, RawTable

PAGE_COLUMNS = ("page_file", "page_kind", "position")


@dataclass(frozen=True)
class PagedTable:
    """A raw table in the service-desk API format: records under ``result``, values as strings."""

    table: RawTable
    field_names: Mapping[str, str]
    """Column name -> API field name, where the two differ."""

    @property
    def _endpoint(self) -> Endpoint:
        return Endpoint(self.table.name, "result")

    def land(self, df: DataFrame, target: str, page_rows: int = PAGE_ROWS) -> int:
        """Write raw rows as page files, and return the number of files."""
        fields = [
            col(column.name).cast(field.dataType).alias(field.name)
            for column, field in self._pairs()
        ]
        return write_pages(
            df.select(fields), target, self._endpoint.list_key, page_rows
        )

    def rows_of(self, page_files: DataFrame) -> DataFrame:
        """Parse batch or streaming page files into raw rows, including the ``PAGE_COLUMNS``.

        A page whose kind is not ``data`` yields a single row with null record fields.
        """
        field_pairs = self._pairs()
        record_schema = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}"
            for _, field in field_pairs
        )
        columns = [
            col("record")[field.name].try_cast(column.dataType).alias(column.name)
            for column, field in field_pairs
        ]
        return parse_page_files(page_files, self._endpoint, record_schema).select(
            *PAGE_COLUMNS, *columns
        )

    def _pairs(self) -> list[tuple[StructField, StructField]]:
        def to_api_field(column: StructField) -> StructField:
            api_type = (
                column.dataType
                if isinstance(column.dataType, StructType)
                else StringType()
            )
            return StructField(self.field_names.get(column.name, column.name), api_type)

        return [
            (column, to_api_field(column))
            for column in StructType.fromDDL(self.table.schema)
        ]


PAGED_OUTAGES = PagedTable(
    OUTAGES,
    {
        "outage_number": "number",
        "outage_type": "type",
        "begin_time": "begin",
        "end_time": "end",
    },
)
PAGED_AVAILABILITY = PagedTable(
    AVAILABILITY, {"start_time": "start", "end_time": "end", "period_type": "type"}
)
PAGED_OFFERINGS = PagedTable(
    RawTable("offerings", ", ".join(f"{name} string" for name in SOURCE_FIELDS)),
    SOURCE_FIELDS,
)
