"""Write rows as JSON files in the format of paginated API responses."""

import pyarrow
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from fleetlake.sinks.tables import TEXT_FILE_PER_ROW, publish

PAGE_ROWS = 10_000
PAGE_BYTES = 8 * 1024 * 1024


def write_pages(
    df: DataFrame, target: str, records_key: str, page_rows: int = PAGE_ROWS
) -> int:
    """Write ``{records_key: [...]}`` files of up to ``page_rows`` records; return the file count.

    Each task paginates its own partition, which avoids row numbering and a shuffle. Readers must
    hold a whole page in memory, so pages of large records are limited to about ``PAGE_BYTES``.
    """

    def build_page(records: list[str]) -> pyarrow.RecordBatch:
        return pyarrow.record_batch(
            {"body": [f'{{"{records_key}":[{",".join(records)}]}}']}
        )

    def paginate(batches):
        has_rows = False
        for batch in batches:
            page_size = min(
                page_rows, 1 + PAGE_BYTES * batch.num_rows // (1 + batch.nbytes)
            )
            for offset in range(0, batch.num_rows, page_size):
                has_rows = True
                yield build_page(batch.column(0).slice(offset, page_size).to_pylist())
        # The first task always writes a file, and a blank file would be read as a malformed page.
        if not has_rows and TaskContext.get().partitionId() == 0:
            yield build_page([])

    pages = df.select(to_json(struct("*"))).mapInArrow(paginate, "body string")
    return publish(pages, target, file_format=TEXT_FILE_PER_ROW).rows_written
