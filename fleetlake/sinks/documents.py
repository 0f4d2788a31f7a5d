"""Write one named text file per row for downstream services.

Spark's built-in writers cannot set file names, and they commit files sequentially. Here each task
writes its documents directly to the staging directory; a retried task overwrites them.
"""

import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit

from fleetlake.filesystem import make_filesystem_factory
from fleetlake.functions.columns import ColumnOrName, alias_columns
from fleetlake.functions.object_keys import safe_name
from fleetlake.sinks.staging import Staging


def document_path(*segments: ColumnOrName, extension: str = ".json") -> Column:
    """Build a ``first/.../last.json`` path from column values, sanitizing each segment."""
    return concat(concat_ws("/", *map(safe_name, segments)), lit(extension))


def publish_documents(
    df: DataFrame, target: str, path: Column, text: ColumnOrName
) -> int:
    """Overwrite the target with one UTF-8 file per row at its unique ``path``; return the count."""
    spark = df.sparkSession
    staging = Staging.begin(spark, target)
    staging.store.make_folder(staging.folder)
    filesystem_factory = make_filesystem_factory(spark, staging.folder)

    def write_documents(batches):
        fs, base_path = filesystem_factory()
        for batch in batches:
            for document in batch.to_pylist():
                file_path = base_path + document["path"]
                fs.create_dir(file_path.rpartition("/")[0])
                with fs.open_output_stream(file_path, compression=None) as stream:
                    stream.write((document["text"] or "").encode())
            yield pyarrow.record_batch({"files": [batch.num_rows]})

    # Each file costs a storage request regardless of size, so repartition across all cores.
    documents = df.select(alias_columns({"path": path, "text": text}))
    repartitioned_df = documents.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    (files_written,) = (
        repartitioned_df.mapInArrow(write_documents, "files bigint")
        .agg(F.sum("files"))
        .first()
    )
    staging.commit()
    return files_written or 0
