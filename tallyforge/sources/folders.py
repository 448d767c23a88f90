"""The files of a folder: a listing of them, and their bytes.

Spark's own file sources pass over empty files and names that start with '_', which a
delivered folder may hold. So tasks list and read the folder through Arrow's file systems.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from tallyforge.schemas import REPORT_FILES

READS_PER_CORE = 8


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``file_id, path, byte_length, modified_at`` of every file directly in ``folder``."""
    folder = folder.rstrip("/")

    def listing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                system, root = fs.FileSystem.from_uri(folder)
                found = sorted((f for f in system.get_file_info(fs.FileSelector(root)) if f.is_file), key=lambda f: f.base_name)
                columns = {
                    "file_id": pa.array(range(len(found)), pa.int64()),
                    "path": pa.array([f"{folder}/{f.base_name}" for f in found], pa.string()),
                    "byte_length": pa.array([f.size for f in found], pa.int64()),
                    "modified_at": pa.array([f.mtime for f in found], pa.timestamp("us", "UTC")),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return spark.range(1, numPartitions=1).mapInArrow(listing, REPORT_FILES)


def with_content(files: DataFrame, folder: str) -> DataFrame:
    """``files`` directly in ``folder``, each row with its file's ``content``; a task holds one file at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder.rstrip("/"))
        for batch in batches:
            for at, path in enumerate(batch.column("path").to_pylist()):
                with system.open_input_stream(f"{root}/{path.rpartition('/')[2]}", compression=None) as stream:
                    yield batch.slice(at, 1).append_column("content", pa.array([stream.read()], pa.binary()))

    tasks = READS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(tasks).mapInArrow(read, StructType([*files.schema, StructField("content", BinaryType())]))
