"""Streaming append of landed batches to the raw layer.

Landed rows arrive as Parquet files in a folder (or as any streaming DataFrame with
the nine raw string columns). Each micro-batch is appended with the same rule as a
batch append: only rows whose key the raw layer has not stored yet, which includes
the keys earlier micro-batches appended. The raw layer itself is the dedup state,
so no state store grows with the keys.

Exactly-once: every append is committed with the tag ``<name>:<query id>:<batch id>``; a
micro-batch that Structured Streaming replays after a failure finds its tag and
appends nothing. A replay whose first attempt died before committing appends
normally, and the key rule keeps it from duplicating anything stored since.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators.bronze import BRONZE_TABLE, append_to_bronze
from tallyforge.schemas import BRONZE, LANDED, RAW_KEY
from tallyforge.sources.layers import LayerStore


@dataclass(frozen=True)
class StreamRun:
    store: LayerStore
    name: str

    def appended(self) -> DataFrame:
        """All raw rows the stream appended (every tagged bronze commit of this stream)."""
        commits = [c for c in self.store.commits(BRONZE_TABLE) if c.tag and c.tag.startswith(self.name + ":")]
        return self.store.read_commits(commits, BRONZE)

    def appended_keys(self) -> DataFrame:
        return self.appended().select(*RAW_KEY).distinct()


def batch_tag(store: LayerStore, name: str, batch_id: int) -> str:
    """Names a micro-batch of one checkpoint: a new checkpoint counts its batches from 0 again."""
    query = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{name}:{query}:{batch_id}"


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """A Parquet table, stored as one file or as a folder, as a stream of its files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A plain path must be a folder; a pattern that only the path itself fits may be a file too.
    plain = not set("*?[{") & set(path)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if plain else path)


def batch_appender(store: LayerStore, name: str):
    """The ``foreachBatch`` function appending one micro-batch to bronze, at most once per batch id."""

    def append(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(store, name, batch_id)
        if store.has_tag(tag):
            return
        append_to_bronze(store, batch, tag=tag)

    return append


def landed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet files arriving in ``folder``, oldest first."""
    return parquet_stream(spark, folder, LANDED, max_files_per_trigger)


def start_bronze_stream(
    spark: SparkSession,
    store: LayerStore,
    landed_folder: str,
    checkpoint: str,
    name: str = "bronze-stream",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the stream; ``available_now`` processes what has arrived, then stops."""
    writer = (
        landed_stream(spark, landed_folder, max_files_per_trigger)
        .writeStream.queryName(name.replace("-", "_"))
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_appender(store, name))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_bronze_stream(
    spark: SparkSession,
    store: LayerStore,
    landed_folder: str,
    name: str = "bronze-stream",
    checkpoint: str | None = None,
) -> StreamRun:
    """Run the stream over everything that has arrived and wait for it to finish."""
    query = start_bronze_stream(
        spark, store, landed_folder, checkpoint or f"{store.root}/_streams/{name}", name
    )
    query.awaitTermination()
    return StreamRun(store, name)

