"""Streaming appends: several arrival files, a stop and a restart, and a replayed batch."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyforge import jobs
from tallyforge.operators import bronze
from tallyforge.schemas import BRONZE, LANDED, RAW_KEY
from tallyforge.sources.layers import LayerStore
from tallyforge.sources.tables import TableFolder
from tallyforge.streaming import bronze_stream, report_stream


def _write_arrivals(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/arrival-{i:03d}")


def row(title, source="s1"):
    return (title, "1", "1", "1", "1", "C", "FY24", "2024-01-01", source)


def test_bronze_stream_resumes_without_duplicate_keys(spark):
    store = LayerStore.fresh(spark, "t-stream")
    base = spark.createDataFrame([("Old", "1", "1", "1", "1", "C", "FY24", "2024-01-01", "s1")], LANDED)
    bronze.append_to_bronze(store, base)
    inbox = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    _write_arrivals(spark, inbox, [[row("Old"), row("A"), row("A")], [row("A"), row("B")]], LANDED)
    checkpoint = f"{store.root}/_streams/t"
    start = lambda: bronze_stream.start_bronze_stream(spark, store, f"{inbox}/arrival-*", checkpoint, "t", max_files_per_trigger=1)
    start().awaitTermination()
    keys = lambda: sorted((r.raw_title or "") for r in bronze_stream.StreamRun(store, "t").appended_keys().collect())
    assert keys() == ["A", "B"]
    late = spark.createDataFrame([row("B"), row("C"), row(None)], LANDED)
    late.coalesce(1).write.parquet(f"{inbox}/arrival-900")
    start().awaitTermination()
    assert keys() == ["", "A", "B", "C"]
    # A new checkpoint counts its batches from 0 again and still appends what is new.
    spark.createDataFrame([row("D")], LANDED).coalesce(1).write.parquet(f"{inbox}/arrival-901")
    bronze_stream.start_bronze_stream(spark, store, f"{inbox}/arrival-*", checkpoint + "-new", "t").awaitTermination()
    assert keys() == ["", "A", "B", "C", "D"]
    stored = store.read(bronze.BRONZE_TABLE, BRONZE)
    assert stored.groupBy(*RAW_KEY).count().where(F.col("count") > 2).count() == 0


def test_replayed_batch_appends_nothing(spark):
    store = LayerStore.fresh(spark, "t-replay")
    batch = spark.createDataFrame([("A", "1", "1", "1", "1", "C", "FY24", "2024-01-01", "s1")], LANDED)
    append = bronze_stream.batch_appender(store, "r")
    append(batch, 0)
    append(batch, 0)
    append(batch, 1)
    assert store.read(bronze.BRONZE_TABLE, BRONZE).count() == 1


def test_report_stream_equals_batch_append(spark, sf001):
    tf = TableFolder(spark, sf001)
    files = tf.read("report_files").withColumn("_m", F.date_format("modified_at", "yyyy"))
    inbox = tempfile.mkdtemp(prefix="catalog-", dir="/tmp")
    for i, year in enumerate(sorted(r._m for r in files.select("_m").distinct().collect())):
        files.where(F.col("_m") == year).drop("_m").coalesce(1).write.parquet(f"{inbox}/arrival-{i:03d}")
    store = LayerStore.fresh(spark, "t-report-stream")
    store.register(bronze.BRONZE_TABLE, tf.path("bronze_rows"))
    run = report_stream.run_report_stream(spark, store, f"{inbox}/arrival-*", tf.read("report_pages"), tf.profile())
    streamed = sorted(tuple(r) for r in run.appended_rows().drop("ingested_at").collect())

    from tallyforge.plans import elt

    other = LayerStore.fresh(spark, "t-report-batch")
    other.register(bronze.BRONZE_TABLE, tf.path("bronze_rows"))
    inputs = elt.ReportInputs(tf.read("report_files"), tf.read("report_pages"), tf.profile())
    _, appended = elt.extract_and_append(other, inputs)
    batch = sorted(tuple(r) for r in appended.rows.drop("ingested_at").collect())
    assert streamed == batch
    assert run.audit().count() == elt.extract_to_store(LayerStore.fresh(spark, "t-a"), inputs).audit.count()



@pytest.mark.parametrize("name", ["streaming_bronze_append", "streaming_report_ingest"])
def test_stream_jobs_read_tables_of_one_file_and_of_many(spark, odd_dir, tmp_path, name):
    for table in ("landed_rows", "bronze_rows", "report_files", "report_pages", "report_headings", "platform_labels"):
        spark.read.parquet(f"{odd_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    one, many = (Counter(map(tuple, getattr(jobs, name)(spark, folder).collect())) for folder in (odd_dir, str(tmp_path)))
    assert one == many and len(one) > 100
