"""Deterministic, sharded WARC archives of web pages, and their reader.

Pages are sorted by id in ranges of a fixed width, so the same pages always give the same
files. Every record is a gzip member of its own; a file is closed when its compressed size
reaches a limit. Tasks write under temporary names, and only the files that successful
tasks report get their final names and a line in the manifest, which is written last. A
reader sees what a manifest lists, so a failed or repeated task leaves no trace in it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.sources.scratch import stored

IDS_PER_SHARD = 4096
FILE_BYTES = 256 << 20
LEAST_REVISIT = 1000
MANIFEST = "manifest.json"
WRITTEN = "shard bigint, part bigint, temporary string, records bigint, bytes bigint"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint, payload_digest string"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder as Spark names it, whose local addresses have one slash."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(page: dict, date: str) -> bytes:
    """One record with new headers and digest; a revisit has the response's headers but no payload."""
    payload, refers_to = page["payload"] or b"", page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page["page_id"]),
        "WARC-Date": date,
        # A line break in an address would end the header.
        "WARC-Target-URI": None if page["url"] is None else re.sub(r"[\r\n]", "", page["url"]),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": None if refers_to is None else _name(refers_to),
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _write(folder: str, date: str, file_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        out, file, refers_to = None, None, (None, None)
        written = []
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                if row["marks"]:
                    refers_to = row["page_id"], row["refers_to"]
                    continue
                row["refers_to"] = refers_to[1] if row["page_id"] is not None and refers_to[0] == row["page_id"] else None
                if out and (file["shard"] != row["shard"] or file["bytes"] >= file_bytes):
                    out.close()
                    out = None
                if not out:
                    part = file["part"] + 1 if file and file["shard"] == row["shard"] else 0
                    file = {"shard": row["shard"], "part": part, "temporary": uuid.uuid4().hex, "records": 0, "bytes": 0}
                    out = system.open_output_stream(f"{root}/_temporary/{file['temporary']}")
                    written.append(file)
                member = gzip.compress(_record(row, date), 6, mtime=0)
                out.write(member)
                file["records"] += 1
                file["bytes"] += len(member)
        if out:
            out.close()
        if written:
            yield pa.RecordBatch.from_pylist(written)

    return run


def _revisits(pages: DataFrame, least: int) -> DataFrame:
    """Pages that repeat the payload of a page with a larger id: ``page_id, refers_to``."""
    seen = stored(pages.where(F.length("payload") >= least).select("page_id", F.sha1("payload").alias("digest")), "payload-digests")
    first = seen.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return seen.join(stored(first.drop("n"), "repeated-payloads"), "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "2000-01-01T00:00:00Z",
    file_bytes: int = FILE_BYTES,
    ids_per_shard: int = IDS_PER_SHARD,
    least_revisit: int = LEAST_REVISIT,
) -> None:
    """Write ``page_id, url, html`` as archives into a new folder that all executors can reach.

    Of equal payloads of at least ``least_revisit`` bytes the page with the largest id is a
    response and the others revisit it. A null ``html`` is an empty payload, and a page
    without an address has no target in its headers. Pages without an id are responses.
    Rows with one id each have a record. Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce(F.encode("html", "utf-8"), F.lit(b"")).alias("payload"))
    none = F.lit(None).cast("bigint")
    marks = _revisits(pages.where("page_id is not null"), least_revisit)
    marks = marks.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "refers_to", F.lit(True).alias("marks"))
    # A mark travels to its page as a row before it, which spares a join of the payloads.
    rows = pages.select("*", none.alias("refers_to"), F.lit(False).alias("marks")).union(marks)
    rows = rows.withColumn("shard", F.coalesce(F.floor(F.col("page_id") / ids_per_shard), F.lit(-1)).cast("bigint"))
    rows = rows.repartitionByRange("shard").sortWithinPartitions("shard", "page_id", F.desc("marks"), "url", F.sha1("payload"))
    system, root = _open(folder)
    system.create_dir(f"{root}/_temporary", recursive=True)
    files = sorted(rows.mapInArrow(_write(folder, date, file_bytes), WRITTEN).collect(), key=lambda f: (f.shard, f.part))
    manifest = []
    for f in files:
        name = f"pages-{f.shard:+08d}-{f.part:05d}.warc.gz"
        system.move(f"{root}/_temporary/{f.temporary}", f"{root}/{name}")
        manifest.append({"name": name, "records": f.records, "bytes": f.bytes})
    with system.open_output_stream(f"{root}/_temporary/{MANIFEST}") as out:
        out.write(json.dumps(manifest, indent=1).encode())
    system.move(f"{root}/_temporary/{MANIFEST}", f"{root}/{MANIFEST}")


@dataclass(frozen=True)
class _Stream:
    source: gzip.GzipFile

    def headers(self) -> dict[str, str]:
        lines = iter(lambda: self.source.readline().rstrip(b"\r\n"), b"")
        return dict(line.decode().split(": ", 1) for line in lines if b": " in line)

    def records(self) -> Iterator[dict]:
        while self.source.readline().startswith(b"WARC/"):
            warc = self.headers()
            block = self.source.read(int(warc["Content-Length"]))
            self.source.read(4)
            head, _, payload = block.partition(b"\r\n\r\n")
            number = lambda name: int(found[1]) if (found := re.search(r"page:(-?\d+)", warc.get(name, ""))) else None
            digest = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:"))
            response = warc["WARC-Type"] == "response"
            if response and hashlib.sha1(payload).digest() != digest:
                raise ValueError(f"the payload of {warc['WARC-Record-ID']} does not match its digest")
            yield {
                "page_id": number("WARC-Record-ID"),
                "url": warc.get("WARC-Target-URI"),
                "record_type": warc["WARC-Type"],
                "refers_to": number("WARC-Refers-To"),
                "payload": payload if response else None,
                "payload_bytes": int(re.search(rb"Content-Length: (\d+)", head)[1]),
                "payload_digest": digest.hex(),
            }


def _read(folder: str):
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in RECORD.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, size = [], 0
            with system.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                for record in _Stream(source).records():
                    rows.append(record)
                    size += record["payload_bytes"]
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records that the folder's manifest lists; a payload that does not match its digest is an error.

    ``payload`` is null for revisits; size and digest are those of the full payload.
    """
    system, root = _open(folder)
    with system.open_input_stream(f"{root}/{MANIFEST}") as source:
        names = [(f["name"],) for f in json.loads(source.read())]
    files = spark.createDataFrame(names, "name string").repartition(max(len(names), 1))
    return files.mapInArrow(_read(folder), RECORD)
