from __future__ import annotations

import gzip
import hashlib

from tallyforge.llm.warc import read_archives, write_archives

PAGES = "page_id bigint, url string, html string, marks string"


def test_round_trip_is_exact_and_files_repeat(spark, tmp_path):
    big, wide = "<p>big</p>\r\n\r\n" * 100, "é" * 500
    pages = [(k, f"http://site/{k}", f"page {k} " * (k % 300), "x") for k in range(-5, 400)]
    pages += [(500, "a\nb", big, "x"), (501, None, big, "x"), (9000, "c", big, "x"), (600, "d", wide, "x"), (601, "d", wide, "x")]
    pages += [(700, "e", None, None), (701, "e", "", None), (702, "e", "small", None), (703, "e", "small", None), (None, "f", big, None)]
    table = spark.createDataFrame(pages, PAGES)
    folders = [f"file:{tmp_path}/{k}" for k in "ab"]
    for folder, partitions in zip(folders, (1, 5)):
        write_archives(table.repartition(partitions), folder, file_bytes=3000, ids_per_shard=100)
    files = [{p.name: p.read_bytes() for p in (tmp_path / k).glob("*.warc.gz")} for k in "ab"]
    assert files[0] == files[1] and len(files[0]) > 10
    assert gzip.decompress(b"".join(files[0].values())).count(b"WARC/1.1\r\n") == len(pages)

    last = {}
    for i, _, html, _ in pages:
        payload = (html or "").encode()
        if i is not None and len(payload) >= 1000:
            last[payload] = max(last.get(payload, i), i)
    got = {r.page_id: r for r in read_archives(spark, folders[0]).collect()}
    assert len(got) == len(pages)
    for i, _, html, _ in pages:
        payload, r = (html or "").encode(), got[i]
        refers_to = None if i is None or last.get(payload, i) == i else last[payload]
        assert (r.record_type, r.refers_to) == (("response", None) if refers_to is None else ("revisit", refers_to))
        assert r.payload == (payload if refers_to is None else None)
        assert r.payload_digest == hashlib.sha1(payload).hexdigest()
    assert {i for i, r in got.items() if r.record_type == "revisit"} == {500, 501, 600}


def test_revisits_have_full_sizes_and_no_pages(spark, tmp_path):
    table = spark.createDataFrame([(1, None, "y" * 2000, None), (2, None, "y" * 2000, None)], PAGES)
    write_archives(table, f"{tmp_path}/one")
    assert [r.payload_bytes for r in read_archives(spark, f"{tmp_path}/one").collect()] == [2000, 2000]
    write_archives(table.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").collect() == []
