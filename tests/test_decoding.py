"""Documents as pages, and what unreadable ones give."""

from tallyforge.sources.decoding import decode_documents


def test_pages_in_order_and_unreadable_documents(spark):
    # Made-up documents, some of them deliberately damaged.
    good = '{"maker": 1, "pages": [{"text": "é\\nb", "tables": [[["x", null], ["1\\n2"]], []]}, {"tables": null}, {"text": ""}]}'
    documents = {
        "good": good.encode(),
        "no-pages": b'{"pages": []}',
        "cut": good.encode()[:-9],
        "empty": b"",
        "latin": '{"pages": [{"text": "é"}]}'.encode("latin-1"),
        "two": b'{"pages": []}, {"pages": []}',
        "tail": b'{"pages": []} x',
        "no-list": b'{"pages": "none"}',
        "other": b'{"text": "a"}',
        "null": None,
    }
    table = spark.createDataFrame([(k, None if v is None else bytearray(v)) for k, v in documents.items()], "path string, content binary")
    rows = decode_documents(table).orderBy("path", "page_no").collect()
    pages = [(r.path, r.page_no, r.text, r.tables) for r in rows if r.error is None]
    assert pages == [
        ("good", 1, "é\nb", [[["x", None], ["1\n2"]], []]),
        ("good", 2, None, []),
        ("good", 3, "", []),
    ]
    broken = [(r.path, r.page_no, r.tables) for r in rows if r.error]
    assert broken == [(k, None, None) for k in sorted(set(documents) - {"good", "no-pages"})]
