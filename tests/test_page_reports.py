"""Page-level reports against plain-Python counts over the same tables."""

from __future__ import annotations

import pytest

from tallyforge import jobs
from tallyforge.sources.tables import TableFolder
from tests import extraction_model as model

INBOX = "/data/reports/inbox/"


def _inputs(spark, folder):
    tf = TableFolder(spark, folder)
    files = [r.asDict() for r in tf.read("report_files").collect()]
    pages = [r.asDict(recursive=True) for r in tf.read("report_pages").collect()]
    headings = [h.lower() for _, h in tf.profile().headings]
    return files, pages, headings


def _listed(files):
    out = {}
    for f in files:
        rest = f["path"][len(INBOX):]
        if f["path"].startswith(INBOX) and "/" not in rest and rest.endswith(".pdf"):
            out[f["file_id"]] = rest
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_inventory_choice_and_truncation(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    files, pages, headings = _inputs(spark, folder)
    listed = _listed(files)
    by_file = {}
    for p in pages:
        by_file.setdefault(p["file_id"], []).append(p)

    def has_heading(p):
        text = model.repair(p["text"]).lower()
        return any(h in text for h in headings)

    want_inventory, want_first, want_trunc = {}, {}, {}
    for fid, name in listed.items():
        ps = sorted(by_file.get(fid, []), key=lambda p: p["page_no"])
        qualifying = [p["page_no"] for p in ps if has_heading(p) and p["tables"]]
        chosen = qualifying[0] if qualifying and model.file_date(name) else None
        want_inventory[name] = (
            len(ps),
            sum(1 for p in ps if p["tables"]),
            sum(1 for p in ps if has_heading(p)),
            chosen,
        )
        if chosen is not None:
            page = next(p for p in ps if p["page_no"] == chosen)
            table = page["tables"][0]
            layout = "text" if table and len(table[0]) < 5 else "grid"
            want_first[name] = (fid, chosen, len(table), layout)
            later = [n for n in qualifying if n > chosen]
            if later:
                want_trunc[name] = (chosen, len(later), min(later))

    got_inventory = {
        r.source: (r.pages, r.table_pages, r.heading_pages, r.chosen_page)
        for r in jobs.report_page_inventory(spark, folder).collect()
    }
    got_first = {
        r.source: (r.file_id, r.page_no, r.first_table_rows, r.layout)
        for r in jobs.first_qualifying_page(spark, folder).collect()
    }
    got_trunc = {r.source: (r.chosen_page, r.later_pages, r.next_page) for r in jobs.truncated_tables(spark, folder).collect()}
    assert got_inventory == want_inventory
    assert got_first == want_first
    assert got_trunc == want_trunc


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_page_repair_and_year_tokens(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    _, pages, headings = _inputs(spark, folder)
    want_text = {(p["file_id"], p["page_no"]): model.repair(p["text"]) for p in pages}
    got_text = {(r.file_id, r.page_no): r.text for r in jobs.page_text_repair(spark, folder).collect()}
    assert got_text == want_text
    got_fy = {(r.file_id, r.page_no): r.fy for r in jobs.fiscal_year_token(spark, folder).collect()}
    assert got_fy == {k: model.fy_token(v) for k, v in want_text.items()}
    got_q = {(r.file_id, r.page_no): r.heading_id for r in jobs.qualifying_pages(spark, folder).collect()}
    tf = TableFolder(spark, folder)
    ids = dict((h.lower(), i) for i, h in tf.profile().headings)
    want_q = {}
    for p in pages:
        text = want_text[(p["file_id"], p["page_no"])].lower()
        hits = [i for h, i in ids.items() if h in text]
        if hits and p["tables"]:
            want_q[(p["file_id"], p["page_no"])] = min(hits)
    assert got_q == want_q
