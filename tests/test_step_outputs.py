"""Intermediate extraction outputs (cell lines, merged rows, text lines, parsed lines) against the model."""

from __future__ import annotations

import pytest

from tallyforge import jobs
from tallyforge.sources.tables import TableFolder
from tests import extraction_model as model


def _chosen(spark, folder):
    """source -> (layout, page) for every file's first qualifying page, from the model's rules."""
    tf = TableFolder(spark, folder)
    headings = [h.lower() for _, h in tf.profile().headings]
    pages = {}
    for p in tf.read("report_pages").collect():
        pages.setdefault(p.file_id, []).append(p.asDict(recursive=True))
    out = {}
    for f in tf.read("report_files").collect():
        rest = f.path[len("/data/reports/inbox/"):]
        if not f.path.startswith("/data/reports/inbox/") or "/" in rest or not rest.endswith(".pdf"):
            continue
        if model.file_date(rest) is None:
            continue
        for p in sorted(pages.get(f.file_id, []), key=lambda p: p["page_no"]):
            text = model.repair(p["text"])
            if any(h in text.lower() for h in headings) and p["tables"]:
                table = p["tables"][0]
                out[rest] = ("text" if table and len(table[0]) < 5 else "grid", text, table)
                break
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_step_outputs_match_model(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    chosen = _chosen(spark, folder)
    labels = list(TableFolder(spark, folder).profile().label_names)

    want_lines, want_merged, want_text, want_parsed = {}, {}, {}, {}
    for source, (layout, text, table) in chosen.items():
        if layout == "grid":
            lines = model.grid_lines(table)
            for i, row in enumerate(lines, start=1):
                want_lines[(source, i)] = tuple(row)
            for i, row in enumerate(model.merge(lines), start=1):
                want_merged[(source, i)] = tuple(row)
        else:
            for i, line in enumerate(model.split_lines(text), start=1):
                want_text[(source, i)] = line
                t = model.tokens(line)
                data = len(t) >= 5 and all(model.is_figure(x) for x in t[-4:])
                if data:
                    want_parsed[(source, i)] = (True, " ".join(t[:-4]), *t[-4:], None)
                else:
                    want_parsed[(source, i)] = (False, None, None, None, None, None, model.platform_of(line, labels))

    got_lines = {(r.source, r.row_no): tuple(r.cells) for r in jobs.grid_cell_lines(spark, folder).collect()}
    got_merged = {(r.source, r.row_no): tuple(r.cells) for r in jobs.continuation_merge(spark, folder).collect()}
    got_text = {(r.source, r.line_no): r.line for r in jobs.text_lines(spark, folder).collect()}
    got_parsed = {
        (r.source, r.line_no): (r.is_data, r.title, r["global"], r.japan, r.outside, r.ltd, r.platform)
        for r in jobs.data_line_parse(spark, folder).collect()
    }
    assert got_lines == want_lines
    assert got_merged == want_merged
    assert got_text == want_text
    assert got_parsed == want_parsed
