"""Report extraction against the plain-Python model, on the shared tables and the odd copy."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyforge.operators.extract import extract_reports
from tallyforge.sources.tables import TableFolder
from tests import extraction_model as model


def _model_inputs(folder: TableFolder):
    files = [r.asDict() for r in folder.read("report_files").collect()]
    pages = [r.asDict(recursive=True) for r in folder.read("report_pages").collect()]
    prof = folder.profile()
    return files, pages, prof


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_extraction_matches_model(spark, data_dir, which):
    folder = TableFolder(spark, f"{data_dir}/{which}")
    files, pages, prof = _model_inputs(folder)
    want_rows, want_audit = model.extract(
        files,
        pages,
        [h for _, h in prof.headings],
        list(prof.label_names),
        set(prof.section_labels),
        prof.default_label,
    )
    ex = extract_reports(folder.read("report_files"), folder.read("report_pages"), prof, permissive=True)
    got_rows = [tuple(r) for r in ex.rows().collect()]
    assert Counter(got_rows) == Counter(want_rows)
    got_audit = {r.source: (r.as_of, r.layout, r.rows, r.status) for r in ex.audit().collect()}
    assert got_audit == want_audit
