"""Grid and text extraction on small made-up reports, checked against the plain-Python model."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyforge.operators.extract import extract_reports
from tallyforge.profile import PlatformLabel, ReportProfile
from tallyforge.schemas import REPORT_FILES, REPORT_PAGES
from tests import extraction_model as model

# A made-up profile: two section labels (the longer first) and two plain labels.
PROFILE = ReportProfile(
    headings=((1, "Million Sellers"), (2, "Top Titles")),
    labels=(
        PlatformLabel("Console 2", 1, True, False),
        PlatformLabel("Console", 2, True, True),
        PlatformLabel("Handheld 3D", 3, False, False),
        PlatformLabel("Handheld", 4, False, False),
    ),
)
HEADER = ["Title", "Global", "Japan", "Outside\nJapan", "Life-to-date\nGlobal"]


def run(spark, pages_by_name):
    """Extract made-up reports {file name: [(text, tables), ...]} and compare with the model."""
    files, pages = [], []
    for fid, (name, doc) in enumerate(pages_by_name.items(), start=1):
        files.append((fid, f"/data/reports/inbox/{name}", 100, None))
        for no, (text, tables) in enumerate(doc, start=1):
            pages.append((fid, no, text, tables))
    files_df = spark.createDataFrame(files, REPORT_FILES)
    pages_df = spark.createDataFrame(pages, REPORT_PAGES)
    ex = extract_reports(files_df, pages_df, PROFILE, permissive=True)
    got = [tuple(r) for r in ex.rows().collect()]
    audit = {r.source: (r.as_of, r.layout, r.rows, r.status) for r in ex.audit().collect()}
    want, want_audit = model.extract(
        [{"file_id": f[0], "path": f[1]} for f in files],
        [{"file_id": p[0], "page_no": p[1], "text": p[2], "tables": p[3]} for p in pages],
        [h for _, h in PROFILE.headings],
        list(PROFILE.label_names),
        set(PROFILE.section_labels),
        PROFILE.default_label,
    )
    assert Counter(got) == Counter(want)
    assert audit == want_audit
    return got, audit


def test_multiline_cells_split_and_blank_rows_drop(spark):
    table = [
        HEADER,
        ["Console", "FY24", None, None, None],
        ["Copper Tides\nLast Lantern\nMoss", "31\n7\n-", "9\n-", "22\n7", "415\n88\n12"],
        [" ", None, "\n", "", ""],
        ["Ninth Harbour", "64", "-", "64", "640"],
    ]
    got, _ = run(spark, {"240115_a.pdf": [("Million Sellers", [table])]})
    titles = [r[0] for r in got]
    assert titles == ["Copper Tides", "Last Lantern", "Moss", "Ninth Harbour"]
    assert got[0][1:7] == ("31", "9", "22", "415", "Console", "FY24")


def test_wrapped_title_and_header_fragment_merge(spark):
    table = [
        HEADER,
        ["Console 2", "FY25", "-", "-", "-"],
        ["Orchard Signals and the", "77", "12", "65", "903"],
        ["Paper Observatory", None, "-", "", None],
        ["Quartz", "18", "-", "6", "52"],
        ["-", "", "12", "-", ""],
        ["Railway", "", "", "", "-"],
    ]
    got, _ = run(spark, {"240115_a.pdf": [("top titles", [table])]})
    assert got[0][0] == "Orchard Signals and the Paper Observatory"
    assert got[1][:3] == ("Quartz Railway", "18", "-12")
    assert {r[5] for r in got} == {"Console 2"}


def test_unlabelled_fy_row_sets_default_platform(spark):
    table = [
        HEADER,
        ["-", "FY21", "x", "y", "-"],
        ["Game", "1", "2", "3", "4"],
        ["Console 2", "FY22 Results", "", "", "9"],
        ["Other", "1", "1", "1", "1"],
        ["Console 2", "-", "-", "-", "-"],
    ]
    got, _ = run(spark, {"210401_a.pdf": [("Million Sellers", [table])]})
    assert got == [
        ("Game", "1", "2", "3", "4", "Console", "FY21", "2021-04-01", "210401_a.pdf"),
        ("Other Console 2", "1", "1", "1", "1", "Console 2", "FY22", "2021-04-01", "210401_a.pdf"),
    ]


def test_six_column_grid_yields_nothing(spark):
    table = [HEADER + ["Notes"], ["Console", "FY24", "", "", "", ""], ["Game", "1", "2", "3", "4", "*1"]]
    got, audit = run(spark, {"240115_a.pdf": [("Million Sellers", [table])]})
    assert got == [] and audit["240115_a.pdf"][3] == "BAD_WIDTH"


def test_text_layout_carries_platform_and_page_year(spark):
    text = (
        "Million Sellers\nFY24/Q2\nVelvet Compass 318 41 277 2,906\nHandheld 3D titles\n"
        "Winter Post 9 76 8 68 1,154\nWrapped\nTitle 1 2 3 4\nShort 1 2 3\nHandheld x\n  Late\tOne 1 - 1 9  "
    )
    got, audit = run(spark, {"231105_t.pdf": [(text, [[["Global", "Japan", "Outside", "LTD"], ["1", "2", "3", "4"]]])]})
    assert [r[0] for r in got] == ["Velvet Compass", "Winter Post 9", "Title", "Late One"]
    assert [r[5] for r in got] == ["Console", "Handheld 3D", "Handheld 3D", "Handheld 3D"]
    assert {r[6] for r in got} == {"FY24"}
    assert audit["231105_t.pdf"][1] == "text"


def test_page_choice_first_qualifying_page_only(spark):
    grid = [HEADER, ["Console", "FY24", "", "", ""], ["Game", "1", "2", "3", "4"]]
    doc = [
        ("cover", []),
        ("MILLION SELLERS contents", []),
        ("Million Sellers", [grid]),
        ("Million Sellers continued", [[HEADER, ["Console", "FY24", "", "", ""], ["Later", "1", "2", "3", "4"]]]),
    ]
    got, _ = run(spark, {"240115_a.pdf": doc, "240116_b.pdf": [("MMMMiiiilllllllllllllllliiiioooonnnn SSSSeeeelllllllllllllllleeeerrrrssss", [[]])]})
    assert [r[0] for r in got] == ["Game"]


def test_quadrupled_heading_and_odd_files(spark):
    quad = "".join(c * 4 if c != "\n" else c for c in "Top Titles\nFY24\nGame 1 2 3 4")
    got, audit = run(
        spark,
        {
            "240115_q.pdf": [(quad, [[["a", "b"]]])],
            "241315_bad.pdf": [("Top Titles", [[["a"]]])],
            "240301_none.pdf": [("no heading here", [[["a"]]])],
            "240302_empty.pdf": [],
        },
    )
    assert got and got[0][0] == "Game"
    assert audit["241315_bad.pdf"][3] == "BAD_NAME"
    assert audit["240301_none.pdf"][3] == "--" and audit["240302_empty.pdf"][2] == 0


def test_strict_mode_rejects_undatable_names(spark):
    from tallyforge.sources.reports import UndatableReportError

    files = spark.createDataFrame([(1, "/data/reports/inbox/bad.pdf", 1, None)], REPORT_FILES)
    pages = spark.createDataFrame([], REPORT_PAGES)
    with pytest.raises(UndatableReportError):
        extract_reports(files, pages, PROFILE)


def test_empty_folder_fails(spark):
    from tallyforge.sources.reports import EmptyInboxError

    files = spark.createDataFrame([(1, "/data/reports/inbox/sub/240101.pdf", 1, None)], REPORT_FILES)
    with pytest.raises(EmptyInboxError):
        extract_reports(files, spark.createDataFrame([], REPORT_PAGES), PROFILE)
