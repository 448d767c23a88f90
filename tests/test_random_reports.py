"""Randomised reports: Spark extraction equals the plain-Python model and ignores partitioning.

The reports are made up for the test from a small alphabet of awkward cells:
placeholders, multi-line cells, NULLs, section labels, FY cells, ragged rows and
text lines with too few figures.
"""

from __future__ import annotations

import random
from collections import Counter

from tallyforge.operators.extract import extract_reports
from tallyforge.profile import PlatformLabel, ReportProfile
from tallyforge.schemas import REPORT_FILES, REPORT_PAGES
from tests import extraction_model as model

PROFILE = ReportProfile(
    headings=((1, "Top Titles"),),
    labels=(
        PlatformLabel("Deck 2", 1, True, False),
        PlatformLabel("Deck", 2, True, True),
        PlatformLabel("Pocket", 3, False, False),
    ),
)
CELLS = ["", "-", None, "12", "1,250", "Deck", "Deck 2", "FY24", "FY3/2021 Q", "Alpha", "beta\ngamma", "7\n8", " x ", " "]
WORDS = ["Alpha", "Beta", "Gamma", "Deck", "Deck 2", "Pocket", "FY25", "12", "-", "3,400", "x\ty", ""]


def random_grid(rng: random.Random) -> list:
    width = rng.choice([5, 5, 5, 4, 6])
    rows = [["Title", "Global", "Japan", "Outside\nJapan", "LTD"][:width] + ["n"] * max(0, width - 5)]
    for _ in range(rng.randint(0, 12)):
        w = width if rng.random() < 0.9 else rng.randint(1, 7)
        rows.append([rng.choice(CELLS) for _ in range(w)])
    return rows


def random_text(rng: random.Random) -> str:
    lines = ["top titles"]
    for _ in range(rng.randint(0, 12)):
        if rng.random() < 0.5:
            figures = " ".join(rng.choice(["1", "-", "2,300", "7", "x"]) for _ in range(rng.choice([3, 4, 4, 4])))
            lines.append(f"{rng.choice(WORDS)} {rng.choice(WORDS)} {figures}".strip())
        else:
            lines.append(" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 7))))
    return rng.choice(["\n", "\r\n", " "]).join(lines)


def build(rng: random.Random, n_files: int):
    files, pages = [], []
    for fid in range(1, n_files + 1):
        day = rng.randint(1, 28)
        name = f"2401{day:02d}_{fid}.pdf" if rng.random() < 0.95 else f"24{fid}.pdf"
        files.append((fid, f"/data/reports/inbox/{name}", rng.randint(0, 9), None))
        for no in range(1, rng.randint(1, 4) + 1):
            if rng.random() < 0.5:
                tables = [random_grid(rng)] if rng.random() < 0.9 else []
                pages.append((fid, no, "Top Titles" if rng.random() < 0.8 else "cover", tables))
            else:
                pages.append((fid, no, random_text(rng), [[["1", "2", "3", "4"]]]))
    return files, pages


def test_random_reports_match_model(spark):
    rng = random.Random(20240115)
    files, pages = build(rng, 120)
    files_df = spark.createDataFrame(files, REPORT_FILES)
    pages_df = spark.createDataFrame(pages, REPORT_PAGES)
    want, want_audit = model.extract(
        [{"file_id": f[0], "path": f[1]} for f in files],
        [{"file_id": p[0], "page_no": p[1], "text": p[2], "tables": p[3]} for p in pages],
        ["Top Titles"],
        list(PROFILE.label_names),
        set(PROFILE.section_labels),
        PROFILE.default_label,
    )
    for parts in (1, 7):
        ex = extract_reports(files_df.repartition(parts), pages_df.repartition(parts), PROFILE, permissive=True)
        assert Counter(tuple(r) for r in ex.rows().collect()) == Counter(want)
        audit = {r.source: (r.as_of, r.layout, r.rows, r.status) for r in ex.audit().collect()}
        assert audit == want_audit
    assert len(want) > 50
