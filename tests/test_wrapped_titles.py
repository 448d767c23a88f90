"""Titles that wrap over two lines of a text-layout report."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyforge.functions.titles import normalize_title
from tallyforge.operators.extract import page_rows
from tallyforge.operators.recovery import wrapped_titles
from tallyforge.profile import PlatformLabel, ReportProfile

PROFILE = ReportProfile(((1, "Unit sales"),), (PlatformLabel("Arcwave U", 1, True, True),))
PAGE = """Otter 1 1 0 1
Unit sales FY21
Marsh
HERON  Tales 2 1 1 2
Heron Tales 3 1 2 3
Marsh
heron tales 2 1 1 2
Arcwave U titles
Heron Tales 4 2 2 4
Lake
Heron Tales 5 2 3 5"""


def test_only_known_titles_are_joined_with_the_line_before(spark):
    page = spark.createDataFrame([(PAGE, "210131_a.pdf", "2021-01-31", "text"), ("", "210131_b.pdf", "2021-01-31", "text")], "text string, source string, as_of string, layout string")
    read = page_rows(page.withColumn("first_table", F.lit(None).cast("array<array<string>>")), PROFILE)
    known = spark.createDataFrame([("Marsh Heron Tales",), ("Heron Tales",), ("Unit Sales Fy21 Otter",)], "game_title string")
    cleaned = known.select(normalize_title(F.col("game_title")).alias("game_title"))
    found = sorted((r.raw_title, r.full_title, r.global_figure, r.platform_label) for r in wrapped_titles(read, cleaned).collect())
    assert found == [("HERON Tales", "Marsh HERON Tales", "2", "Arcwave U"), ("heron tales", "Marsh heron tales", "2", "Arcwave U")]
