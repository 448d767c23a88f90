"""Ready-to-run jobs over a catalog folder of input tables.

Every job takes a Spark session and the folder holding the input tables
(``report_files``, ``report_pages``, ``report_headings``, ``platform_labels``,
``bronze_rows``, ``landed_rows``, one ``<name>.parquet`` each) and returns a DataFrame.
Jobs that write layers write them to a fresh store in the session's shared
checkpoint folder; the existing raw layer (``bronze_rows``) is registered there as
the base of bronze, read in place and never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators import aliases, bronze, gold, landing, pages, quality, recovery, silver
from tallyforge.operators.extract import explode_rows, extract_reports, read_bad_widths
from tallyforge.operators.grid import positioned
from tallyforge.plans import analytics, diagnostics, elt, fact_periods, gate_history, incremental, publishing, refresh, series
from tallyforge.schemas import BRONZE, RAW_COLUMNS, SILVER
from tallyforge.sources import reports
from tallyforge.sources.layers import LayerStore
from tallyforge.sources.tables import TableFolder
from tallyforge.streaming import bronze_stream, page_stream, report_stream


def _folder(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


def _inputs(spark: SparkSession, folder: str) -> elt.ReportInputs:
    tf = _folder(spark, folder)
    return elt.ReportInputs(tf.read("report_files"), tf.read("report_pages"), tf.profile())


def _store_with_bronze(spark: SparkSession, folder: str, name: str) -> LayerStore:
    store = LayerStore.fresh(spark, name)
    store.register(bronze.BRONZE_TABLE, _folder(spark, folder).path("bronze_rows"))
    return store


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return silver.to_silver(_folder(spark, folder).read("bronze_rows"))


def _gold(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    s = _silver(spark, folder)
    return {gold.DIM_GAME: gold.dim_game(s), gold.DIM_PLATFORM: gold.dim_platform(s), gold.FCT_SALES: gold.fct_sales(s)}


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.require_listed(reports.list_reports(_folder(spark, folder).read("report_files")))


def _chosen(spark: SparkSession, folder: str) -> DataFrame:
    tf = _folder(spark, folder)
    dated = reports.with_report_date(_listed(spark, folder))
    return pages.chosen_pages(dated, tf.read("report_pages"), tf.profile())


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    tf = _folder(spark, folder)
    ex = extract_reports(tf.read("report_files"), tf.read("report_pages"), tf.profile(), permissive=True)
    return ex.per_file


# ---- the report folder -------------------------------------------------------------


def report_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Report files a run reads: direct children of the inbox with a lower-case '.pdf' ending; fails when there are none."""
    return _listed(spark, folder).select("file_id", "source", "byte_length")


def file_report_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed report's date from the yymmdd at the start of its name (NULL when there is none)."""
    return reports.with_report_date(_listed(spark, folder)).select("source", "as_of")


def newest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The listed report with the greatest file name (names carry the date; file times do not count)."""
    return reports.newest_report(_listed(spark, folder))


def folder_hygiene(spark: SparkSession, folder: str) -> DataFrame:
    """Files a run skips or cannot date, with the first reason that applies: subfolder, not_pdf, bad_date, empty."""
    return reports.folder_hygiene(_folder(spark, folder).read("report_files"))


# ---- pages -------------------------------------------------------------------------


def page_text_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Page text with quadrupled glyphs folded back, for every decoded page."""
    return pages.repaired_pages(_folder(spark, folder).read("report_pages"))


def qualifying_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that carry the sales table: a profile heading in the repaired text and at least one table."""
    tf = _folder(spark, folder)
    return pages.qualifying_pages(tf.read("report_pages"), tf.profile()).select("file_id", "page_no", "heading_id")


def first_qualifying_page(spark: SparkSession, folder: str) -> DataFrame:
    """Each dated report's first qualifying page and its layout (text or grid); later pages are ignored by rule."""
    return _chosen(spark, folder).select("source", "file_id", "page_no", "first_table_rows", "layout")


def fiscal_year_token(spark: SparkSession, folder: str) -> DataFrame:
    """The first fiscal-year token of every page, which text-layout rows take as their year."""
    return pages.page_fiscal_years(_folder(spark, folder).read("report_pages"))


def report_page_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed report: pages, pages with tables, heading pages and the chosen page, to debug empty reports."""
    tf = _folder(spark, folder)
    return pages.page_inventory(_listed(spark, folder), _chosen(spark, folder), tf.read("report_pages"), tf.profile())


def truncated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Reports whose sales table probably continues past the chosen page, which extraction ignores by rule."""
    tf = _folder(spark, folder)
    return pages.truncated_tables(_chosen(spark, folder), tf.read("report_pages"), tf.profile())


def wrapped_title_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows of text-layout reports whose title began on the line before, with the whole title."""
    return recovery.wrapped_titles(_staged(spark, folder), _silver(spark, folder))


# ---- grid and text layouts ---------------------------------------------------------


def grid_cell_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Grid tables split into single-line rows (multi-line cells aligned from the top), blank rows dropped."""
    grid = _staged(spark, folder).where(F.col("layout") == "grid")
    return positioned(grid, "lines", ["source"], "row_no", "cells")


def continuation_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Grid rows with wrapped titles and split header cells folded into the row above."""
    grid = _staged(spark, folder).where(F.col("layout") == "grid")
    return positioned(grid, "merged", ["source"], "row_no", "cells")


def grid_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of grid tables with platform and fiscal year carried down from section rows."""
    grid = _staged(spark, folder).where((F.col("layout") == "grid") & ~F.col("bad_width"))
    return explode_rows(grid, "rows")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stripped, non-blank lines of each text-layout sales page, in order."""
    text = _staged(spark, folder).where(F.col("layout") == "text")
    return positioned(text, "text_lines", ["source"], "line_no", "line")


def data_line_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each text line classified as a data line (title and four figures), a platform line, or neither."""
    text = _staged(spark, folder).where(F.col("layout") == "text")
    lines = positioned(text, "parsed_lines", ["source"], "line_no", "p")
    return lines.select(
        "source", "line_no", "p.is_data", "p.title", "p.global", "p.japan", "p.outside", "p.ltd", "p.platform"
    )


def text_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of text-layout pages with the carried platform and the page's fiscal year."""
    text = _staged(spark, folder).where(F.col("layout") == "text")
    return explode_rows(text, "rows")


def report_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Every report's sales table as nine-string rows across both layouts; writes the per-file audit."""
    store = LayerStore.fresh(spark, "report-extraction")
    return elt.extract_to_store(store, _inputs(spark, folder), permissive=True).rows


def extraction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed report: date, layout, extracted rows and status (OK, --, BAD_NAME, BAD_WIDTH)."""
    store = LayerStore.fresh(spark, "extraction-audit")
    return elt.extract_to_store(store, _inputs(spark, folder), permissive=True).audit


def _audit(spark: SparkSession, folder: str) -> DataFrame:
    tf = _folder(spark, folder)
    return extract_reports(tf.read("report_files"), tf.read("report_pages"), tf.profile(), permissive=True).audit()


def report_coverage_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Files, files yielding rows and extracted rows per calendar quarter of the report date."""
    return diagnostics.report_coverage_by_quarter(_audit(spark, folder))


def extraction_yield_by_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Extraction yield per layout and report year, to spot layouts that stopped parsing."""
    return diagnostics.extraction_yield_by_layout(_audit(spark, folder))


def lost_rows_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows that extraction loses on later pages, such as tables that go on after a page break."""
    tf = _folder(spark, folder)
    return recovery.lost_rows(reports.with_report_date(_listed(spark, folder)), tf.read("report_pages"), tf.profile())


# ---- bronze ------------------------------------------------------------------------


def bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the landed batch to the raw layer, keeping rows whose (title, source, date) key is not stored yet."""
    store = _store_with_bronze(spark, folder, "bronze-append")
    return bronze.append_to_bronze(store, _folder(spark, folder).read("landed_rows")).rows


def extract_and_append(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the folder and append the rows with unseen keys to the existing raw layer."""
    store = _store_with_bronze(spark, folder, "extract-and-append")
    _, appended = elt.extract_and_append(store, _inputs(spark, folder), permissive=True)
    return appended.rows


def changed_reports_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The raw layer after new and changed reports of the folder, and only those, are extracted and replace their stored rows."""
    store = _store_with_bronze(spark, folder, "changed-reports")
    refresh.refresh_changed_reports(store, _inputs(spark, folder))
    return store.read(bronze.BRONZE_TABLE, BRONZE).select(*RAW_COLUMNS)


def bad_width_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the reports that extraction rejects whole for an extra column or ragged rows."""
    return read_bad_widths(_staged(spark, folder), _folder(spark, folder).profile())


def report_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of reports of one date with nearly the same sales lines, such as revisions."""
    return series.report_editions(_silver(spark, folder))


def corrected_figures_ignored(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows the append skips although their figures differ from every stored row of their key."""
    tf = _folder(spark, folder)
    return bronze.corrected_figures_ignored(tf.read("landed_rows"), tf.read("bronze_rows"))


def batch_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that occur more than once in the landed batch (the append keeps every copy)."""
    return bronze.batch_repeated_rows(_folder(spark, folder).read("landed_rows"))


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports that reached the raw layer more than thirty days after their report date."""
    return diagnostics.late_reports(_folder(spark, folder).read("bronze_rows"))


def ingest_batches(spark: SparkSession, folder: str) -> DataFrame:
    """History of raw-layer appends: rows, reports and report-date range per ingest time."""
    return diagnostics.ingest_batches(_folder(spark, folder).read("bronze_rows"))


def folder_bronze_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report names in the folder versus sources in the raw layer: both, folder_only or bronze_only."""
    return diagnostics.folder_bronze_reconciliation(_listed(spark, folder), _folder(spark, folder).read("bronze_rows"))


def unknown_platform_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Raw platform values that match no profile label exactly and so become separate platforms."""
    tf = _folder(spark, folder)
    return diagnostics.unknown_platform_labels(tf.read("bronze_rows"), tf.profile())


def streaming_bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed batch into the raw layer in micro-batches; the distinct keys the stream appended."""
    store = _store_with_bronze(spark, folder, "bronze-stream")
    tf = _folder(spark, folder)
    run = bronze_stream.run_bronze_stream(spark, store, tf.path("landed_rows"))
    return run.appended_keys()


def streaming_report_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest report files as they arrive, extracting and appending each micro-batch; the rows appended."""
    store = _store_with_bronze(spark, folder, "report-stream")
    tf = _folder(spark, folder)
    run = report_stream.run_report_stream(
        spark, store, tf.path("report_files"), tf.read("report_pages"), tf.profile()
    )
    return run.appended_rows().select(*RAW_COLUMNS)


def stream_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each arriving report file yielded, in which micro-batch and at what ingest time."""
    store = _store_with_bronze(spark, folder, "stream-audit")
    tf = _folder(spark, folder)
    return report_stream.run_report_stream(
        spark, store, tf.path("report_files"), tf.read("report_pages"), tf.profile()
    ).audit()


def streaming_page_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Every report's sales rows, extracted while files and their pages arrive as two streams in any order."""
    tf = _folder(spark, folder)
    store = LayerStore.fresh(spark, "page-stream")
    return page_stream.run_page_stream(spark, store, tf.path("report_files"), tf.path("report_pages"), tf.profile()).rows()


def report_tables_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every table of every report landed in the raw layer, whatever its header; one row for each cell."""
    store = LayerStore.fresh(spark, "report-tables")
    dated = reports.with_report_date(_listed(spark, folder))
    landing.land_tables(store, landing.table_rows(dated, _folder(spark, folder).read("report_pages")))
    return landing.landed_cells(store)


# ---- silver ------------------------------------------------------------------------


def silver_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the cleaned layer from the whole raw layer and return it."""
    store = _store_with_bronze(spark, folder, "silver")
    elt.rebuild_silver(store)
    return store.read(silver.SILVER_TABLE, SILVER)


def rejected_bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows the cleaned layer drops for a missing or placeholder title, with the reason."""
    return silver.rejected_rows(_folder(spark, folder).read("bronze_rows"))


def title_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct printed title with its cleaned form."""
    return silver.title_normalization(_folder(spark, folder).read("bronze_rows"))


def figure_units(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct printed figure with its whole units (figures are in ten-thousands; bad values are 0)."""
    return silver.figure_units_table(_folder(spark, folder).read("bronze_rows"))


def fiscal_year_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct fiscal-year label with its normalised form."""
    return silver.fiscal_year_normalization(_folder(spark, folder).read("bronze_rows"))


def snapshot_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct report-date text with its parsed date and the key text hashed into sale ids."""
    return silver.snapshot_date_parse(_folder(spark, folder).read("bronze_rows"))


def title_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Printed spellings that fold into the same cleaned title, to review the normalisation."""
    return silver.title_spelling_variants(_folder(spark, folder).read("bronze_rows"))


def silver_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after an append, brought up to date by cleaning only the appended rows."""
    store = _store_with_bronze(spark, folder, "silver-merge")
    elt.rebuild_silver(store)
    appended = bronze.append_to_bronze(store, _folder(spark, folder).read("landed_rows"))
    incremental.merge_into_silver(store, appended)
    return store.read(silver.SILVER_TABLE, SILVER)


def restated_reports_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after whole reports, extracted anew, have taken the place of their stored rows."""
    store = _store_with_bronze(spark, folder, "reports-reload")
    bronze.reload_reports(store, _folder(spark, folder).read("landed_rows"))
    elt.rebuild_silver(store)
    elt.publish_gold(store)
    elt.run_quality_gate(store, fail=False)
    return store.read(silver.SILVER_TABLE, SILVER)


# ---- gold and the quality gate -----------------------------------------------------


def dim_game(spark: SparkSession, folder: str) -> DataFrame:
    """The title dimension: distinct cleaned titles with MD5 keys."""
    return gold.dim_game(_silver(spark, folder))


def dim_platform(spark: SparkSession, folder: str) -> DataFrame:
    """The platform dimension: distinct platform names (NULL included) with MD5 keys."""
    return gold.dim_platform(_silver(spark, folder))


def fct_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales snapshot fact: one row per cleaned row, keyed by hashes of title, platform and date."""
    return gold.fct_sales(_silver(spark, folder))


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three gold tables from a rebuilt silver; returns the fact."""
    store = _store_with_bronze(spark, folder, "gold")
    elt.rebuild_silver(store)
    elt.publish_gold(store)
    return elt.gold_tables(store)[gold.FCT_SALES]


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The fourteen rule results; the gate's failure is reported in the rows, not raised."""
    store = _store_with_bronze(spark, folder, "quality")
    elt.rebuild_silver(store)
    elt.publish_gold(store)
    return elt.run_quality_gate(store, fail=False)


def validated_gold_publish(spark: SparkSession, folder: str) -> DataFrame:
    """A star schema that passes all quality rules, with unusable and superseded facts in quarantine; the fact."""
    store = _store_with_bronze(spark, folder, "validated-gold")
    elt.rebuild_silver(store)
    return publishing.publish_validated_gold(store)


def corrected_gold_release(spark: SparkSession, folder: str) -> DataFrame:
    """Every published fact that changes when corrected reports are reloaded and the star schema is released anew."""
    store = _store_with_bronze(spark, folder, "gold-release")
    elt.rebuild_silver(store)
    publishing.publish_validated_gold(store)
    return refresh.release_corrections(store, _folder(spark, folder).read("landed_rows"))


def fact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each published fact with the period in which it stood, before a later report superseded it."""
    return fact_periods.write_fact_history(_store_with_bronze(spark, folder, "fact-history"))


def quality_gate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Failures of all fourteen rules after every append to the raw layer, and how many each append added."""
    return gate_history.write_gate_history(_store_with_bronze(spark, folder, "gate-history"))


def uniqueness_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values that break the gold uniqueness rules, with their row counts."""
    return quality.uniqueness_violations(_gold(spark, folder))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the seven gold columns that must be filled."""
    return quality.not_null_violations(_gold(spark, folder))


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose title or platform key has no dimension row."""
    return quality.orphan_fact_keys(_gold(spark, folder))


def dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Titles and platforms an append introduces, inserted into the existing dimensions."""
    store = _store_with_bronze(spark, folder, "dimension-upsert")
    elt.rebuild_silver(store)
    elt.publish_gold(store)
    appended = bronze.append_to_bronze(store, _folder(spark, folder).read("landed_rows"))
    new_silver, _ = incremental.merge_into_silver(store, appended)
    return incremental.upsert_dimensions(store, new_silver)


def fact_incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows for newly appended raw rows, appended to the fact; the gate runs afterwards."""
    store = _store_with_bronze(spark, folder, "fact-append")
    elt.rebuild_silver(store)
    elt.publish_gold(store)
    result = incremental.apply_append(store, _folder(spark, folder).read("landed_rows"), check_quality=True, fail=False)
    return result.new_facts


def elt_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stage row counts of one incremental run; a failing gate is recorded, not raised."""
    store = _store_with_bronze(spark, folder, "elt-run")
    return elt.elt_run(store, _inputs(spark, folder), permissive=True, fail_on_quality=False).counts


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Discard every layer, re-ingest the whole folder and rebuild silver and gold; the new raw layer."""
    store = _store_with_bronze(spark, folder, "full-refresh")
    return elt.full_refresh(store, _inputs(spark, folder), permissive=True, fail_on_quality=False).select(*RAW_COLUMNS)


# ---- analytics ---------------------------------------------------------------------


def latest_ltd_by_title_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Life-to-date units per title and platform at their latest snapshot, through the star schema."""
    g = _gold(spark, folder)
    return analytics.latest_ltd_by_title_platform(g[gold.FCT_SALES], g[gold.DIM_GAME], g[gold.DIM_PLATFORM])


def top_titles_by_ltd(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling titles per platform by latest life-to-date units."""
    return analytics.top_titles_by_ltd(latest_ltd_by_title_platform(spark, folder))


def approx_ltd_quantiles_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of titles' latest life-to-date units per platform."""
    return analytics.approx_ltd_quantiles_by_platform(latest_ltd_by_title_platform(spark, folder))


def platform_sales_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct titles and fiscal-year-to-date units per platform and calendar quarter."""
    return analytics.platform_sales_by_quarter(_silver(spark, folder))


def approx_distinct_titles_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct titles per platform and quarter."""
    return analytics.approx_distinct_titles_by_quarter(_silver(spark, folder))


def fiscal_year_platform_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Unit totals by fiscal year and platform with fiscal-year subtotals and a grand total."""
    return analytics.fiscal_year_platform_rollup(_silver(spark, folder))


def title_sales_history(spark: SparkSession, folder: str) -> DataFrame:
    """Life-to-date series per title and platform with the change since the previous snapshot."""
    return analytics.title_sales_history(_silver(spark, folder))


def quarterly_sales_panel(spark: SparkSession, folder: str) -> DataFrame:
    """An even quarterly series per title and platform, with gaps filled on straight lines."""
    return series.quarterly_panel(_silver(spark, folder))


def ltd_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots where a title's life-to-date units fell."""
    return analytics.ltd_regressions(title_sales_history(spark, folder))


def milestone_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """First snapshot at which each title on each platform reached ten million units."""
    return analytics.milestone_crossings(title_sales_history(spark, folder))


def first_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """First snapshot of each title and platform with its units and sources then."""
    return analytics.first_appearances(_silver(spark, folder))


def region_split_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows whose Japan and outside-Japan units do not add up to the global units."""
    return analytics.region_split_mismatch(_silver(spark, folder))


def japan_share_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Japan's share of fiscal-year-to-date units per platform and fiscal year."""
    return analytics.japan_share_by_platform(_silver(spark, folder))


def conflicting_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports that state different figures for the same title, platform and date."""
    return analytics.conflicting_reports(_silver(spark, folder))


def duplicate_sale_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys shared by several rows, with how many sources and figure sets collide."""
    return analytics.duplicate_sale_keys(_gold(spark, folder)[gold.FCT_SALES])


def ltd_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of each series' life-to-date units at the next quarterly snapshot."""
    return analytics.ltd_forecast(title_sales_history(spark, folder))


def ltd_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out check of the forecast against carrying the last value forward."""
    return analytics.ltd_forecast_backtest(title_sales_history(spark, folder))


def title_alias_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of cleaned titles that denote the same game (spellings and identical figures in one report)."""
    return aliases.title_alias_components(_silver(spark, folder))

