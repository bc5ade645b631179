"""Named jobs over a folder of upload tables.

Each function takes a SparkSession and the folder holding the five upload
tables, and returns the job's result as a DataFrame (lazy: nothing runs
until the caller writes or collects it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators import (binding, classify, cover, density, effects, quality, routing, rows,
                                  summaries)
from fieldtally.plans import checks, corrections, exports, repairs
from fieldtally.plans.workspace import Workspace
from fieldtally.session import checkpointed, run_dir
from fieldtally.sources.tables import read_upload_tables


# The workspace most recently opened per session. Opening a new one releases
# the previous one's persisted intermediates, so running many jobs one after
# another in one session never piles up cached data. A DataFrame from an
# earlier job stays valid; it is just recomputed if evaluated later.
_open: dict[int, Workspace] = {}


def workspace(spark: SparkSession, folder: str) -> Workspace:
    """A fresh run over the tables in ``folder``, releasing the session's previous run."""
    previous = _open.pop(id(spark), None)
    if previous is not None:
        previous.close()
    ws = Workspace(read_upload_tables(spark, folder))
    _open[id(spark)] = ws
    return ws


# ---- files, sheets, headers ---------------------------------------------------------------

def file_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Every upload: processed, unsupported or unreadable, and its chosen sheet."""
    return workspace(spark, folder).routing


def sheet_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Tabs of every workbook upload, in workbook order."""
    t = read_upload_tables(spark, folder)
    return routing.sheet_catalog(t.uploads, t.sheets)


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every header cell with its normalized text."""
    return workspace(spark, folder).normalized


def drop_empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per header column, the number of rows with a non-missing cell, and whether it is kept."""
    return workspace(spark, folder).column_fill


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct data rows with at least one non-missing cell."""
    return rows.drop_empty_rows(read_upload_tables(spark, folder).sheet_rows)


def resolve_roles(spark: SparkSession, folder: str) -> DataFrame:
    """The header bound to each field in every processed sheet."""
    return workspace(spark, folder).roles


def count_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Density count columns of every processed sheet."""
    return workspace(spark, folder).count_columns


def required_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Processed sheets lacking a field their mode needs."""
    return binding.required_roles(workspace(spark, folder).plan)


def role_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per processed sheet, the header matched to each expected field and the run's settings."""
    ws = workspace(spark, folder)
    return binding.role_report(ws.plan, ws.tables.uploads)


def header_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Each normalized header with the role it binds and how many sheets use it."""
    ws = workspace(spark, folder)
    return binding.header_variants(ws.normalized, ws.chosen, ws.roles, ws.count_columns)


def mode_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets that fit the other mode rather than their batch's."""
    return binding.mode_mismatch(workspace(spark, folder).plan)


# ---- cover ------------------------------------------------------------------------------

def cover_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable cover point with its chosen hit."""
    return workspace(spark, folder).cover_points


def fractional_block_check(spark: SparkSession, folder: str) -> DataFrame:
    """Cover sheets failing because a block is fractional."""
    return workspace(spark, folder).fractional


def cover_year(spark: SparkSession, folder: str) -> DataFrame:
    """The year stamp of each cover sheet."""
    return workspace(spark, folder).cover_year


def hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Points per sheet, block, plot and hit."""
    return workspace(spark, folder).hit_counts


def cover_point_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Points per observed sheet, block and plot."""
    return workspace(spark, folder).point_counts


def point_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Observed plots without the expected number of points."""
    return workspace(spark, folder).point_count_audit


def cover_report(spark: SparkSession, folder: str) -> DataFrame:
    """Long proportion and percent report of every cover sheet."""
    return workspace(spark, folder).cover_report


def cover_order(spark: SparkSession, folder: str) -> DataFrame:
    """Position of every cover report row in its exported sheet."""
    return workspace(spark, folder).cover_order


def missing_plots(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled grid cells of the cover reports."""
    return cover.missing_plots(workspace(spark, folder).point_counts)


def multi_year_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Cover sheets spanning several years under one stamp."""
    ws = workspace(spark, folder)
    return cover.multi_year_sheets(ws.cover_kept, ws.cover_year)


def clean_with_default(spark: SparkSession, folder: str, fill: str = "0") -> DataFrame:
    """Every bound layer code of every cover point, with a fill value for missing codes."""
    return cover.layer_codes_with_default(workspace(spark, folder).cover_kept, fill)


# ---- density ----------------------------------------------------------------------------

def density_row_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable density tally with its row total."""
    return workspace(spark, folder).density_row_totals


def density_date(spark: SparkSession, folder: str) -> DataFrame:
    """The date stamp of each density sheet."""
    return workspace(spark, folder).density_date


def species_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per sheet, block, plot and species."""
    return workspace(spark, folder).species_totals


def density_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks of every density report."""
    return workspace(spark, folder).density_blocks


def density_report(spark: SparkSession, folder: str) -> DataFrame:
    """Long species-total report of every density sheet."""
    return workspace(spark, folder).density_report


def density_order(spark: SparkSession, folder: str) -> DataFrame:
    """Position of every density report row in its exported sheet."""
    return workspace(spark, folder).density_order


def density_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Structural warnings of every density sheet."""
    return workspace(spark, folder).density_warnings


def narrow_integers(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each density species column is written as integers."""
    return density.narrow_integers(workspace(spark, folder).species_totals)


def text_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Density blocks kept as text."""
    return density.text_blocks(workspace(spark, folder).density_row_totals)


# ---- issues and outputs ------------------------------------------------------------------

def issues_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every error and warning of a run."""
    return workspace(spark, folder).issues.drop("message")


def output_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the cleaned outputs of successful files."""
    return workspace(spark, folder).output_manifest


def batch_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run every batch, write all its outputs under the shared folder, and list each upload's outcome."""
    return exports.run_batches(spark, workspace(spark, folder), run_dir(spark, "batch-runs"))


def output_name_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Output names shared by several successful files of one batch."""
    m = workspace(spark, folder).output_manifest
    return (m.groupBy("batch_id", "output_name_base")
            .agg(F.count(F.lit(1)).alias("n_files"), F.min("file_id").alias("first_file_id"))
            .filter(F.col("n_files") > 1))


# ---- raw rows ---------------------------------------------------------------------------

def redelivered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered more than once under the same sheet and row number."""
    return rows.redelivered_rows(read_upload_tables(spark, folder).sheet_rows)


def repeated_entry_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of one sheet keyed twice with identical cells."""
    return rows.repeated_entry_rows(read_upload_tables(spark, folder).sheet_rows)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten rows of every chosen sheet."""
    ws = workspace(spark, folder)
    last = rows.last_preview_row(ws.join_sheets(ws.tables.sheet_rows.select("sheet_id", "row_no"), ws.chosen.select("sheet_id"), "left_semi"), 10)
    r = ws.join_sheets(ws.tables.sheet_rows.select("sheet_id", "row_no", "cells"), last)
    return rows.preview_rows(r.filter("row_no <= last_row_no").drop("last_row_no"), 10)


# ---- summaries ----------------------------------------------------------------------------

def _sheet_uploads(ws: Workspace) -> DataFrame:
    """sheet_id -> uploaded_at of its file, for processed sheets."""
    return ws.chosen.select("sheet_id", "file_id").join(
        ws.tables.uploads.select("file_id", "uploaded_at"), "file_id")


def treatment_cover_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean share of each hit per treatment and year stamp across cover sheets."""
    ws = workspace(spark, folder)
    return summaries.treatment_cover_means(ws.hit_counts, ws.point_counts, ws.cover_year, ws.design)


def cover_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each hit's mean share from one numeric year to the next."""
    ws = workspace(spark, folder)
    return summaries.cover_trend(summaries.treatment_cover_means(ws.hit_counts, ws.point_counts, ws.cover_year))


def treatment_density_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Species totals per treatment and date stamp across density sheets."""
    ws = workspace(spark, folder)
    return summaries.treatment_density_totals(ws.species_totals, ws.density_date, ws.design)


def dominant_species(spark: SparkSession, folder: str) -> DataFrame:
    """The species with the largest total in each density sheet and plot."""
    return summaries.dominant_species(workspace(spark, folder).species_totals)


def species_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Where each density species occurs, with its overall total."""
    ws = workspace(spark, folder)
    return summaries.species_occurrence(ws.species_totals, ws.density_row_totals)


def hit_code_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Every cover hit code in use, with counts and upload times."""
    ws = workspace(spark, folder)
    return summaries.hit_code_vocabulary(ws.cover_points, _sheet_uploads(ws))


def top_hits_per_treatment(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent hits per plot code."""
    return summaries.top_hits_per_treatment(workspace(spark, folder).cover_points, 5)


def sheet_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row of each processed sheet, by the first check it fails."""
    ws = workspace(spark, folder)
    return summaries.quality_classes(ws.cover_valid_rows, ws.density_rows, ws.design)


def species_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Species labels that differ only in letter case."""
    return summaries.species_name_variants(workspace(spark, folder).density_row_totals)


def _entered(ws: Workspace) -> DataFrame:
    """Distinct rows with a known entry time."""
    return rows.dedup_rows(ws.tables.sheet_rows.filter(F.col("entered_at").isNotNull())
                           .select("sheet_id", "row_no", "entered_at"))


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows keyed in after their file was uploaded."""
    ws = workspace(spark, folder)
    per_sheet = ws.tables.sheets.select("sheet_id", "file_id").join(
        ws.tables.uploads.select("file_id", "uploaded_at"), "file_id")
    return summaries.late_rows(ws.join_sheets(_entered(ws), per_sheet))


def upload_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads, bytes and failures per UTC day and mode."""
    ws = workspace(spark, folder)
    return summaries.upload_volume_daily(ws.tables.uploads, ws.tables.batches, ws.batch_status)


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files processed, failed and warned, and rows used, per batch."""
    ws = workspace(spark, folder)
    used = ws.used_rows.join(ws.chosen.select("sheet_id", "batch_id"), "sheet_id")
    return quality.batch_summary(ws.tables.batches, ws.batch_status, used)


def label_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct report labels of each processed sheet."""
    ws = workspace(spark, folder)
    return summaries.label_domains(ws.cover_points, ws.density_row_totals)


def count_cell_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Density count cells that are not plain whole numbers, with the value read."""
    ws = workspace(spark, folder)
    used = ws.density_used.select("sheet_id", "row_no", F.explode(F.arrays_zip(
        F.col("count_pos").alias("pos"), F.col("count_cells").alias("raw"))).alias("c"))
    return density.count_cell_audit(used.select("sheet_id", "row_no", "c.pos", "c.raw"))


def entry_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Data-entry sessions per sheet, split at gaps over 30 minutes."""
    return summaries.entry_sessions(_entered(workspace(spark, folder)), gap_seconds)


def approx_distinct_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct hit codes per year stamp and plot code."""
    ws = workspace(spark, folder)
    return summaries.approx_distinct_codes(ws.cover_points, ws.cover_year)


def approx_row_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of row totals per species."""
    return summaries.approx_row_total_quantiles(workspace(spark, folder).density_row_totals)


def heavy_hitter_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Hit codes making up at least one percent of all cover points."""
    return summaries.heavy_hitter_codes(workspace(spark, folder).cover_points, 0.01)


def audit_sample(spark: SparkSession, folder: str, rate: float = 0.01, seed: int = 20240601) -> DataFrame:
    """A reproducible one-percent sample of cover points."""
    return summaries.audit_sample(workspace(spark, folder).cover_points, rate, seed)


def dedup_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sheet rows with each delivered row kept once."""
    sheet_rows = read_upload_tables(spark, folder).sheet_rows
    return rows.dedup_rows(sheet_rows, sheet_rows.count())


# ---- copies and variants -----------------------------------------------------------------

def _chosen_content(ws: Workspace):
    h = ws.tables.sheet_headers.dropDuplicates(["sheet_id", "pos"]).join(ws.chosen.select("sheet_id"), "sheet_id", "left_semi")
    r = ws.join_sheets(ws.tables.sheet_rows.select("sheet_id", "row_no", "cells"), ws.chosen.select("sheet_id"), "left_semi")
    return h, rows.dedup_rows(r)


def sheet_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Cells that differ between each corrected re-upload and the earlier sheet that it revises."""
    return corrections.sheet_corrections(workspace(spark, folder))


# ---- wide layouts, workbooks and the report store -----------------------------------------


def export_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Write each cover sheet's workbook under the shared folder and list the tabs written."""
    return exports.export_cover(workspace(spark, folder), run_dir(spark, "workbooks"))


def export_density(spark: SparkSession, folder: str) -> DataFrame:
    """Write each density sheet's workbook under the shared folder and list the tabs written."""
    return exports.export_density(workspace(spark, folder), run_dir(spark, "workbooks"))


def report_store_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The report store: per output name, the report of its newest successful upload."""
    latest = exports.latest_reports(exports.store_rows(workspace(spark, folder)))
    return latest.filter("label is not null").drop("uploaded_at")


def export_sheet_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Write each good file's check tables beside its workbook under the shared folder, and list their lines."""
    return checks.export_sheet_quality(workspace(spark, folder), run_dir(spark, "workbooks"))


def treatment_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Effects of fire and rodents on each hit's cover, from the current reports' fully sampled blocks."""
    ws = workspace(spark, folder)
    reports = exports.latest_reports(exports.store_rows(ws)).filter("kind = 'cover'")
    return effects.treatment_effects(checkpointed(reports, spark), ws.design)  # read several times


# ---- repaired reports -----------------------------------------------------------------------

def recover_failed_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Reports of files that lacked a field, from the first of their tabs and modes that works; writes their workbooks."""
    return repairs.recover_failed_uploads(workspace(spark, folder), run_dir(spark, "recovered"))


def rebound_reports(spark: SparkSession, folder: str, rules: DataFrame | None = None) -> DataFrame:
    """Reports of sheets to which binding rules give other columns; writes their workbooks and what changed."""
    return repairs.rebound_reports(workspace(spark, folder), run_dir(spark, "rebound"), rules)


# ---- streams ------------------------------------------------------------------------------
# A call with the ``work_dir`` of an earlier one goes on where that one stopped; without it, a job starts anew.

_ROWS_FILE = "sheet_rows.parquet"


# ---- learned helpers ----------------------------------------------------------------------

def sheet_mode_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted mode of every chosen sheet, learned from headers of past uploads."""
    ws = workspace(spark, folder)
    r = ws.join_sheets(ws.tables.sheet_rows.select("sheet_id", "row_no", "cells"), ws.chosen.select("sheet_id"), "left_semi")
    return classify.sheet_mode_classifier(ws.normalized, ws.chosen, ws.plan, rows.dedup_rows(classify.cell_marks(r)), ws.keep)


def header_role_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted role of every kept column of chosen sheets, learned from its header and cells."""
    ws = workspace(spark, folder)
    kept = (ws.normalized.join(ws.chosen.select("sheet_id"), "sheet_id", "left_semi")
            .join(ws.filled_columns, ["sheet_id", "pos"], "left_semi")
            .select("sheet_id", "pos", F.coalesce("normalized", F.lit("")).alias("normalized")))
    r = ws.join_sheets(ws.tables.sheet_rows.select("sheet_id", "row_no", "cells"), ws.chosen.select("sheet_id"), "left_semi")
    return classify.header_role_classifier(kept, rows.dedup_rows(classify.cell_marks(r)), ws.roles, ws.count_columns, ws.keep)


def hit_source_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Per cover sheet, the points whose hit came from each foliar layer, the basal code or the empty label."""
    return cover.hit_source_layers(workspace(spark, folder).cover_kept)
