"""Delivering reports that the usual run can't make, or makes from the wrong columns.

Files that failed for a missing field are tried again with every tab and in both modes. Sheets whose columns were
matched to the wrong headers, as a subplot column to the plot, are bound again under rules that callers can extend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.design import COVER_MODE
from fieldtally.operators import binding
from fieldtally.plans.exports import cover_lines, density_lines, long_reports, write_workbooks
from fieldtally.plans.workspace import Workspace
from fieldtally.session import checkpointed

# (role, term): a header that contains the term can't take the role.
DEFAULT_RULES = [("plot", "SUBPLOT"), ("date", "UPDATED"), ("species", "PLANT ID")]


def _deliver(ws: Workspace, out_dir: str, **tables: DataFrame) -> DataFrame:
    """Write a run's workbooks, report rows and other tables under ``out_dir``; returns the report rows."""
    spark = ws.tables.sheet_rows.sparkSession
    write_workbooks(ws, cover_lines(ws).unionByName(density_lines(ws)), f"{out_dir}/workbooks")
    reports = long_reports(ws).join(ws.chosen.select("sheet_id", "file_id", "mode"), "sheet_id").select(
        "file_id", "sheet_id", "mode", "stamp", "block", "plot", "label", "value")
    for name, table in {"reports": reports, **tables}.items():
        table.write.parquet(f"{out_dir}/{name}")
    ws.close()
    return spark.read.parquet(f"{out_dir}/reports")


def working_tabs(ws: Workspace) -> DataFrame:
    """The tab and mode under which each file that lacked a field works, in the form of ``Workspace.routing``.

    All tabs are tried in the mode of the file's batch, in workbook order, and then all in the other mode. A tab works if
    it has every field that the mode needs and, as cover, no fractional block. Files without one are left out.
    """
    spark = ws.tables.sheet_rows.sparkSession
    failed = checkpointed(ws.plan.filter("missing is not null").select("file_id"), spark)
    tables = ws.tables.of_files(failed)
    labels = tables.batches.select("batch_id", F.coalesce("empty_hit_label", F.lit(ws.design.empty_hit_label)).alias("empty_hit_label"))
    files = ws.routing.join(failed, "file_id", "left_semi").drop("sheet_id", "empty_hit_label").join(labels, "batch_id")
    tabs = tables.sheets.select("file_id", "sheet_id", "sheet_index").join(files, "file_id")
    bound = Workspace(tables, ws.design, reuse=False, column_fill=ws.column_fill, routing=tabs).plan
    tries = F.inline(F.array(F.struct(F.lit(0).alias("turn"), F.col("mode"), F.col("missing")),
                             F.struct(F.lit(1).alias("turn"), F.col("other_mode").alias("mode"), F.col("missing_other").alias("missing"))))
    fits = bound.select("sheet_id", tries).filter("missing is null").drop("missing")
    fits = checkpointed(tabs.drop("mode").join(fits, "sheet_id"), spark)
    as_cover = fits.filter(F.col("mode") == COVER_MODE)
    fractional = Workspace(tables, ws.design, reuse=False, column_fill=ws.column_fill, routing=as_cover).fractional
    fits = fits.join(fractional.select("sheet_id", F.lit(COVER_MODE).alias("mode")), ["sheet_id", "mode"], "left_anti")
    first = fits.groupBy("file_id").agg(F.min(F.struct("turn", "sheet_index", "sheet_id", "mode")).alias("first"))
    return checkpointed(first.select("file_id", "first.sheet_id", "first.mode").join(files.drop("mode"), "file_id"), spark)


def recover_failed_uploads(ws: Workspace, out_dir: str) -> DataFrame:
    """Deliver the reports of files that failed for a missing field, from the tab and mode that work.

    Writes each rescued file's workbook below ``out_dir/workbooks``. Returns the report rows: file_id, sheet_id, mode,
    stamp (year or date), block, plot, label (hit or species), value (proportion or total).
    """
    works = working_tabs(ws)
    return _deliver(Workspace(ws.tables.of_files(works), ws.design, column_fill=ws.column_fill, routing=works), out_dir)


def changed_bindings(ws: Workspace, barred: dict[str, list[str]]) -> DataFrame:
    """Every role that takes another column, or none, once headers are barred: sheet_id, role, old and new pos and header."""
    candidates = checkpointed(ws.candidates, ws.tables.sheet_rows.sparkSession)
    old, new = (binding.resolve_roles(binding.sheet_bindings(candidates, ws.design, terms)).select(
        "sheet_id", "role", F.col("pos").alias(f"{name}_pos"), F.col("header").alias(f"{name}_header"))
        for name, terms in (("old", ws.barred), ("new", barred)))
    return old.join(new, ["sheet_id", "role"], "full").filter(~F.col("old_pos").eqNullSafe(F.col("new_pos")))


def rebound_reports(ws: Workspace, out_dir: str, rules: DataFrame | None = None) -> DataFrame:
    """Redo the reports of all sheets to which ``rules`` (role, term) give other columns, with every check made anew.

    Writes below ``out_dir``: the redone ``workbooks``, ``changed_bindings`` and ``failed`` (file_id, sheet_id, code: redone
    sheets that now fail). Returns the report rows in the form of ``recover_failed_uploads``.
    """
    spark = ws.tables.sheet_rows.sparkSession
    barred = binding.barred_terms(spark.createDataFrame(DEFAULT_RULES, "role string, term string") if rules is None else rules)
    changed = checkpointed(changed_bindings(ws, barred), spark)
    files = checkpointed(ws.chosen.join(changed, "sheet_id", "left_semi").select("file_id"), spark)
    redone = Workspace(ws.tables.of_files(files), ws.design, column_fill=ws.column_fill, barred=barred)
    failed = redone.issues.filter("severity = 'error'").select("file_id", "sheet_id", "code")
    return _deliver(redone, out_dir, changed_bindings=changed, failed=failed)
