"""One run over the upload tables, with every shared intermediate built once.

A :class:`Workspace` is lazy: properties are DataFrame plans, and nothing
runs until a result is written or collected. The heavy step, reading the
data rows, happens once for all reports of a mode: rows of every processed
sheet are joined to their sheet's binding, the few cells the reports need
are pulled out and cleaned, redelivered copies are dropped, and equal points
or tallies become one row with their number. So long notes cells never cross
a shuffle, and what is kept is much smaller than the rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.design import COVER_MODE, DENSITY_MODE, DEFAULT_DESIGN, Design
from fieldtally.functions.cells import cell_at
from fieldtally.operators import binding, cover, density, quality, routing, rows
from fieldtally.operators.joins import BROADCAST_MAX_ROWS, ROWS_PER_TASK, hot_keys, join_per_key
from fieldtally.session import checkpointed
from fieldtally.sources.tables import UploadTables

_ROLE_CELLS = ["block", "plot", "basal", "foliar_1", "foliar_2", "foliar_3", "species", "year", "date"]
_PLAN_STRING_CONF = "spark.sql.maxPlanStringLength"
_PLAN_STRING_LIMIT = "2000000"


def _cap_plan_descriptions(spark) -> None:
    """Cap plan descriptions when the session leaves them unlimited.

    A run's plans embed the plans of its persisted intermediates, and Spark
    renders the full text for every adaptive re-plan event; uncapped, that
    text alone can exhaust a small driver heap. Only the description is
    truncated; execution is unchanged. A value the session sets is kept.
    """
    if str(spark.conf.get(_PLAN_STRING_CONF)).lower().rstrip("b") == str(2**31 - 16):
        spark.conf.set(_PLAN_STRING_CONF, _PLAN_STRING_LIMIT)


class Workspace:
    """Shared plans of one processing run over :class:`UploadTables`.

    ``routing`` replaces the choice of sheets and modes that the tables imply (same columns as
    ``routing.file_routing``), and ``barred`` keeps headers from roles (see ``binding.sheet_bindings``).
    """

    def __init__(self, tables: UploadTables, design: Design = DEFAULT_DESIGN,
                 broadcast_max_rows: int = BROADCAST_MAX_ROWS, rows_per_task: int = ROWS_PER_TASK,
                 reuse: bool = True, column_fill: DataFrame | None = None,
                 routing: DataFrame | None = None, barred: dict[str, list[str]] | None = None):
        self.tables = tables
        self._column_fill = column_fill
        self._routing = routing
        self.barred = barred
        self.design = design
        self.broadcast_max_rows = broadcast_max_rows
        self.rows_per_task = rows_per_task
        self.reuse = reuse
        self._persisted: list[DataFrame] = []
        _cap_plan_descriptions(tables.sheet_rows.sparkSession)

    def keep(self, df: DataFrame) -> DataFrame:
        """Keep an intermediate that several outputs read, so it is computed once.

        Different outputs prune different columns, which defeats Spark's
        exchange reuse; persisting (memory, spilling to disk) makes every
        branch read one materialization. Lost blocks are recomputed from
        lineage, so an executor loss costs time, not results.
        """
        if not self.reuse:
            return df
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def share(self, *names: str) -> None:
        """Keep these properties as well, for a run in which several outputs read them.

        Name a property before those that build on it.
        """
        for name in names:
            setattr(self, name, self.keep(getattr(self, name)))

    def close(self) -> None:
        """Release the persisted intermediates."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # ---- joins of row-level data to per-sheet tables --------------------------------
    @cached_property
    def sheet_bound(self) -> int:
        """Upper bound on the rows of any per-sheet table: the number of sheets."""
        return self.tables.sheets.count()

    @cached_property
    def hot_sheets(self) -> DataFrame:
        return hot_keys(self.tables.sheet_rows.select("sheet_id"), "sheet_id", self.rows_per_task)

    def join_sheets(self, big: DataFrame, per_sheet: DataFrame, how: str = "inner") -> DataFrame:
        """Join row-level data to a per-sheet table without gathering a hot sheet in one task."""
        return join_per_key(big, per_sheet, "sheet_id", self.sheet_bound, [F.col("row_no")],
                            self.hot_sheets, how, self.broadcast_max_rows)

    # ---- routing and binding ---------------------------------------------------------
    @cached_property
    def routing(self) -> DataFrame:
        if self._routing is not None:
            return self._routing
        t = self.tables
        return routing.file_routing(t.batches, t.uploads, t.sheets, self.design)

    @cached_property
    def chosen(self) -> DataFrame:
        """Processed sheets (status ok) with their file, batch, mode and empty label."""
        return self.routing.filter(F.col("status") == "ok").select(
            "sheet_id", "file_id", "batch_id", "mode", "empty_hit_label")

    @cached_property
    def normalized(self) -> DataFrame:
        return binding.normalize_headers(self.tables.sheet_headers)

    @cached_property
    def column_fill(self) -> DataFrame:
        """Filled-cell counts per header column; a caller may supply them (kept up to date incrementally)."""
        if self._column_fill is not None:
            return self._column_fill
        return self.keep(rows.column_fill(self.tables.sheet_headers, self.tables.sheet_rows))

    @cached_property
    def filled_columns(self) -> DataFrame:
        """The columns that aren't empty (sheet_id, pos); they need no count of their cells."""
        if self._column_fill is not None:
            return self._column_fill.filter("kept").select("sheet_id", "pos")
        return rows.filled_columns(self.tables.sheet_rows)

    @cached_property
    def candidates(self) -> DataFrame:
        return binding.candidate_columns(self.normalized, self.filled_columns, self.chosen)

    @cached_property
    def bindings(self) -> DataFrame:
        return binding.sheet_bindings(self.candidates, self.design, self.barred)

    @cached_property
    def roles(self) -> DataFrame:
        return binding.resolve_roles(self.bindings)

    @cached_property
    def count_columns(self) -> DataFrame:
        return binding.count_columns(self.bindings)

    @cached_property
    def plan(self) -> DataFrame:
        """How each processed sheet is read. Every later step builds on it, so it is settled at once to keep their plans short."""
        plan = binding.sheet_plan(self.routing, self.bindings)
        return checkpointed(plan, plan.sparkSession) if self.reuse else plan

    @cached_property
    def plan_ok(self) -> DataFrame:
        """Processed sheets that have every field their mode requires."""
        return self.plan.filter(F.col("missing").isNull() & F.col("mode").isin(COVER_MODE, DENSITY_MODE))

    # ---- the data rows ---------------------------------------------------------------
    def _role_cells(self, *modes: str) -> DataFrame:
        """Rows of the valid sheets of these modes, copies included, with the cells of each bound role.

        Columns: sheet_id, row_no, mode, empty_hit_label, bound_layers,
        ``<role>_cell`` per role, count_cells (density) and n_filled.
        """
        layer_names = F.array_compact(F.array(*[
            F.when(F.col(f"pos_{lay}").isNotNull(), F.lit(lay)) for lay in cover.LAYERS]))
        info = self.plan_ok.filter(F.col("mode").isin(*modes)).select(
            "sheet_id", "mode", "empty_hit_label", *[f"pos_{r}" for r in _ROLE_CELLS],
            F.when(F.col("mode") == DENSITY_MODE, F.col("count_pos"))
            .otherwise(F.array().cast("array<int>")).alias("count_pos"),
            layer_names.alias("bound_layers"))
        raw = self.tables.sheet_rows.select("sheet_id", "row_no", "cells")
        j = self.join_sheets(raw, info)
        cells = F.col("cells")
        return j.select(
            "sheet_id", "row_no", "mode", "empty_hit_label", "bound_layers",
            *[cell_at(cells, F.col(f"pos_{r}")).alias(f"{r}_cell") for r in _ROLE_CELLS],
            "count_pos", density.count_cells(cells, F.col("count_pos")).alias("count_cells"),
            rows.filled_count(cells).alias("n_filled"))

    @cached_property
    def bound(self) -> DataFrame:
        """Distinct rows of every valid sheet with all that ``_role_cells`` gives, for jobs that look at single cells.

        Only cheap extraction happens before the dedup shuffle; cleaning runs
        after it, spread over all shuffle partitions.
        """
        # Copies are few, so looking for them before the shuffle would only sort all rows twice.
        return self.keep(rows.dedup_rows(self._role_cells(COVER_MODE, DENSITY_MODE).repartition("sheet_id", "row_no")))

    # ---- cover -----------------------------------------------------------------------
    @cached_property
    def cover_rows(self) -> DataFrame:
        return self.keep(cover.clean_cover_rows(self.bound.filter(F.col("mode") == COVER_MODE)))

    @cached_property
    def _points(self) -> DataFrame:
        """Cover rows, copies included, with no more than the reports need of them (see ``cover.report_points``)."""
        return self._report_points(self._role_cells(COVER_MODE))

    def _report_points(self, bound: DataFrame) -> DataFrame:
        return cover.report_points(cover.clean_points(cover.point_cells(bound)), self.design)

    @cached_property
    def _point_groups(self) -> DataFrame:
        """Equal points of a sheet as few rows, so that the rows are read once for all that the reports add up.

        Points are equal if their cells are, so each kind is cleaned once, not each row.
        """
        cells = rows.counted_rows(cover.point_cells(self._role_cells(COVER_MODE)))
        return self.keep(cover.report_points(cover.clean_points(cells), self.design))

    @cached_property
    def fractional(self) -> DataFrame:
        return self.keep(cover.fractional_block_check(self._point_groups))

    @cached_property
    def _valid_point_groups(self) -> DataFrame:
        return self.join_sheets(self._point_groups.filter(F.col("block").isNotNull()), self.fractional.select("sheet_id"), "left_anti")

    def _valid_cover_rows(self, bound: DataFrame) -> DataFrame:
        """Cleaned cover rows of the sheets without a fractional block, from kept distinct rows.

        Fractional blocks are looked up in the same rows, so that the tables aren't read again for them. A job reads the
        cleaned rows once and needs a few of their columns, so only those are cleaned and none is kept.
        """
        fractional = self._report_points(bound).filter("fractional").select("sheet_id", "row_no", "fractional")
        failed = cover.fractional_block_check(rows.counted_rows(fractional))
        return self.join_sheets(cover.clean_cover_rows(bound), failed.select("sheet_id"), "left_anti")

    @cached_property
    def cover_valid_rows(self) -> DataFrame:
        return self._valid_cover_rows(self.bound.filter(F.col("mode") == COVER_MODE))

    @cached_property
    def cover_kept(self) -> DataFrame:
        """Usable points with their layer cells, for jobs on cover sheets only: no row of another sheet is shuffled or kept."""
        cells = self._role_cells(COVER_MODE).drop("mode", "species_cell", "count_pos", "count_cells")
        bound = self.keep(rows.dedup_rows(cells.repartition("sheet_id", "row_no")))
        return cover.kept_points(self._valid_cover_rows(bound), self.design)

    @cached_property
    def cover_points(self) -> DataFrame:
        points = self.keep(rows.distinct_rows(self._points.select("sheet_id", "row_no", "block", "plot", "hit")))
        return self.join_sheets(points.filter(F.col("block").isNotNull()), self.fractional.select("sheet_id"), "left_anti")

    @cached_property
    def cover_year(self) -> DataFrame:
        return self.keep(cover.cover_year(self._valid_point_groups))

    @cached_property
    def hit_counts(self) -> DataFrame:
        return self.keep(cover.hit_counts(self._valid_point_groups))

    @cached_property
    def point_counts(self) -> DataFrame:
        return cover.point_counts(self.hit_counts)

    @cached_property
    def point_count_audit(self) -> DataFrame:
        return cover.point_count_audit(self.point_counts, self.design)

    @cached_property
    def cover_report(self) -> DataFrame:
        return cover.cover_report(self.hit_counts, self.point_counts, self.cover_year, self.design)

    @cached_property
    def cover_order(self) -> DataFrame:
        return cover.cover_order(self.point_counts, self.design)

    @cached_property
    def cover_valid_sheets(self) -> DataFrame:
        """Cover sheets that pass validation (roles and fractional check)."""
        return (self.plan_ok.filter(F.col("mode") == COVER_MODE).select("sheet_id")
                .join(self.fractional.select("sheet_id"), "sheet_id", "left_anti"))

    # ---- density ---------------------------------------------------------------------
    @cached_property
    def density_sheets(self) -> DataFrame:
        """Density sheets that pass required_roles, with their count-column number."""
        return self.plan_ok.filter(F.col("mode") == DENSITY_MODE).select("sheet_id", "n_count_columns")

    @cached_property
    def density_rows(self) -> DataFrame:
        return density.clean_density_rows(self.bound.filter(F.col("mode") == DENSITY_MODE))

    @cached_property
    def density_used(self) -> DataFrame:
        """Usable density rows with their count cells and positions kept alongside."""
        return self.keep(density.density_used(self.density_rows, self.design))

    @cached_property
    def _tallies(self) -> DataFrame:
        """Density rows, copies included, with no more than the reports need of them (see ``density.report_tallies``)."""
        return density.report_tallies(density.clean_density_rows(self._role_cells(DENSITY_MODE)), self.design)

    @cached_property
    def _tally_groups(self) -> DataFrame:
        """Tallies of a sheet that differ in their counts only as one row with their sum."""
        return self.keep(rows.grouped_rows(self._tallies, "row_total"))

    @cached_property
    def _used_tally_groups(self) -> DataFrame:
        return self._tally_groups.filter(F.col("block").isNotNull())

    @cached_property
    def density_row_totals(self) -> DataFrame:
        tallies = self._tallies.select("sheet_id", "row_no", "block", "plot", "species", "row_total")
        return self.keep(rows.distinct_rows(tallies)).filter(F.col("block").isNotNull())

    @cached_property
    def density_date(self) -> DataFrame:
        return density.density_date(self._tally_groups, self.density_sheets)

    @cached_property
    def species_totals(self) -> DataFrame:
        return density.species_totals(self._used_tally_groups)

    @cached_property
    def density_blocks(self) -> DataFrame:
        return density.density_blocks(self._used_tally_groups, self.density_sheets, self.design)

    @cached_property
    def density_report(self) -> DataFrame:
        return density.density_report(self.species_totals, self.density_blocks, self.density_date, self.design)

    @cached_property
    def density_order(self) -> DataFrame:
        return density.density_order(self.density_blocks, self.design)

    @cached_property
    def density_warnings(self) -> DataFrame:
        return density.density_warnings(self.density_sheets, self._used_tally_groups, self.design)

    # ---- issues and outputs ----------------------------------------------------------
    @cached_property
    def _found_issues(self) -> DataFrame:
        """The issues as a plan only, so that a job that looks for errors doesn't have to find the warnings as well."""
        observed = self.point_counts.select("sheet_id").distinct()
        empty_cover = self.cover_valid_sheets.join(observed, "sheet_id", "left_anti")
        return quality.issues_log(self.routing, self.plan, self.fractional, self.point_count_audit,
                                  self.density_warnings, empty_cover)

    @cached_property
    def issues(self) -> DataFrame:
        return self.keep(self._found_issues)

    @cached_property
    def output_manifest(self) -> DataFrame:
        failed = quality.file_errors(self._found_issues).select("file_id")
        ok = (self.tables.uploads.select("file_id", "file_name")
              .join(failed, "file_id", "left_anti")
              .join(self.routing.select("file_id", "batch_id", "mode"), "file_id"))
        return self.keep(routing.output_names(ok))

    @cached_property
    def used_rows(self) -> DataFrame:
        """Points and tallies that each sheet's report counts (sheet_id, n)."""
        used = self._valid_point_groups.select("sheet_id", "n").unionByName(self._used_tally_groups.select("sheet_id", "n"))
        return used.groupBy("sheet_id").agg(F.sum("n").alias("n"))

    @cached_property
    def report_sizes(self) -> DataFrame:
        """Rows each sheet's long report has: blocks x plots x labels."""
        n_plots = len(self.design.plots)
        cb = self.point_counts.groupBy("sheet_id").agg(F.countDistinct("block").alias("nb"))
        cl = self.hit_counts.groupBy("sheet_id").agg(F.countDistinct("hit").alias("nl"))
        db = self.density_blocks.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("nb"))
        dl = self.species_totals.groupBy("sheet_id").agg(F.countDistinct("species").alias("nl"))
        c = cb.join(cl, "sheet_id").select("sheet_id", (F.col("nb") * F.col("nl") * n_plots).alias("report_rows"))
        d = db.join(dl, "sheet_id").select("sheet_id", (F.col("nb") * F.col("nl") * n_plots).alias("report_rows"))
        return c.unionByName(d)

    @cached_property
    def batch_status(self) -> DataFrame:
        return quality.batch_status(self.routing, self.issues, self.output_manifest, self.report_sizes)
