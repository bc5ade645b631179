"""Point-intercept cover: one hit per sampled point, shares per block and plot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.design import DEFAULT_DESIGN, Design
from fieldtally.functions.cells import (clean_code, clean_code_with_default, code_text, holds_code, is_missing, is_whole,
                                        plain_number, present, strip, truncated_number_text,
                                        usable_code, whole_number_long)
from fieldtally.operators.rows import first_rows

LAYERS = ["foliar_1", "foliar_2", "foliar_3", "basal"]


def hit_cell() -> Column:
    """The layer cell that becomes a point's hit: the first that holds a code, or NULL. No other layer needs cleaning."""
    return F.coalesce(*[F.when(holds_code(F.col(f"{layer}_cell")), F.col(f"{layer}_cell")) for layer in LAYERS])


def point_cells(bound: DataFrame) -> DataFrame:
    """The cells of every bound cover row that its point is made of, as typed, and the empty label where no layer has a code.

    A date can only become the stamp if no point has a year, so it is dropped beside one.
    """
    return bound.select("sheet_id", "row_no", "block_cell", "plot_cell", hit_cell().alias("hit_cell"), "empty_hit_label", "year_cell", "date_cell").select(
        "sheet_id", "row_no", "block_cell", "plot_cell", "hit_cell", "year_cell",
        F.when(F.col("hit_cell").isNull(), F.col("empty_hit_label")).alias("empty_hit_label"),
        F.when(is_missing(F.col("year_cell")), F.col("date_cell")).alias("date_cell"))


def clean_points(cells: DataFrame) -> DataFrame:
    """Block, plot, hit and ``fractional`` instead of the cells that they are read from; other columns stay.

    Input: block_cell, plot_cell, hit_cell and empty_hit_label. Block is a BIGINT or NULL, plot is uppercased, hit is the
    cell's code, else the empty label, and ``fractional`` tells whether the block is a non-whole number.
    """
    others = [c for c in cells.columns if c not in ("block_cell", "plot_cell", "hit_cell", "empty_hit_label")]
    # Two projections: the stripped texts are computed once and then read
    # by several tests (Catalyst does not inline a costly expression twice).
    staged = cells.select(
        *others, strip(present(F.col("block_cell"))).alias("_block"), code_text(F.col("plot_cell")).alias("_plot"),
        F.coalesce(code_text(F.col("hit_cell")), F.col("empty_hit_label")).alias("hit"),
    ).withColumn("block", whole_number_long(F.col("_block")))
    number = plain_number(F.col("_block"))
    return staged.select(
        *others, "block", usable_code(F.col("_plot")).alias("plot"), "hit",
        # Most blocks are whole numbers and need no second look.
        F.when(F.col("block").isNotNull(), F.lit(False)).otherwise(
            F.coalesce(number.isNotNull() & ~is_whole(number), F.lit(False))).alias("fractional"))


def clean_cover_rows(bound: DataFrame) -> DataFrame:
    """Cleaned fields of every bound cover row (see ``clean_points``), before any row is dropped, and its layer cells."""
    return clean_points(bound.select(
        "sheet_id", "row_no", "n_filled", "year_cell", "date_cell", "bound_layers", *[f"{layer}_cell" for layer in LAYERS],
        "block_cell", "plot_cell", "empty_hit_label", hit_cell().alias("hit_cell")))


def report_points(points: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Cleaned points with no more than the reports need: rows that aren't points keep their number and ``fractional`` only."""
    kept = F.col("block").isNotNull() & F.col("plot").isin(*design.plots)
    fields = ("block", "plot", "hit", "year_cell", "date_cell")
    return points.select(*[F.when(kept, F.col(c)).alias(c) if c in fields else c for c in points.columns])


def fractional_block_check(points: DataFrame) -> DataFrame:
    """Cover sheets whose block column holds a fractional number (they fail), from grouped points."""
    return (points.filter("fractional").groupBy("sheet_id")
            .agg(F.sum("n").alias("n_fractional"), F.min("row_no").alias("first_row_no")))


def kept_points(valid_rows: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Rows with a whole-number block and one of the design's plots."""
    return valid_rows.filter(F.col("block").isNotNull() & F.col("plot").isin(*design.plots))


def cover_year(kept: DataFrame) -> DataFrame:
    """The one year stamp of each cover sheet, from its kept points in row order.

    First numeric YEAR cell (truncated), else first non-missing YEAR text,
    else first non-missing DATE text, else ''. Each ``min`` over a
    (row_no, value) struct is a partial aggregation, so a huge sheet never
    gathers in one task. It sorts its input, so equal cells are reduced to
    their first row before.
    """
    texts = first_rows(kept, "year_cell", "date_cell").select("sheet_id", "row_no", strip(present(F.col("year_cell"))).alias("y"),
                        strip(present(F.col("date_cell"))).alias("d"))
    texts = texts.withColumn("n", F.when(plain_number(F.col("y")).isNotNull(), truncated_number_text(F.col("y"))))
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("row_no"), F.col(c).alias("v"))))["v"]
    return texts.groupBy("sheet_id").agg(F.coalesce(first("n"), first("y"), first("d"), F.lit("")).alias("year"))


def hit_counts(points: DataFrame) -> DataFrame:
    """Points per sheet, block, plot and hit, from grouped points."""
    return points.groupBy("sheet_id", "block", "plot", "hit").agg(F.sum("n").alias("n"))


def point_counts(hits: DataFrame) -> DataFrame:
    """Points per observed sheet, block and plot (no-hit points included)."""
    return hits.groupBy("sheet_id", "block", "plot").agg(F.sum("n").alias("total_points"))


def point_count_audit(points_per_plot: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Observed plots without exactly the expected number of points."""
    return (points_per_plot.filter(F.col("total_points") != design.points_per_plot)
            .withColumn("diff", F.col("total_points") - F.lit(design.points_per_plot)))


def cover_grid(points_per_plot: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Every observed block of each sheet with all of the design's plots."""
    return (points_per_plot.select("sheet_id", "block").distinct()
            .withColumn("plot", F.explode(design.plot_array())))


def cover_report(hits: DataFrame, points_per_plot: DataFrame, year: DataFrame,
                 design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Long cover report: one row per sheet, block, plot and hit label over the full grid."""
    labels = hits.select("sheet_id", "hit").distinct()
    grid = cover_grid(points_per_plot, design).join(labels, "sheet_id")
    r = (grid.join(hits, ["sheet_id", "block", "plot", "hit"], "left")
         .join(points_per_plot, ["sheet_id", "block", "plot"], "left")
         .join(year, "sheet_id", "left"))
    hits_c = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    total = F.coalesce(F.col("total_points"), F.lit(0)).cast("long")
    proportion = F.when(total > 0, hits_c / total).otherwise(F.lit(0.0))
    # Summed in label order over the whole frame, so the result does not depend on partitioning.
    w = (Window.partitionBy("sheet_id", "block", "plot").orderBy("hit")
         .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return r.select(
        "sheet_id", F.coalesce("year", F.lit("")).alias("year"), "block", "plot",
        design.fire_of(F.col("plot")).alias("fire"), design.rodents_of(F.col("plot")).alias("rodents"),
        "hit", hits_c.alias("hits"), total.alias("total_hits"), proportion.alias("proportion"),
        (proportion * 100).alias("percent"),
    ).withColumn("row_sum", F.sum("proportion").over(w))


def cover_order(points_per_plot: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Position of every report row in the exported sheet: block first, then plot order."""
    g = cover_grid(points_per_plot, design).withColumn("_pr", design.plot_rank(F.col("plot")))
    w = Window.partitionBy("sheet_id").orderBy("block", "_pr")
    return g.select("sheet_id", "block", "plot", F.row_number().over(w).cast("long").alias("position"))


def missing_plots(points_per_plot: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Grid cells filled with zeros because no point was recorded there."""
    seen = points_per_plot.groupBy("sheet_id", "block").agg(F.count(F.lit(1)).alias("n_plots_seen"))
    return (cover_grid(points_per_plot, design)
            .join(points_per_plot.select("sheet_id", "block", "plot"), ["sheet_id", "block", "plot"], "left_anti")
            .join(seen, ["sheet_id", "block"]))


def multi_year_sheets(kept: DataFrame, year: DataFrame) -> DataFrame:
    """Cover sheets whose kept points carry two or more numeric years."""
    y = truncated_number_text(strip(present(F.col("year_cell")))).cast("long")
    years = kept.select("sheet_id", y.alias("y")).filter(F.col("y").isNotNull())
    per = years.groupBy("sheet_id").agg(F.countDistinct("y").alias("n_years"),
                                         F.min("y").alias("min_year"), F.max("y").alias("max_year"))
    return (per.filter(F.col("n_years") >= 2).join(year, "sheet_id", "left")
            .select("sheet_id", "n_years", "min_year", "max_year", F.col("year").alias("stamp")))


def layer_codes_with_default(kept: DataFrame, fill: str = "0") -> DataFrame:
    """Every bound layer code of every point, with ``fill`` for a missing code.

    ``kept`` carries ``bound_layers``, the layer roles bound in the row's sheet.
    """
    stacked = F.explode(F.array(*[F.struct(F.lit(layer).alias("role"), F.col(f"{layer}_cell").alias("cell"))
                                  for layer in LAYERS]))
    x = kept.select("sheet_id", "row_no", "bound_layers", stacked.alias("x")).select(
        "sheet_id", "row_no", "bound_layers", F.col("x.role").alias("role"), F.col("x.cell").alias("cell"))
    x = x.filter(F.array_contains("bound_layers", F.col("role")))
    return x.select("sheet_id", "row_no", "role", clean_code_with_default(F.col("cell"), fill).alias("code"))


def hit_source_layers(kept: DataFrame) -> DataFrame:
    """Per cover sheet, how many points took their hit from each layer, or the empty label.

    Shows how the layer priority plays out: a sheet where most hits fall
    back to the basal code or the empty label may have its foliar columns
    mis-typed. Columns: sheet_id, layer, n_points, share.
    """
    source = F.coalesce(*[F.when(clean_code(F.col(f"{layer}_cell")).isNotNull(), F.lit(layer)) for layer in LAYERS],
                        F.lit("empty"))
    per = kept.groupBy("sheet_id", source.alias("layer")).agg(F.count(F.lit(1)).alias("n_points"))
    w = Window.partitionBy("sheet_id")
    return per.withColumn("share", F.col("n_points") / F.sum("n_points").over(w))
