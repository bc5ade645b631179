"""Species density: tallies of up to twelve count cells, totalled per block and plot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.design import DEFAULT_DESIGN, Design
from fieldtally.functions.cells import (INTEGER_TEXT_RE, clean_code, clean_species, count_value,
                                        is_whole, present, strip, whole_number_text)
from fieldtally.operators.rows import first_rows


def count_cells(cells, count_pos) -> F.Column:
    """A row's count cells in count-column rank order."""
    return F.transform(count_pos, lambda p: F.try_element_at(cells, p + 1))


def row_total(counts) -> F.Column:
    """Sum of a row's count cells, read left to right."""
    return F.aggregate(counts, F.lit(0.0), lambda acc, c: acc + count_value(c))


def clean_density_rows(bound: DataFrame) -> DataFrame:
    """Cleaned fields of every bound density row, before any row is dropped."""
    staged = bound.select(
        "sheet_id", "row_no", "n_filled", "date_cell", "year_cell", "count_pos", "count_cells",
        row_total(F.col("count_cells")).alias("row_total"),
        strip(present(F.col("block_cell"))).alias("_block"),
        clean_code(F.col("plot_cell")).alias("plot"),
        clean_species(F.col("species_cell")).alias("species"),
    )
    b = F.col("_block")
    usable = b.isNotNull() & (b != "") & (F.lower(b) != "nan")
    return staged.select(
        "sheet_id", "row_no", "n_filled", "date_cell", "year_cell", "count_pos", "count_cells", "row_total",
        F.when(usable, F.coalesce(whole_number_text(b), F.upper(b))).alias("block"), "plot", "species")


def density_used(rows: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Usable tallies: a block, one of the design's plots and a species."""
    return rows.filter(F.col("block").isNotNull() & F.col("plot").isin(*design.plots)
                       & F.col("species").isNotNull())


def report_tallies(rows: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """What the reports need of each cleaned row: block, plot, species, row_total, and the cells of its sheet's stamp.

    Rows that can't be used have only the latter, as any row can give the stamp.
    """
    used = F.col("block").isNotNull() & F.col("plot").isin(*design.plots) & F.col("species").isNotNull()
    return rows.select("sheet_id", "row_no", "date_cell", "year_cell", *[
        F.when(used, F.col(c)).alias(c) for c in ("block", "plot", "species", "row_total")])


def density_date(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """The one date stamp of each density sheet, from all of its rows in row order.

    First DATE cell that is not blank or any-case 'nan', else the same from
    YEAR, else ''. A whole plain number becomes integer text.
    """
    texts = first_rows(rows, "date_cell", "year_cell").select("sheet_id", "row_no", strip(present(F.col("date_cell"))).alias("d"),
                        strip(present(F.col("year_cell"))).alias("y"))

    def first(c):
        v = F.col(c)
        usable = v.isNotNull() & (v != "") & (F.lower(v) != "nan")
        return F.min(F.when(usable, F.struct(F.col("row_no"), v.alias("v"))))["v"]

    per = texts.groupBy("sheet_id").agg(F.coalesce(first("d"), first("y")).alias("d"))
    out = sheets.select("sheet_id").join(per, "sheet_id", "left")
    return out.select("sheet_id", F.coalesce(whole_number_text(F.col("d")), F.col("d"), F.lit("")).alias("date"))


def species_totals(totals: DataFrame) -> DataFrame:
    """Sum of row totals per sheet, block, plot and species (case kept)."""
    return totals.groupBy("sheet_id", "block", "plot", "species").agg(F.sum("row_total").alias("total_count"))


def density_blocks(totals: DataFrame, sheets: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Blocks of each density report: the default blocks united with every observed block."""
    defaults = sheets.select("sheet_id", F.explode(F.array(*[F.lit(b) for b in design.default_blocks])).alias("block"))
    seen = totals.select("sheet_id", "block").distinct()
    return defaults.unionByName(seen).distinct().withColumn(
        "is_default", F.col("block").isin(*design.default_blocks))


def density_grid(blocks: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    return blocks.select("sheet_id", "block", F.explode(design.plot_array()).alias("plot"))


def density_report(st: DataFrame, blocks: DataFrame, date: DataFrame,
                   design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Long density report: one row per sheet, block, plot and species over the full grid."""
    species = st.select("sheet_id", "species").distinct()
    grid = density_grid(blocks, design).join(species, "sheet_id")
    r = grid.join(st, ["sheet_id", "block", "plot", "species"], "left").join(date, "sheet_id", "left")
    return r.select(
        "sheet_id", "date", "block", "plot",
        design.fire_of(F.col("plot")).alias("fire"), design.rodents_of(F.col("plot")).alias("rodents"),
        "species", F.coalesce(F.col("total_count"), F.lit(0.0)).alias("total_count"))


def block_sort_key(block, design: Design = DEFAULT_DESIGN):
    """Sort key of a density block: default blocks, then other integers, then text."""
    is_int = block.rlike(INTEGER_TEXT_RE)
    cls = F.when(block.isin(*design.default_blocks), 0).when(is_int, 1).otherwise(2)
    num = F.when(is_int, block.try_cast("decimal(38,0)"))
    return [cls, num, block]


def density_order(blocks: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Position of every report row: plot first, then default blocks, other numbers, text blocks."""
    g = density_grid(blocks, design)
    w = Window.partitionBy("sheet_id").orderBy(design.plot_rank(F.col("plot")), *block_sort_key(F.col("block"), design))
    return g.select("sheet_id", "block", "plot", F.row_number().over(w).cast("long").alias("position"))


def density_warnings(sheets: DataFrame, totals: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Structural warnings per density sheet, or one 'OK' row.

    ``sheets`` has sheet_id and n_count_columns.
    """
    used = totals.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("_used"))
    s = sheets.select("sheet_id", "n_count_columns").join(used, "sheet_id", "left")
    codes = F.array_compact(F.array(
        F.when(F.col("n_count_columns") != design.count_columns, F.lit("COUNT_COLUMNS")),
        F.when(F.col("_used").isNull(), F.lit("NO_USABLE_ROWS"))))
    codes = F.when(F.size(codes) == 0, F.array(F.lit("OK"))).otherwise(codes)
    return s.select("sheet_id", F.explode(codes).alias("code"), "n_count_columns")


def narrow_integers(st: DataFrame) -> DataFrame:
    """Per sheet and species, whether every report value is finite and whole.

    Zero-filled grid cells are whole, so the species totals decide alone.
    """
    return st.groupBy("sheet_id", "species").agg(F.bool_and(is_whole(F.col("total_count"))).alias("integral"))


def text_blocks(totals: DataFrame) -> DataFrame:
    """Density blocks kept as text rather than integers, with their row counts."""
    return (totals.filter(~F.col("block").rlike(INTEGER_TEXT_RE))
            .groupBy("sheet_id", "block").agg(F.count(F.lit(1)).alias("n_rows")))


def count_cell_audit(cells: DataFrame) -> DataFrame:
    """Count cells that are not plain whole numbers, with the value each adds to its row total.

    ``cells`` has sheet_id, row_no, pos, raw for each count cell of a used row.
    """
    s = strip(F.col("raw"))
    odd = present(F.col("raw")).isNotNull() & ~s.rlike(r"^[0-9]+$")
    return cells.filter(odd).select("sheet_id", "row_no", F.col("pos").cast("int").alias("pos"), "raw",
                                    count_value(F.col("raw")).alias("value"))
