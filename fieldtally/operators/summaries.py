"""Summaries across sheets: treatment means, vocabularies, data-entry timing and sketches.

Every aggregate is pre-aggregated per sheet (or per sheet and plot) before
it meets a per-sheet table, so row-level data never joins a small table
and a hot sheet never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.design import DEFAULT_DESIGN, Design
from fieldtally.functions.cells import INTEGER_TEXT_RE, casefold
from fieldtally.functions.times import MICROS_PER_SECOND, epoch_micros, from_epoch_micros, utc_date
from fieldtally.session import checkpointed


def treatment_cover_means(hits: DataFrame, points_per_plot: DataFrame, year: DataFrame,
                          design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Mean share of each hit over all observed plots of one treatment and year stamp."""
    plots = points_per_plot.join(year, "sheet_id")
    n_plots = plots.groupBy("year", "plot").agg(F.count(F.lit(1)).alias("n_plots"))
    shares = (hits.join(points_per_plot, ["sheet_id", "block", "plot"]).join(year, "sheet_id")
              .select("year", "plot", "hit", (F.col("n") / F.col("total_points")).alias("share")))
    s = shares.groupBy("year", "plot", "hit").agg(F.sum("share").alias("_sum"))
    return s.join(n_plots, ["year", "plot"]).select(
        "year", "plot", design.fire_of(F.col("plot")).alias("fire"),
        design.rodents_of(F.col("plot")).alias("rodents"), "hit", "n_plots",
        (F.col("_sum") / F.col("n_plots")).alias("mean_share"))


def cover_trend(means: DataFrame) -> DataFrame:
    """Change of each hit's mean share per plot code from one numeric year to the next."""
    m = means.filter(F.col("year").rlike(INTEGER_TEXT_RE)).select(
        "plot", "hit", F.col("year").try_cast("long").alias("year"), "mean_share")
    w = Window.partitionBy("plot", "hit").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_share = F.lag("mean_share").over(w)
    return (m.select("plot", "hit", "year", prev_year.alias("prev_year"), "mean_share",
                     (F.col("mean_share") - prev_share).alias("change"))
            .filter(F.col("prev_year").isNotNull()))


def treatment_density_totals(st: DataFrame, date: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Total of each species per treatment and date stamp across density sheets."""
    r = st.join(date, "sheet_id")
    agg = r.groupBy("date", "plot", "species").agg(
        F.sum("total_count").alias("total"),
        F.countDistinct("sheet_id", "block").alias("n_blocks"))
    return agg.select("date", "plot", design.fire_of(F.col("plot")).alias("fire"),
                      design.rodents_of(F.col("plot")).alias("rodents"), "species", "total", "n_blocks")


def dominant_species(st: DataFrame) -> DataFrame:
    """Per density sheet and plot, the species with the largest total (ties: first in code-point order)."""
    per = st.groupBy("sheet_id", "plot", "species").agg(F.sum("total_count").alias("total"))
    best = F.min(F.struct((-F.col("total")).alias("neg"), F.col("species"), F.col("total")))
    return per.groupBy("sheet_id", "plot").agg(best.alias("b"), F.count(F.lit(1)).alias("n_species")).select(
        "sheet_id", "plot", F.col("b.species").alias("species"), F.col("b.total").alias("total"), "n_species")


def species_occurrence(st: DataFrame, totals: DataFrame) -> DataFrame:
    """Where each species occurs: sheets, plots, tally rows and overall total."""
    per_row = totals.groupBy("species").agg(F.count(F.lit(1)).alias("n_rows"))
    per = st.groupBy("species").agg(
        F.countDistinct("sheet_id").alias("n_sheets"),
        F.count(F.lit(1)).alias("n_plots"),
        F.sum("total_count").alias("total"))
    return per.join(per_row, "species").select("species", "n_sheets", "n_plots", "n_rows", "total")


def hit_code_vocabulary(points: DataFrame, sheet_uploads: DataFrame) -> DataFrame:
    """Every hit code with its points, sheets and first and last upload time.

    ``sheet_uploads`` maps sheet_id to uploaded_at. Points are counted per
    (sheet, hit) first, so the join meets one row per sheet and hit.
    """
    per_sheet = points.groupBy("sheet_id", "hit").agg(F.count(F.lit(1)).alias("n"))
    r = per_sheet.join(sheet_uploads, "sheet_id", "left")
    return r.groupBy("hit").agg(
        F.sum("n").alias("n_points"), F.count(F.lit(1)).alias("n_sheets"),
        F.min("uploaded_at").alias("first_upload"), F.max("uploaded_at").alias("last_upload"))


def top_hits_per_treatment(points: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent hits of each plot code, with their share of its points."""
    per = points.groupBy("plot", "hit").agg(F.count(F.lit(1)).alias("n_points"))
    w = Window.partitionBy("plot").orderBy(F.desc("n_points"), "hit")
    tot = Window.partitionBy("plot")
    ranked = per.select("plot", "hit", "n_points", F.row_number().over(w).alias("rank"),
                        (F.col("n_points") / F.sum("n_points").over(tot)).alias("share"))
    return ranked.filter(F.col("rank") <= k).select(
        "plot", F.col("rank").cast("int").alias("rank"), "hit", "n_points", "share")


def quality_classes(cover_rows: DataFrame, density_rows: DataFrame,
                    design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Rows per sheet and class: blank, bad_block, bad_plot, no_species or used."""
    plot_ok = F.col("plot").isin(*design.plots)
    c = cover_rows.select("sheet_id", F.when(F.col("n_filled") == 0, "blank")
                          .when(F.col("block").isNull(), "bad_block")
                          .when(~plot_ok | F.col("plot").isNull(), "bad_plot")
                          .otherwise("used").alias("class"))
    d = density_rows.select("sheet_id", F.when(F.col("n_filled") == 0, "blank")
                            .when(F.col("block").isNull(), "bad_block")
                            .when(~plot_ok | F.col("plot").isNull(), "bad_plot")
                            .when(F.col("species").isNull(), "no_species")
                            .otherwise("used").alias("class"))
    return c.unionByName(d).groupBy("sheet_id", "class").agg(F.count(F.lit(1)).alias("n_rows"))


def species_name_variants(totals: DataFrame) -> DataFrame:
    """Species labels that differ only in letter case."""
    per = totals.groupBy("species").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.countDistinct("sheet_id").alias("n_sheets"))
    per = per.withColumn("folded", casefold(F.col("species")))
    w = Window.partitionBy("folded")
    return (per.withColumn("n_variants", F.count(F.lit(1)).over(w))
            .filter(F.col("n_variants") > 1)
            .select("folded", "species", "n_rows", "n_sheets", "n_variants"))


def late_rows(entered: DataFrame) -> DataFrame:
    """Rows entered after their file was uploaded, with whole seconds of delay.

    ``entered`` has sheet_id, row_no, file_id, uploaded_at, entered_at.
    """
    late = epoch_micros(F.col("entered_at")) - epoch_micros(F.col("uploaded_at"))
    return entered.filter(F.col("entered_at") > F.col("uploaded_at")).select(
        "sheet_id", "row_no", "file_id", "uploaded_at", "entered_at",
        F.floor(late / F.lit(MICROS_PER_SECOND)).cast("long").alias("late_seconds"))


def upload_volume_daily(uploads: DataFrame, batches: DataFrame, status: DataFrame) -> DataFrame:
    """Uploads, bytes and failed files per UTC day and mode."""
    u = (uploads.select("file_id", "batch_id", "n_bytes", utc_date(F.col("uploaded_at")).alias("day"))
         .join(batches.select("batch_id", "mode"), "batch_id", "left")
         .join(status.select("file_id", "status"), "file_id", "left"))
    return u.groupBy("day", "mode").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_bytes").alias("n_bytes"),
        F.sum((F.col("status") == "error").cast("long")).alias("n_error"))


def label_domains(points: DataFrame, totals: DataFrame) -> DataFrame:
    """Sorted distinct report labels of each sheet: hits of cover sheets, species of density sheets."""
    labels = (points.select("sheet_id", F.col("hit").alias("label"), F.lit("hit").alias("kind")).distinct()
              .unionByName(totals.select("sheet_id", F.col("species").alias("label"),
                                         F.lit("species").alias("kind")).distinct()))
    w = Window.partitionBy("sheet_id").orderBy("label")
    return labels.select("sheet_id", "label", "kind", F.row_number().over(w).cast("long").alias("rank"))


def entry_sessions(entered: DataFrame, gap_seconds: int = 1800, n_ranges: int | None = None) -> DataFrame:
    """Data-entry sessions of each sheet, split where the gap exceeds ``gap_seconds``.

    ``entered`` has distinct (sheet_id, row_no) with non-NULL entered_at.
    Rows are range-partitioned on (sheet_id, time, row_no), so even one
    sheet's busiest hour spreads over many tasks; each range is a bucket.
    Inside a bucket a window finds each row's predecessor; across bucket
    edges the predecessor comes from a per-bucket summary (the previous
    bucket's last time for the same sheet). No sheet is ever sorted in one
    task, however many rows it has.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    t = entered.select("sheet_id", "row_no", epoch_micros(F.col("entered_at")).alias("t"))
    n = n_ranges or int(entered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    t = t.repartitionByRange(n, "sheet_id", "t", "row_no").withColumn("bucket", F.spark_partition_id())
    t = checkpointed(t, entered.sparkSession)  # all branches below must see the same buckets
    in_bucket = Window.partitionBy("sheet_id", "bucket").orderBy("t", "row_no")
    t = t.withColumn("prev", F.lag("t").over(in_bucket))
    buckets = t.groupBy("sheet_id", "bucket").agg(F.max("t").alias("b_max"))
    by_bucket = Window.partitionBy("sheet_id").orderBy("bucket")
    buckets = buckets.withColumn("prev_bucket_max", F.lag("b_max").over(by_bucket))
    t = t.join(buckets.select("sheet_id", "bucket", "prev_bucket_max"), ["sheet_id", "bucket"])
    prev = F.coalesce(F.col("prev"), F.col("prev_bucket_max"))
    t = t.withColumn("start", prev.isNull() | ((F.col("t") - prev) > gap))
    # The last session start at or before each row: inside the bucket, else carried from earlier buckets.
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn("own_start", F.max(F.when(F.col("start"), F.col("t"))).over(upto))
    last_start = t.groupBy("sheet_id", "bucket").agg(F.max(F.when(F.col("start"), F.col("t"))).alias("b_last"))
    carried = Window.partitionBy("sheet_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last_start = last_start.withColumn("carry", F.max("b_last").over(carried))
    t = t.join(last_start.select("sheet_id", "bucket", "carry"), ["sheet_id", "bucket"])
    t = t.withColumn("session", F.coalesce(F.col("own_start"), F.col("carry")))
    s = t.groupBy("sheet_id", "session").agg(F.max("t").alias("end"), F.count(F.lit(1)).alias("n_rows"))
    return s.select("sheet_id", from_epoch_micros(F.col("session")).alias("session_start"),
                    from_epoch_micros(F.col("end")).alias("session_end"), "n_rows")


def approx_distinct_codes(points: DataFrame, year: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct hits per year stamp and plot code, from mergeable HLL sketches.

    Sketches are built per (sheet, plot), joined to the sheet's year and
    merged; below a few hundred codes a sketch holds exact coupons.
    """
    per = points.groupBy("sheet_id", "plot").agg(F.count(F.lit(1)).alias("n"),
                                                 F.hll_sketch_agg("hit", lg_k).alias("sk"))
    r = per.join(year, "sheet_id").groupBy("year", "plot").agg(
        F.sum("n").alias("n_points"), F.hll_union_agg("sk").alias("sk"))
    return r.select("year", "plot", "n_points", F.hll_sketch_estimate("sk").cast("double").alias("distinct_est"))


def approx_row_total_quantiles(totals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of row totals per species in one pass (rank error 1/accuracy)."""
    q = F.percentile_approx("row_total", [0.5, 0.9], accuracy)
    return totals.groupBy("species").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q")).select(
        "species", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def heavy_hitter_codes(points: DataFrame, share: float = 0.01) -> DataFrame:
    """Hit codes with at least ``share`` of all points, with their counts.

    Counts are exact: a map-side partial count per task, then one row per
    code; the threshold compares against the total as a scalar subquery.
    """
    per = points.groupBy("hit").agg(F.count(F.lit(1)).alias("est_points"))
    total = points.agg(F.count(F.lit(1))).scalar()
    return per.filter(F.col("est_points") >= F.lit(share) * total)


def audit_sample(points: DataFrame, rate: float = 0.01, seed: int = 20240601) -> DataFrame:
    """A reproducible Bernoulli sample of points, decided by (seed, sheet_id, row_no) only."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("sheet_id"), F.col("row_no")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return points.filter(u < rate)
