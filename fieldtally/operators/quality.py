"""Issues, the output manifest and per-file status of a batch run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.design import COVER_MODE, DENSITY_MODE


def issues_log(routing: DataFrame, plan: DataFrame, fractional: DataFrame, audit: DataFrame,
               dwarnings: DataFrame, cover_sheets_without_points: DataFrame) -> DataFrame:
    """Every error that excludes a file and every warning a processed sheet raises.

    Columns: file_id, sheet_id, severity, code, message.
    """
    files = plan.select("sheet_id", "file_id")

    def rows(df, severity, code, message, sheet=True):
        sid = F.col("sheet_id") if sheet else F.lit(None).cast("bigint")
        return df.select("file_id", sid.alias("sheet_id"), F.lit(severity).alias("severity"),
                         code.alias("code") if not isinstance(code, str) else F.lit(code).alias("code"),
                         message.alias("message"))

    bad_files = routing.filter(F.col("status") != "ok")
    file_errors = rows(bad_files, "error",
                       F.when(F.col("status") == "unsupported", F.lit("UNSUPPORTED_FORMAT"))
                       .otherwise(F.lit("UNREADABLE_FILE")),
                       F.when(F.col("status") == "unsupported",
                              F.concat(F.lit("unsupported file type: ."), F.col("ext")))
                       .otherwise(F.lit("no readable sheet")), sheet=False)
    role_errors = rows(plan.filter(F.col("missing").isNotNull()), "error", "MISSING_ROLE",
                       F.concat(F.lit("missing "), F.col("missing"), F.lit("; headers found: "), F.col("headers")))
    frac_errors = rows(fractional.join(files, "sheet_id"), "error", "FRACTIONAL_BLOCK",
                       F.concat(F.lit("fractional block value in row "), F.col("first_row_no").cast("string")))
    point_warn = rows(audit.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("n")).join(files, "sheet_id"),
                      "warning", "POINT_COUNT",
                      F.concat(F.col("n").cast("string"), F.lit(" plot(s) without the expected point count")))
    dens_warn = rows(dwarnings.filter(F.col("code") != "OK").join(files, "sheet_id"), "warning", F.col("code"),
                     F.concat(F.lit("count columns: "), F.col("n_count_columns").cast("string")))
    empty_cover = rows(cover_sheets_without_points.join(files, "sheet_id"), "warning", "NO_USABLE_ROWS",
                       F.lit("no usable points"))
    return (file_errors.unionByName(role_errors).unionByName(frac_errors).unionByName(point_warn)
            .unionByName(dens_warn).unionByName(empty_cover))


def file_errors(issues: DataFrame) -> DataFrame:
    """The one error of each failed file."""
    return issues.filter(F.col("severity") == "error").groupBy("file_id").agg(F.min("code").alias("error_code"))


def batch_status(routing: DataFrame, issues: DataFrame, manifest: DataFrame,
                 report_sizes: DataFrame) -> DataFrame:
    """One row per upload: ok or error, warnings, output name and report size."""
    errors = file_errors(issues)
    warnings = (issues.filter(F.col("severity") == "warning").groupBy("file_id")
                .agg(F.count(F.lit(1)).alias("n_warnings")))
    r = (routing.join(errors, "file_id", "left").join(warnings, "file_id", "left")
         .join(manifest.select("file_id", "output_name_base"), "file_id", "left")
         .join(report_sizes, "sheet_id", "left"))
    is_err = F.col("error_code").isNotNull()
    return r.select(
        "file_id", "batch_id", "mode", "sheet_id",
        F.when(is_err, F.lit("error")).otherwise(F.lit("ok")).alias("status"),
        "error_code", F.coalesce("n_warnings", F.lit(0)).cast("long").alias("n_warnings"),
        F.when(~is_err, F.col("output_name_base")).alias("output_name_base"),
        F.when(~is_err, F.coalesce(F.col("report_rows"), F.lit(0))).cast("long").alias("report_rows"))


def batch_summary(batches: DataFrame, status: DataFrame, used_rows: DataFrame) -> DataFrame:
    """Per batch: files processed, failed and warned, and rows used."""
    per = status.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum((F.col("status") == "ok").cast("long")).alias("n_ok"),
        F.sum((F.col("status") == "error").cast("long")).alias("n_error"),
        F.sum(((F.col("status") == "ok") & (F.col("n_warnings") > 0)).cast("long")).alias("n_warned"))
    used = used_rows.groupBy("batch_id").agg(F.sum("n").alias("n_used_rows"))
    b = batches.select("batch_id", "mode").join(per, "batch_id", "left").join(used, "batch_id", "left")
    return b.select("batch_id", "mode", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                          for c in ["n_files", "n_ok", "n_error", "n_warned", "n_used_rows"]])


def report_kind(mode) -> F.Column:
    return F.when(mode == COVER_MODE, F.lit("cover")).when(mode == DENSITY_MODE, F.lit("density"))
