"""Joins of row-level tables to per-sheet tables that survive a hot sheet.

A single archive sheet may hold a third of all rows. A plain shuffle join
on ``sheet_id`` would send all of them to one task. Two strategies avoid
that:

* When the per-sheet side has a proven small bound (the caller passes an
  upper bound on its rows, e.g. the number of sheets, which Parquet
  answers from file footers), it is broadcast and rows never move.
* Otherwise hot keys are found by counting rows per key; a key with more
  than ``rows_per_task`` rows is split into ``ceil(count / rows_per_task)``
  salts. Rows of a hot key get a salt from a hash of ``spread`` columns,
  and the per-sheet row is copied once per salt. At most
  ``total_rows / rows_per_task`` keys can be hot, which bounds the
  broadcast list of hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast a per-sheet table when it can hold at most this many rows.
BROADCAST_MAX_ROWS = 200_000
# A key with more rows than this is split across several tasks.
ROWS_PER_TASK = 2_000_000


def hot_keys(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows, with the number of salts each needs.

    The result has at most ``rows(df) / rows_per_task`` rows. It is computed
    with a partial (map-side) aggregation, so the hot key itself never
    gathers in one task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > rows_per_task).select(
        key, F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias("_n_salts"))


def salted_join(big: DataFrame, small: DataFrame, key: str, spread: list[Column],
                hot: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small`` on ``key``, splitting hot keys across salts."""
    hot_b = F.broadcast(hot)
    big_s = big.join(hot_b, key, "left").withColumn(
        "_salt", F.when(F.col("_n_salts").isNotNull(),
                        F.pmod(F.xxhash64(*spread), F.col("_n_salts"))).otherwise(F.lit(0))
    ).drop("_n_salts")
    small_s = small.join(hot_b, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_n_salts"), F.lit(1)) - 1).cast("array<bigint>"))
    ).drop("_n_salts")
    return big_s.join(small_s, [key, "_salt"], how).drop("_salt")


def join_per_key(big: DataFrame, small: DataFrame, key: str, small_bound: int,
                 spread: list[Column], hot: DataFrame | None, how: str = "inner",
                 broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a row-level table to a per-key table, broadcasting only a proven-small side.

    ``small_bound`` must be an upper bound on the rows of ``small``.
    ``how`` is one of inner, left, left_semi, left_anti (``big`` on the left).
    """
    if small_bound <= broadcast_max_rows:
        return big.join(F.broadcast(small), key, how)
    if hot is None:
        return big.join(small, key, how)
    return salted_join(big, small, key, spread, hot, how)
