"""Learning sheet modes and column roles from past uploads, with Spark ML.

Features are hashed tokens of normalized headers plus simple statistics
of the cells, built with DataFrame expressions; the models are Spark ML
logistic regressions trained on executors. Sheets with ``sheet_id % 5 = 0``
are held out from training so accuracy can be measured on them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.design import COVER_MODE, DENSITY_MODE
from fieldtally.functions.cells import is_missing, strip

HOLDOUT = 5


# Training passes over its rows about a hundred times, and each time a share of the tasks sends its sums to the driver.
TRAINING_TASKS = 16


def _header_tokens(normalized) -> F.Column:
    """Words of a normalized header, plus a digits-only marker and the whole header."""
    words = F.split(F.regexp_replace(normalized, r"[^A-Z0-9 ]", " "), " +")
    extra = F.array(F.when(normalized.rlike(r"^[0-9]+$"), F.lit("#DIGITS")).otherwise(F.lit("#TEXT")),
                    F.concat(F.lit("="), normalized))
    return F.array_compact(F.concat(F.filter(words, lambda w: w != ""), extra))


_STATS = ["num", "plot", "code4", "code1", "star", "len", "datey"]


def sheet_mode_classifier(normalized: DataFrame, chosen: DataFrame, plan: DataFrame,
                          rows: DataFrame | None = None, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Predict each chosen sheet's mode from its headers and cells.

    ``normalized`` has sheet_id, pos, normalized; ``chosen`` the chosen
    sheets; ``plan`` gives labels (batch mode of sheets passing their checks);
    ``rows`` (distinct rows of chosen sheets, as ``cell_marks``) adds per-sheet cell statistics;
    ``keep`` stores the features, which are read several times.
    Returns sheet_id, predicted, p_cover.
    """
    h = normalized.join(chosen.select("sheet_id"), "sheet_id", "left_semi").filter(F.col("normalized").isNotNull())
    tokens = h.select("sheet_id", F.explode(_header_tokens(F.col("normalized"))).alias("t")).groupBy("sheet_id") \
        .agg(F.collect_set("t").alias("tokens"))
    sheets = chosen.select("sheet_id").join(tokens, "sheet_id", "left").select(
        "sheet_id", F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"))
    labels = plan.filter(F.col("missing").isNull() & F.col("mode").isin(COVER_MODE, DENSITY_MODE)).select(
        "sheet_id", (F.col("mode") == COVER_MODE).cast("double").alias("label"))
    n_digit = h.groupBy("sheet_id").agg(
        F.sum(F.col("normalized").rlike(r"^[0-9]+$").cast("double")).alias("n_digit_headers"))
    sheets = sheets.join(n_digit, "sheet_id", "left")
    if rows is not None:
        cols = column_features(h.select("sheet_id", "pos", "normalized"), rows)
        per_sheet = cols.groupBy("sheet_id").agg(*[F.max(c).alias(c) for c in _STATS])
        sheets = sheets.join(per_sheet, "sheet_id", "left")
    numeric = ["n_digit_headers"] + (_STATS if rows is not None else [])
    data = keep(sheets.join(labels, "sheet_id", "left").fillna(0.0, subset=numeric))
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 12)
    va = VectorAssembler(inputCols=["tf", *numeric], outputCol="features")
    lr = LogisticRegression(maxIter=100, regParam=0.001)
    train = data.filter(F.col("label").isNotNull() & (F.pmod("sheet_id", F.lit(HOLDOUT)) != 0))
    model = Pipeline(stages=[tf, va, lr]).fit(train.coalesce(TRAINING_TASKS))
    pred = model.transform(data)
    p_cover = vector_to_array("probability")[1]
    return pred.select("sheet_id", F.when(p_cover >= 0.5, F.lit(COVER_MODE)).otherwise(F.lit(DENSITY_MODE)).alias("predicted"),
                       p_cover.alias("p_cover"))


_MARKS = {"num": lambda s: s.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?$"), "plot": lambda s: s.isin("BN", "BS", "UN", "US", "bn", "bs", "un", "us"),
          "code4": lambda s: s.rlike(r"^[A-Za-z]{4}$"), "code1": lambda s: s.rlike(r"^[A-Za-z]{1}$"),
          "star": lambda s: s.contains("*"), "datey": lambda s: s.rlike(r"[/-]")}


def cell_marks(rows: DataFrame) -> DataFrame:
    """What the features need of each cell, as one number: its length, then a bit for each mark (sheet_id, row_no, marks).

    So copies of rows are dropped without moving any text. A missing cell is NULL.
    """
    def mark(s):
        bits = sum((F.when(test(s), 1 << i).otherwise(0) for i, test in enumerate(_MARKS.values())), F.lit(0))
        return (F.length(s) * (1 << len(_MARKS)) + bits).cast("long")
    texts = F.transform("cells", lambda c: F.when(~is_missing(c), strip(c)))
    return rows.select("sheet_id", "row_no", F.transform(texts, mark).alias("marks"))


def column_features(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    """Per column: header tokens and statistics of its cells.

    ``rows`` has the ``cell_marks`` of distinct rows. Statistics are
    partial aggregates per (sheet, pos), so a long sheet never gathers in one task.
    """
    cells = rows.select("sheet_id", F.posexplode("marks").alias("pos", "m")).filter("m IS NOT NULL")
    bit = {name: F.col("m").bitwiseAND(1 << i) != 0 for i, name in enumerate(_MARKS)}
    stats = cells.select("sheet_id", F.col("pos").cast("int").alias("pos"), F.shiftright("m", len(_MARKS)).cast("double").alias("len"),
                         *[on.cast("double").alias(name) for name, on in bit.items()]) \
        .groupBy("sheet_id", "pos").agg(*[F.avg(c).alias(c) for c in ["num", "plot", "code4", "code1", "star", "len", "datey"]])
    return candidates.join(stats, ["sheet_id", "pos"], "left").select(
        "sheet_id", "pos", _header_tokens(F.col("normalized")).alias("tokens"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ["num", "plot", "code4", "code1", "star", "len", "datey"]])


def header_role_classifier(candidates: DataFrame, rows: DataFrame, roles: DataFrame, counts: DataFrame,
                           keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Predict the role each kept column holds from its header and cells.

    Bound columns (roles, or 'count' for count columns) are the labels;
    unbound columns have no label and aren't trained on, so the model can suggest
    a role for them. ``keep`` stores the features, which are read several times. Returns sheet_id, pos, predicted, confidence.
    """
    feats = column_features(candidates, rows)
    bound = roles.select("sheet_id", "pos", "role").unionByName(
        counts.select("sheet_id", "pos", F.lit("count").alias("role")))
    # A column bound to several roles keeps the first in role order.
    bound = bound.groupBy("sheet_id", "pos").agg(F.min("role").alias("role"))
    data = keep(feats.join(bound, ["sheet_id", "pos"], "left"))
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 12)
    va = VectorAssembler(inputCols=["tf", "num", "plot", "code4", "code1", "star", "len", "datey"], outputCol="features")
    idx = StringIndexer(inputCol="role", outputCol="label", handleInvalid="keep")
    lr = LogisticRegression(maxIter=100, regParam=0.001, family="multinomial")
    train = data.filter(F.col("role").isNotNull() & (F.pmod("sheet_id", F.lit(HOLDOUT)) != 0))
    model = Pipeline(stages=[tf, va, idx, lr]).fit(train.coalesce(TRAINING_TASKS))
    names = model.stages[2].labels
    pred = model.transform(data)
    label_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("prediction").cast("int") + 1)
    return pred.select("sheet_id", "pos", label_of.alias("predicted"),
                       F.array_max(vector_to_array("probability")).alias("confidence"))
