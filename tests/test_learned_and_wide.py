"""Held-out accuracy of the classifiers, and the wide layouts' agreement with the long reports."""

import os

from pyspark.sql import functions as F
from fieldtally.plans import queries


def test_sheet_mode_classifier_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    ws = queries.workspace(spark, folder)
    pred = queries.sheet_mode_classifier(spark, folder)
    assert pred.count() == ws.chosen.count()
    labels = ws.plan.filter(F.col("missing").isNull()).select("sheet_id", "mode")
    held = pred.join(labels, "sheet_id").filter(F.pmod("sheet_id", F.lit(5)) == 0)
    acc = held.agg(F.avg((F.col("predicted") == F.col("mode")).cast("double"))).first()[0]
    assert acc >= 0.97
    assert pred.filter((F.col("p_cover") < 0) | (F.col("p_cover") > 1)).count() == 0


def test_header_role_classifier_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    ws = queries.workspace(spark, folder)
    pred = queries.header_role_classifier(spark, folder)
    bound = (ws.roles.select("sheet_id", "pos", "role")
             .unionByName(ws.count_columns.select("sheet_id", "pos", F.lit("count").alias("role")))
             .groupBy("sheet_id", "pos").agg(F.min("role").alias("role")))
    held = pred.join(bound, ["sheet_id", "pos"]).filter(F.pmod("sheet_id", F.lit(5)) == 0)
    acc = held.agg(F.avg((F.col("predicted") == F.col("role")).cast("double"))).first()[0]
    assert acc >= 0.95
