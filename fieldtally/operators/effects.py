"""What fire and rodents do to the cover of each hit, from blocks where all treatments were sampled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.design import DEFAULT_DESIGN, Design

EFFECTS = {"fire": ("fire_effect", "fire_se"), "rodents": ("rodent_effect", "rodent_se"), "interaction": ("interaction", "interaction_se")}
DECIMALS = 9


def _contrasts(design: Design) -> dict[str, Column]:
    """The factor of a plot's share in each contrast: half the difference of burned and unburned plots, and so on."""
    fire = F.when(design.fire_of(F.col("plot")) == "Burned", 1.0).otherwise(-1.0)
    rodents = F.when(design.rodents_of(F.col("plot")) == "Present", 1.0).otherwise(-1.0)
    return {"fire": fire / 2, "rodents": rodents / 2, "interaction": fire * rodents}


def treatment_effects(reports: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Mean effects per stamp and label, with their standard errors over blocks.

    ``reports`` has the shares of cover reports: output_name_base, stamp, block, plot, label, value. A block counts
    if every plot has points, whether it has the label or not (then its contrasts are 0), so treatments are
    compared within blocks and not between different places. Standard errors are NULL for a single block.
    """
    block, of = ["output_name_base", "stamp", "block"], ["stamp", "label"]
    keyed = reports.withColumn("stamp", F.struct("stamp"))  # so that a missing stamp is a group like others
    sampled = keyed.filter("value > 0").groupBy(*block).agg(F.countDistinct("plot").alias("plots")).filter(F.col("plots") == len(design.plots))
    n_blocks = sampled.groupBy("stamp").agg(F.count("*").alias("n_blocks"))
    each = keyed.filter("value > 0").join(sampled.select(*block), block).groupBy(*block, "label").agg(
        *[F.sum(F.col("value") * factor).alias(name) for name, factor in _contrasts(design).items()])
    means = each.groupBy(*of).agg(F.count("*").alias("n_with"), *[F.sum(name).alias(f"sum_{name}") for name in EFFECTS]).join(
        n_blocks, "stamp").select(*of, "n_with", "n_blocks", *[(F.col(f"sum_{name}") / F.col("n_blocks")).alias(f"mean_{name}") for name in EFFECTS])
    # Squares are taken of what is left after the mean, as differences of large sums would drown small errors.
    spread = each.join(means, of).groupBy(*of, "n_with", "n_blocks", *[f"mean_{name}" for name in EFFECTS]).agg(
        *[F.sum((F.col(name) - F.col(f"mean_{name}")) ** 2).alias(f"squares_{name}") for name in EFFECTS])
    n, results = F.col("n_blocks"), []
    for name, (effect, error) in EFFECTS.items():
        squares = F.col(f"squares_{name}") + (n - F.col("n_with")) * F.col(f"mean_{name}") ** 2
        results += [F.round(f"mean_{name}", DECIMALS).alias(effect),
                    F.when(n > 1, F.round(F.sqrt(squares / F.greatest(n - 1, F.lit(1)) / n), DECIMALS)).alias(error)]
    return spread.select("stamp.stamp", "label", "n_blocks", *results)
