"""Near-duplicate vectors: an exact range join in the metric space of unit vectors.

A cosine of at least c means a distance of at most r = sqrt(2 - 2c) between unit vectors. Pivots
split the space into cells: a vector's home is the cell of its nearest pivot. By the triangle
inequality, a vector within r of some vector at home in another cell is at most 2r farther from that
cell's pivot than from its own, so it is copied to exactly those cells, and each cell is joined by
itself. How many cells that is depends on the data: vectors far from all pivots go to most of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from fieldtally.llm.components import connected_components, merge_labels
from fieldtally.session import checkpointed

# Vectors for each pivot, of which a label has two or more; and the most pivots, as they are sent to every task.
CELL = 20_000
MAX_PIVOTS = 4000
# Cells are joined in blocks of about this many vectors, two at a time.
BLOCK = 4096


def unit(vectors) -> np.ndarray:
    """Rows of equal length scaled to length 1, in double precision, safe from overflow."""
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _assign_cells(pivots: dict[tuple, np.ndarray], radius: float):
    """Give each vector a row for its home cell and for every cell that may need it."""
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for (label, size), rows in pdf.groupby(["label", "size"], sort=False):
                near = pivots.get((label, size), np.zeros((1, size)))
                distance = np.sqrt(np.maximum(0, 2 - 2 * unit(rows["vector"]) @ near.T))
                home = distance.argmin(axis=1)
                row, cell = np.nonzero(distance <= distance.min(axis=1, keepdims=True) + 2 * radius + 1e-9)
                out = rows.iloc[row]
                yield out.assign(cell=cell.astype(np.int32), home=home[row] == cell)
    return assign


def _join_block(cosine: float):
    def join(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id", ignore_index=True)
        x, copies, ids = unit(pdf["vector"]), pdf["copies"].to_numpy(), pdf["id"].to_numpy()
        asks = np.flatnonzero((pdf["home"] & (pdf["block"] == pdf["i"])).to_numpy())
        others = np.flatnonzero((pdf["block"] == pdf["j"]).to_numpy())
        n_links, labels = np.zeros(len(pdf), np.int64), np.arange(len(pdf))
        for start in range(0, len(asks), 512):
            rows = asks[start:start + 512]
            a, b = np.nonzero(x[rows] @ x[others].T >= cosine)
            a, b = rows[a], others[b]
            a, b = a[a != b], b[a != b]
            np.add.at(n_links, a, copies[b])
            merge_labels(labels, a, b)
        found = np.flatnonzero((n_links > 0) | (labels != np.arange(len(pdf))))
        return pd.DataFrame({"id": ids[found], "n_links": n_links[found], "near": ids[labels[found]]})
    return join


def _choose_pivots(distinct: DataFrame) -> dict[tuple, np.ndarray]:
    """Pivots of each label and length, by its share of all vectors: the vector of the smallest id in each of some hash buckets.

    With very many labels only the largest have pivots, and each other one is a cell of its own.
    """
    key = ["label", "size"]
    sizes = distinct.groupBy(*key).agg(F.count("*").alias("n"))
    total = distinct.count()
    share = F.least(F.ceil(F.col("n") / CELL), F.floor(F.col("n") / max(total, 1) * MAX_PIVOTS / 2))
    wanted = sizes.orderBy(F.desc("n"), *key).limit(MAX_PIVOTS // 4).select(*key, F.greatest(share, F.lit(2)).alias("pivots"))
    chosen = distinct.join(F.broadcast(wanted), key).groupBy(*key, F.pmod(F.xxhash64("id"), "pivots")).agg(F.min("id").alias("id"))
    pivots: dict[tuple, list] = {}
    for p in distinct.join(F.broadcast(chosen), [*key, "id"], "left_semi").orderBy("id").collect():
        pivots.setdefault((p["label"], p["size"]), []).append(p["vector"])
    return {k: unit(p) for k, p in pivots.items()}


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors``.

    Vectors link if their labels are equal, their lengths too, and their cosine in double precision
    is at least ``cosine`` (above 0). ``n_links`` counts the other vectors linked directly;
    ``component_id`` is the smallest id that links lead to, the vector's own included; ``kept``
    marks the vector with that id. A null label, and a vector that is null, empty or all zero or
    holds a null, NaN or infinite component, links with nothing. Equal vectors are compared once
    and counted with their number. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    v = F.col("vector")
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))) & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.col(label_col).alias("label"))
    distinct = checkpointed(rows.filter(usable).groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn("size", F.size("vector")), spark)
    radius = float(np.sqrt(2 - 2 * cosine))
    cells = distinct.mapInPandas(_assign_cells(_choose_pivots(distinct), radius),
                                 StructType([*distinct.schema.fields, StructField("cell", IntegerType()),
                                             StructField("home", BooleanType())]))
    cells = checkpointed(cells, spark)
    key = ["label", "size", "cell"]
    sizes = cells.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = cells.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    # Block i asks, block j answers: a row goes to its own block's pairs on either side.
    own, every = F.col("block"), F.sequence(F.lit(0), F.col("blocks") - 1)
    sides = F.array_union(F.transform(every, lambda j: F.struct(own.alias("i"), j.alias("j"))),
                          F.transform(every, lambda i: F.struct(i.alias("i"), own.alias("j"))))
    found = checkpointed(placed.select("*", F.inline(sides)).groupBy(*key, "i", "j").applyInPandas(
        _join_block(cosine), "id long, n_links long, near long"), spark)
    counts = found.groupBy("id").agg(F.sum("n_links").alias("linked"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    classes = (distinct.join(counts, "id", "left").join(groups.withColumnRenamed("vertex", "id"), "id", "left")
               .select("label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def near_vectors_query(spark, folder: str) -> DataFrame:
    """Link the near-duplicates among all vectors of equal labels."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
