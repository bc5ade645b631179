"""Mixing sources to target weights, into output shards that all hold the same mix.

Each source's documents are put into a random order and cut into blocks of equal numbers of words;
a source that is wanted more than once over begins again. The mix takes an exact number of blocks
from each source. A splitting tree deals them out: at each node the blocks of every source are
divided between the left and right half of the output shards by a multivariate hypergeometric
draw, as if the blocks had been shuffled all together. Each shard then gets its number of blocks
from a permutation of every source's blocks, and its documents are shuffled within the shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 20_000
SHARD_WORDS = 4_000_000
# Documents that are put in order together.
ORDERED_ROWS = 10_000
# The draw takes fewer than 1e9 blocks, so a mix of over 1e13 words has larger ones.
MAX_BLOCKS = 500_000_000
# Small tables of at most this many rows are sent to all tasks; beyond, texts are shuffled to meet them.
BROADCAST_ROWS = 500_000


def word_count(text) -> F.Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float | None = None,
                max_repeats: float = 3.0) -> dict[str | None, float]:
    """Words to take from each source: ``total`` (all words there are, if None) shared by weight.

    No source gives more than ``max_repeats`` times its size; what is above is shared again among the
    others by weight. Sources without words or weight give nothing.
    """
    rest = float(sum(sizes.values())) if total is None else float(total)
    open_, targets = {s for s in sizes if sizes[s] > 0 and weights.get(s, 0) > 0}, dict.fromkeys(sizes, 0.0)
    while open_:
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if rest * weights[s] / weight > max_repeats * sizes[s]}
        targets |= {s: max_repeats * sizes[s] for s in full} if full else {s: rest * weights[s] / weight for s in open_}
        if not full:
            break
        rest -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def shard_quotas(blocks: list[int], shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many blocks of each source a shard gets, and how many the shards before it get together.

    Walks the splitting tree from the root to the shard. Each node draws from its own seed, so every
    task finds the same tree.
    """
    here, before = np.array(blocks, np.int64), np.zeros(len(blocks), np.int64)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        first = here.sum() * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(here, int(first), method="marginals")
        if shard < middle:
            here, high = left, middle
        else:
            here, before, low = here - left, before + left, middle
    return here, before


def _permuted(rank: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The block at each place of a permutation of n blocks."""
    rng = np.random.default_rng([seed, n])
    step = next(s for s in rng.integers(1, max(n, 2), 10_000) if gcd(int(s), n) == 1)
    return (rank * int(step) + int(rng.integers(n))) % n


def _small(table: DataFrame, rows: int) -> DataFrame:
    """The table of at most so many rows, to be sent to all tasks if that is few enough."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def mix_sources(docs: DataFrame, weights, total: float | None = None, max_repeats: float = 3.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, untaken: bool = False) -> DataFrame:
    """The mix: a row for each document and time it is taken, with all columns of ``docs``.

    ``weights`` maps sources to weights, or is a function of the list of sources, by code point and
    null last, that returns such a map. A struct column ``mix`` is added (and replaces one of that
    name): ``size`` (the document's words), ``source_size`` and ``target`` (its source's words, and
    those wanted), ``words`` taken this time (fewer than ``size`` for at most one document of each
    source, where the target ends), ``copy`` from 0, ``shard``, and ``place``, a random order within
    the shard (see ``shuffled``). A null text counts as empty; documents without words are never taken.
    Documents that aren't taken come along once, with 0 words and no shard, if ``untaken`` is set. The
    same rows give the same mix at each run. An empty table gives an empty mix.
    """
    spark = docs.sparkSession
    part_count = docs.count() // ORDERED_ROWS + 1
    text, source = docs[text_col], docs[source_col]
    order = F.xxhash64(F.lit(seed), docs[id_col], F.when(docs[id_col].isNull(), text))
    # Under names of their own, the caller's columns can't clash, and Spark drops those that nobody reads.
    own = {f"_own_{i}": c for i, c in enumerate(docs.columns) if c != "mix"}
    rows = docs.select(*[docs[c].alias(name) for name, c in own.items()], source.alias("source"),
                       word_count(text).alias("size"), order.alias("order"),
                       F.pmod(F.shiftright(order, 20), F.lit(part_count)).alias("part"))
    part_sizes = checkpointed(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")), spark)
    sizes = {r["source"]: r["n"] for r in part_sizes.groupBy("source").agg(F.sum("part_size").alias("n")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = mix_targets(sizes, weights(names) if callable(weights) else weights, total, max_repeats)
    block_words = max(block_words, int(sum(targets.values())) // MAX_BLOCKS)
    blocks = [int(np.ceil(targets[s] / block_words)) for s in names]
    shards = max(1, round(sum(targets.values()) / shard_words))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for shard in pdf["id"]:
                for s, (n, before) in enumerate(zip(*shard_quotas(blocks, shards, shard, seed))):
                    if n:
                        own = _permuted(np.arange(before, before + n), blocks[s], seed + s)
                        yield pd.DataFrame({"source_no": s, "block": own, "shard": shard})
    dealt = _small(spark.range(shards).mapInPandas(deal, "source_no int, block long, shard long"), sum(blocks))
    of_source = spark.createDataFrame(
        [(i, s, int(sizes[s]), float(targets[s])) for i, s in enumerate(names)],
        "source_no int, name string, source_size long, target double")
    begins = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_begins = part_sizes.withColumn("part_begin", F.coalesce(F.sum("part_size").over(begins), F.lit(0))).join(
        F.broadcast(of_source), F.col("source").eqNullSafe(F.col("name"))).select(
        "source_no", "source_size", "target", F.col("part").alias("of_part"), "part_begin",
        F.col("source").alias("of_source"))
    before = Window.partitionBy("of_source", "of_part").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(_small(part_begins, part_count * len(names)), F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part")))
    begin = F.col("part_begin") + F.coalesce(F.sum("size").over(before), F.lit(0))
    wanted = F.round("target").cast("long")
    times = F.when(F.col("size") > 0, F.ceil((wanted - F.col("begin")) / F.col("source_size"))).otherwise(0).cast("int")
    taken = placed.withColumn("begin", begin).withColumn("times", times).filter(
        F.lit(True) if untaken else F.col("times") > 0).withColumn(
        "copy", F.explode_outer(F.when(F.col("times") > 0, F.sequence(F.lit(0), F.col("times") - 1)))).withColumn(
        "at", F.col("begin") + F.col("copy") * F.col("source_size"))
    taken = taken.withColumn("words", F.when(F.col("copy").isNull(), 0).otherwise(F.least("size", wanted - F.col("at")))).withColumn(
        "block", F.floor(F.col("at") / block_words))
    return taken.join(dealt, ["source_no", "block"], "left").select(
        *[F.col(name).alias(c) for name, c in own.items()], F.struct("size", "source_size", "target", "words", "copy", "shard",
                          F.xxhash64(F.lit(seed + 1), "order", "copy").alias("place")).alias("mix"))


def shuffled(mix: DataFrame) -> DataFrame:
    """The mix in its order of training: shard by shard, and shuffled within each."""
    return mix.repartition("mix.shard").sortWithinPartitions("mix.shard", "mix.place")


def five_two_one(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 5, 2, 1, 5, 2, 1, ... for sources in their order."""
    return {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(sources)}


def mix_sources_query(spark, folder: str) -> DataFrame:
    """How many words of each document a mix of all documents takes, with as many words in total, and for which shards."""
    mix = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), five_two_one, untaken=True)
    return mix.groupBy("doc_id", "mix.size", "mix.source_size", "mix.target").agg(
        F.sum("mix.words").alias("taken"), F.sort_array(F.collect_set("mix.shard")).alias("shards"))  # a shard for each time
