"""Near-duplicate documents by SimHash: texts whose 64-bit fingerprints differ in a few bits.

Fingerprints that differ in at most r bits agree in at least s of r + s bands of bits, so they meet
in a shard: all fingerprints that agree in the same s bands. In each shard the fingerprints grow a
BK-tree, in which a node's children are keyed by their distance to it, and a search for everything
within r bits of a fingerprint follows only the edges within r of its distance to the node. A tree
goes to the tasks that search it, not to all executors, since all trees together grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.components import connected_components, merge_labels
from fieldtally.session import checkpointed

# A shard with more fingerprints is searched in blocks of about this many, two at a time.
BLOCK = 8192
# Unrelated fingerprints that share a shard: more shared bands are asked for beyond this many.
SHARD = 1000
ROWS_PER_TASK = 50_000
# Pairs of a fingerprint and a tree node that are looked at together.
FRONTIER = 2_000_000


def simhash(text: bytes | None, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles, A-Z lower-cased, repeats included.

    Words are separated by ASCII white space. A text with fewer words than ``shingle`` is one
    shingle; a null text or one without words gives 0. A bit is 1 if it is set in over half the
    shingles' XXH64 hashes (seed 42).
    """
    import xxhash
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    h, spans = xxhash.xxh64_intdigest, zip(starts, ends[min(shingle, len(words)) - 1:])
    hashes = np.fromiter((h(joined[a:b], 42) for a, b in spans), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i:i + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """(doc_id, bits): the SimHash of each whole text as a signed 64-bit number."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((simhash(t.as_buffer().to_pybytes() if t.is_valid else None, shingle)
                                for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")
                       ).mapInArrow(of_batches, "doc_id long, bits long")


class BKForest:
    """One BK-tree for each group of fingerprints, grown level by level for all groups at once."""

    def __init__(self, prints: np.ndarray, rows: np.ndarray, group: np.ndarray):
        """rows: the rows of ``prints`` to put into the trees of their groups; group: each row's."""
        self.prints = prints
        found, first = np.unique(group[rows], return_index=True)
        self.roots = np.full(group.max(initial=-1) + 1, -1)
        self.roots[found] = rows[first]
        node, keys, children = self.roots[group], [], []
        waiting = np.delete(rows, first)
        while len(waiting):
            key = node[waiting] * 65 + self.distance(waiting, node[waiting])
            own, first, which = np.unique(key, return_index=True, return_inverse=True)
            keys.append(own)
            children.append(waiting[first])
            node[waiting] = waiting[first][which]
            waiting = np.delete(waiting, first)
        keys, children = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (keys, children))
        order = np.argsort(keys)
        self.keys, self.children = keys[order], children[order]

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.prints[a] ^ self.prints[b]).astype(np.int64)

    def search(self, rows: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of (row, tree row) pairs at most ``radius`` bits apart, in their group's tree."""
        node = self.roots[group[rows]]
        rows, node = rows[node >= 0], node[node >= 0]
        while len(rows):
            d = self.distance(rows, node)
            yield rows[d <= radius], node[d <= radius]
            low = np.searchsorted(self.keys, node * 65 + np.maximum(d - radius, 0))
            n = np.searchsorted(self.keys, node * 65 + np.minimum(d + radius, 64), "right") - low
            rows = np.repeat(rows, n)
            node = self.children[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]


def _links_in_shards(radius: int):
    def links(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bits", ignore_index=True)
        prints = pdf["bits"].to_numpy().view(np.uint64)
        group = pdf.groupby(["shard", "i", "j"], sort=False).ngroup().to_numpy()
        in_tree, asks = (np.flatnonzero((pdf["block"] == pdf[c]).to_numpy()) for c in "ij")
        forest = BKForest(prints, in_tree, group)
        labels = np.arange(len(pdf))
        sizes = np.bincount(group[in_tree], minlength=group.max() + 1)
        part = np.cumsum(sizes[group[asks]]) // FRONTIER
        for rows in np.split(asks, np.flatnonzero(np.diff(part)) + 1):
            for a, b in forest.search(rows, group, radius):
                merge_labels(labels, a, b)
        linked = np.flatnonzero(labels != np.arange(len(pdf)))
        bits = pdf["bits"].to_numpy()
        return pd.DataFrame({"a": bits[linked], "b": bits[labels[linked]]}).drop_duplicates()
    return links


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column bits) just as all pairs within ``radius`` do.

    Within a shard one link for each fingerprint is enough to hold its group together.
    """
    n, shared = prints.count(), 1
    while n > SHARD * 2 ** (64 * shared / (radius + shared)) and shared < 8:
        shared += 1
    edges = np.linspace(0, 64, radius + shared + 1).astype(int)
    bands = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(bands, shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = prints.select("bits", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("shard"))
    sizes = shards.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).filter("blocks > 1")
    placed = shards.join(sizes, "shard", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "block", F.pmod(F.xxhash64("bits"), "blocks").cast("int"))
    pairs = placed.select("bits", "shard", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
                          ).select("bits", "shard", "block", F.least("block", "other").alias("i"),
                                   F.greatest("block", "other").alias("j"))
    tasks = n * len(masks) // ROWS_PER_TASK + 1
    return pairs.groupBy(F.pmod(F.xxhash64("shard", "i", "j"), F.lit(tasks)).alias("task")).applyInPandas(
        _links_in_shards(radius), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    radius: int = 4) -> DataFrame:
    """(doc_id, bits, component_id) of every row: documents linked by near-equal fingerprints.

    Two documents link if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest id that links lead to, the document's own included. Documents
    without words, null texts included, have fingerprint 0 and so link with each other. Other
    columns don't matter. An empty table gives an empty result.
    """
    prints = checkpointed(fingerprints(docs, id_col, text_col, shingle), docs.sparkSession)
    distinct = checkpointed(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), docs.sparkSession)
    groups = connected_components(near_links(distinct.select("bits"), radius)).withColumnRenamed("vertex", "bits")
    first = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = first.join(smallest, "component").select("bits", "component_id")
    return prints.join(ids, "bits").select("doc_id", "bits", "component_id")


def near_duplicates_query(spark, folder: str) -> DataFrame:
    """Group the near-duplicates among all documents, by fingerprints of four-word shingles."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
