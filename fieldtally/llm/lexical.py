"""Ranked lexical search of a set of items over all documents, by a dual-tree search.

Documents and items are vectors over the items' terms: a document's coordinates say how much each
term counts in it, an item's are the weights of its terms, and the score is their product. Both get a
tree whose nodes hold the largest coordinates below them, so the product of two nodes is a bound on
every score between them. A pair of nodes is left out with all that lies below it once its bound is
under the weakest k-th score that the node's items have so far; what is left is scored exactly.

The documents are read twice, for the statistics and for the search, and never moved. Items are taken
in blocks of a bounded number of terms, each sent to all tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Everything in ASCII but digits and letters separates terms; A-Z are lower-cased; other bytes stay as they are.
SEPARATORS = [c for c in range(0x80) if not chr(c).isalnum()]
FOLD = bytes(0x20 if c in SEPARATORS else ord(chr(c).lower()) if c < 0x80 else c for c in range(256))
# Bytes of a text that are cut into terms at once.
RUN_BYTES = 1 << 20
# Distinct terms of a block of items, unless one item has more: the length of all vectors.
BLOCK_TERMS = 20_000
# Documents under one root, and in each leaf.
TREE_ROWS, LEAF_ROWS = 512, 16
NO_ID = (1 << 63) - 1  # stands for a null doc_id and comes last


def terms_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, run by run; a null text has none."""
    folded, start = (text or b"").translate(FOLD), 0
    while start < len(folded):
        end = folded.find(b" ", start + RUN_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def _count(text: bytes | None, numbers: dict[bytes, int]) -> tuple[int, Counter]:
    """How many terms a text has, and how often each of the numbered ones occurs."""
    n, found = 0, Counter()
    for terms in terms_of(text):
        n += len(terms)
        found.update(map(numbers.get, terms))
    found.pop(None, None)
    return n, found


def _batches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    return (t.as_buffer().to_pybytes() if t.is_valid else None for t in batch.column(1))


def _statistics(docs: DataFrame, numbers: dict[bytes, int]) -> dict[int, int]:
    """Documents that hold each numbered term; under -1 those with any term, under -2 all terms with repeats."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = Counter()
        for batch in batches:
            for text in _texts(batch):
                n, found = _count(text, numbers)
                holding.update(found.keys())
                holding.update({-1: int(n > 0), -2: n})
        yield pa.RecordBatch.from_arrays([pa.array(holding.keys(), pa.int64()), pa.array(holding.values(), pa.int64())], ["term", "n"])
    totals = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"]: r["n"] for r in totals.collect()}  # as many rows as a block has terms


def _levels(leaves: np.ndarray) -> list[np.ndarray]:
    """The nodes of a binary tree from its root to its leaves, each with the maxima of its children."""
    size = 1 << (len(leaves) - 1).bit_length()
    levels = [np.concatenate([leaves, np.zeros((size - len(leaves), leaves.shape[1]), leaves.dtype)])]
    while len(levels[0]) > 1:
        levels.insert(0, np.maximum(levels[0][::2], levels[0][1::2]))
    return levels


class DualTree:
    """The best documents of every item among those seen so far."""

    def __init__(self, weights: np.ndarray, k: int):
        """weights: a row for each item, a column for each term."""
        self.weights, self.k, self.levels = weights, k, _levels(weights)
        self.best = [np.zeros(0, np.int64)] * 3  # item, score, document
        self.weakest = np.ones(len(self.levels[-1]), weights.dtype)  # only scores above 0 count
        self.weakest[len(weights):] = 1 << 62  # no items

    def add(self, doc_ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search a batch of documents, given in an order in which neighbours are alike."""
        fill = -len(vectors) % LEAF_ROWS
        leaves = np.concatenate([vectors, np.zeros((fill, vectors.shape[1]), vectors.dtype)]).reshape(-1, LEAF_ROWS, vectors.shape[1])
        below, found = _levels(leaves.max(axis=1)), [self.best]
        alive = np.ones((1, 1), bool)
        for step in range(max(len(self.levels), len(below))):
            items, docs = (levels[min(step, len(levels) - 1)] for levels in (self.levels, below))
            alive = alive.repeat(len(items) // alive.shape[0], axis=0).repeat(len(docs) // alive.shape[1], axis=1)
            weakest = self.weakest.reshape(len(items), -1).min(axis=1)
            some, any_ = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
            alive[np.ix_(some, any_)] &= items[some] @ docs[any_].T >= weakest[some, None]
        for leaf in np.flatnonzero(alive.any(axis=0)):
            items = np.flatnonzero(alive[:, leaf])
            scores = self.weights[items] @ leaves[leaf].T
            item, row = np.nonzero(scores >= self.weakest[items, None])
            found.append([items[item], scores[item, row].astype(np.int64), doc_ids[leaf * LEAF_ROWS + row]])
        item, score, doc = map(np.concatenate, zip(*found))
        order = np.lexsort([doc, -score, item])
        item, score, doc = item[order], score[order], doc[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.best = [a[place < self.k] for a in (item, score, doc)]
        last = place == self.k - 1
        self.weakest[item[last]] = score[last]


def _search_block(docs: DataFrame, items: list[tuple[int | None, set[bytes]]], k: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents of each item in every task."""
    terms = sorted(set().union(*(own for _, own in items)))
    holding = _statistics(docs, {t: i for i, t in enumerate(terms)})
    n_docs, n_terms = holding.get(-1, 0), holding.get(-2, 0)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i, t in enumerate(terms)}
    # The rarest terms come first, so that documents can be put next to those that share their rarest term.
    numbers = {t: i for i, t in enumerate(sorted(terms, key=lambda t: (-weight[t], t)))}
    # A term counts up to a million times its weight. Doubles are exact, and faster, while all sums stay below 2**53.
    kind = np.float64 if sum(weight.values()) * 10**6 < 2**53 else np.int64
    ids = [item_id for item_id, _ in items]
    own_terms = [sorted(numbers[t] for t in own) for _, own in items]
    of_term = np.array([weight[t] for t in numbers], kind)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((len(ids), len(numbers)), kind)
        for row, own in zip(weights, own_terms):
            row[own] = of_term[own]
        tree, waiting = DualTree(weights, k), []

        def flush():
            waiting.sort(key=lambda w: w[1].min(initial=len(numbers)))
            vectors = np.zeros((len(waiting), len(numbers)), kind)
            for row, (_, own, parts) in zip(vectors, waiting):
                row[own] = parts
            tree.add(np.array([w[0] for w in waiting], np.int64), vectors)
            waiting.clear()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), _texts(batch)):
                n, found = _count(text, numbers)
                if found:
                    length = 10 + 90 * n * n_docs // n_terms
                    own, tf = np.fromiter(found.keys(), np.int64), np.fromiter(found.values(), np.int64)
                    waiting.append((NO_ID if doc_id is None else doc_id, own, 10**9 * tf // (1000 * tf + 8 * length)))
                    if len(waiting) == TREE_ROWS:
                        flush()
        if waiting:
            flush()
        item, score, doc = tree.best
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[i] for i in item], pa.int64()), pa.array(doc, pa.int64(), mask=doc == NO_ID), pa.array(score)],
            ["item_id", "doc_id", "score"])
    return docs.mapInArrow(search, "item_id long, doc_id long, score long")


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int | None, set[bytes]]]]:
    """The items with their terms, in blocks of at most ``BLOCK_TERMS`` distinct terms or a single item."""
    block: dict[int | None, set[bytes]] = {}
    known: set[bytes] = set()
    for item_id, text in _batches(items, id_col, text_col).orderBy("doc_id").toLocalIterator():
        own = set().union(*terms_of(bytes(text) if text is not None else None))
        if block and item_id not in block and len(known | own) > BLOCK_TERMS:
            yield list(block.items())
            block, known = {}, set()
        block[item_id] = block.get(item_id, set()) | own
        known |= own
    if known:
        yield list(block.items())


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each item with a score above 0.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are
    lower-cased. A document's score adds up, over the item's distinct terms, the term's weight (higher for
    rarer ones) times a share that grows with its occurrences and falls with the document's length. Equal
    scores rank by ascending doc_id, null last. Rows of the same item_id, null included, are one item with the
    terms of all its texts; repeated documents are ranked each on its own. Null and empty texts have no
    terms, so they find nothing and are never found. Other columns don't matter. Empty tables give an empty
    result.
    """
    rows, spark = _batches(docs, id_col, text_col), docs.sparkSession
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _item_blocks(items, item_id_col, item_text_col):
        found = found.unionByName(_search_block(rows, block, k))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def search_query(spark, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, among all documents."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
