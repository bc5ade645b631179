"""Toxic documents, found by a chain of linear classifiers.

The chain predicts one category after another, and each model sees the probabilities of the
categories before it beside the text's words. While training, those come from models that did not see
the document (out-of-fold), so that later models learn how far they can be trusted.

Spark turns whole texts into sets of hashed words. The models are logistic regressions, trained on a
bounded number of labelled documents, and small enough to go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents that are trained on, at most: those with the smallest hashes of their ids.
MAX_LABELLED = 10_000
WORDS = 1 << 16
# Words of fewer labelled documents count nothing.
MIN_DOCS = 10
FOLDS = 3
STEPS, RATE, SHRINK = 120, 0.1, 1e-4


@dataclass
class WordSets:
    """The hashed words of some documents: ``words[i]`` belongs to document ``doc[i]``."""
    n: int
    doc: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array) -> "WordSets":
        sizes = np.diff(lists.offsets.to_numpy())
        return cls(len(lists), np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy())

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.doc, weights[self.words], self.n)


@dataclass
class Logistic:
    """A logistic regression on words and on the probabilities of earlier categories."""
    words: np.ndarray
    earlier: np.ndarray
    base: float

    def predict(self, sets: WordSets, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(sets.sums(self.words) + earlier @ self.earlier + self.base, -30, 30)))

    @classmethod
    def fit(cls, sets: WordSets, earlier: np.ndarray, label: np.ndarray, rows: np.ndarray) -> "Logistic":
        """Train on the documents that ``rows`` marks, by gradient steps of adapted size (Adam)."""
        k = earlier.shape[1]
        used = rows[sets.doc] & (np.bincount(sets.words, minlength=WORDS) >= MIN_DOCS)[sets.words]
        own = WordSets(sets.n, sets.doc[used], sets.words[used])
        x, mean, square = (np.zeros(WORDS + k + 1) for _ in range(3))
        for step in range(1, STEPS + 1):
            model = cls(x[:WORDS], x[WORDS:-1], x[-1])
            error = np.where(rows, model.predict(own, earlier) - label, 0) / max(1, rows.sum())
            slope = np.concatenate([np.bincount(own.words, error[own.doc], WORDS), error @ earlier, [error.sum()]])
            slope[:-1] += SHRINK * x[:-1]
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            x = x - RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        return cls(x[:WORDS], x[WORDS:-1], float(x[-1]))


def word_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: str) -> DataFrame:
    """(doc_id, words, and the columns ``more``): the distinct lower-cased words of each whole text, hashed; null counts as empty."""
    words = F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{N}]+")
    hashed = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(WORDS)).cast("int"))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.array_distinct(hashed).alias("words"), *more)


@dataclass
class ToxicityChain:
    """A trained chain: one model for each category, in order."""
    categories: list[str]
    models: list[Logistic]

    def predict(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(doc_id, p_<category> ...) of every document, from its whole text."""
        names = ["doc_id", *[f"p_{c}" for c in self.categories]]
        models = self.models

        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = WordSets.of(batch.column(1))
                found = np.zeros((sets.n, 0))
                for model in models:
                    found = np.column_stack([found, model.predict(sets, found)])
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(p) for p in found.T)], names)
        return word_sets(docs, id_col, text_col).mapInArrow(judge, ", ".join(
            f"`{n}` {'double' if i else 'long'}" for i, n in enumerate(names)))


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text",
                max_labelled: int = MAX_LABELLED) -> ToxicityChain:
    """Train on labelled documents; ``labels`` has the id and a 0/1 column for each category.

    Rows with a null id or label are left out, and one row of each id is used. At most ``max_labelled``
    documents are trained on. Without any, every probability is 0.5.
    """
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), *[F.col(c).cast("double").alias(f"is_{i}") for i, c in enumerate(categories)]
                          ).dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    chosen = word_sets(texts.join(F.broadcast(known), "doc_id"), "doc_id", "text", *[f"is_{i}" for i in range(len(categories))])
    rows = chosen.toArrow().sort_by("doc_id")
    sets = WordSets.of(rows["words"].combine_chunks())
    fold = rows["doc_id"].to_numpy() % FOLDS
    earlier, models = np.zeros((sets.n, 0)), []
    for i in range(len(categories)):
        label = rows[f"is_{i}"].to_numpy()
        models.append(Logistic.fit(sets, earlier, label, np.ones(sets.n, bool)))
        if i + 1 < len(categories):
            unseen = np.zeros(sets.n)
            for k in range(FOLDS):
                unseen[fold == k] = Logistic.fit(sets, earlier, label, fold != k).predict(sets, earlier)[fold == k]
            earlier = np.column_stack([earlier, unseen])
    return ToxicityChain(categories, models)


def toxicity_query(spark, folder: str) -> DataFrame:
    """Judge all documents: the probability that each is low in quality and then that it is toxic, and a verdict."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = train_chain(docs, labels, ["low_quality", "toxic"])
    return chain.predict(docs).withColumn("toxic", F.col("p_toxic") >= 0.5)
