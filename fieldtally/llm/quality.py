"""Quality rules whose limits follow each language and source.

A rule rejects documents whose measure lies far outside what is usual among the documents of the same
language and source. What is usual comes from KLL quantile sketches, one for each language, source
and measure. Sketches merge, so a source with few documents is judged by its whole language's merged
sketch, and a language with few by that of all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.session import checkpointed

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Each measure, and the least spread that its limits allow for: symbols in a word, characters in a
# word, copied lines and repeated words in a word.
MEASURES = {
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.05),
    "word_length": ("word_chars / greatest(n_words, 1)", 0.5),
    "dup_lines": ("n_dup_lines / greatest(n_words, 1)", 0.01),
    "repeats": ("n_repeat_words / greatest(n_words, 1)", 0.02),
}
# A limit lies this many times the spread between the quartiles beyond them.
SPREADS = 5.0
MIN_DOCS = 200
SKETCH_K = 1000


def text_counts(text: str | None) -> tuple[int, ...]:
    """Counts over a whole text, in the order of ``COUNTS``; all 0 for null.

    Words lie between ASCII white space. Counted are words, their characters, symbols, lines with a
    word that equal an earlier line, and words in five-word windows that occur more than once.
    """
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    lines = Counter(line for line in text.split("\n") if line.strip(SPACES))
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        starts = np.fromiter((seen[w] > 1 for w in windows), np.int64, len(windows))
        edges = np.zeros(len(words) + 1, np.int64)
        edges[:len(windows)] += starts
        edges[WINDOW:] -= starts
        repeated = int((np.cumsum(edges[:-1]) > 0).sum())
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            sum(lines.values()) - len(lines), repeated)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.array([text_counts(t.as_py()) for t in batch.column("text")], np.int64).reshape(-1, len(COUNTS))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(c) for c in counts.T)],
                                         [*batch.schema.names[:3], *COUNTS])


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
            source_col: str = "source") -> DataFrame:
    """(doc_id, lang, source) and the ``COUNTS`` of every document, over its whole text."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(lang_col).cast("string").alias("lang"),
                       F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text")).mapInArrow(
        _count_batches, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def base_failed() -> F.Column:
    """Fewer than 10 words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def sketches(measured: DataFrame) -> DataFrame:
    """One row for each language and source: its number of documents with words, and a sketch of each measure.

    The rows of several batches of documents can be merged by ``kll_merge_agg_double``.
    """
    return measured.filter("n_words > 0").groupBy("lang", "source").agg(F.count("*").alias("n"), *[
        F.kll_sketch_agg_double(F.expr(value), F.lit(SKETCH_K)).alias(name) for name, (value, _) in MEASURES.items()])


def limits(of_sources: DataFrame, min_docs: int = MIN_DOCS, spreads: float = SPREADS) -> DataFrame:
    """For each language and source, the lowest and highest usual value of each measure, as ``<measure>_range``."""
    merged = [F.kll_merge_agg_double(m).alias(f"{m}_lang") for m in MEASURES]
    by_lang = of_sources.groupBy(F.col("lang").alias("of_lang")).agg(F.sum("n").alias("n_lang"), *merged)
    every = of_sources.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
    overall = of_sources.agg(*merged).first()

    def usual(m: str, least: float) -> F.Column:
        sketch = F.when(F.col("n") >= min_docs, F.col(m)).when(F.col("n_lang") >= min_docs, F.col(f"{m}_lang")
                                                              ).otherwise(F.lit(overall[f"{m}_lang"]))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        margin = spreads * F.greatest(high - low, F.lit(least))
        return F.struct((low - margin).alias("low"), (high + margin).alias("high")).alias(f"{m}_range")
    return every.select("lang", "source", *[usual(m, least) for m, (_, least) in MEASURES.items()])


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          source_col: str = "source", min_docs: int = MIN_DOCS, spreads: float = SPREADS) -> DataFrame:
    """(doc_id, lang, source, the counts, base_failed, kept) of every document.

    A document is kept if it has at least 10 words, at most a fifth of them in repeated windows, and
    no measure outside the usual range of its language and source. Null languages and sources are groups like others. A null text has no words and
    so fails, as does an empty one. Equal rows get equal verdicts. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    measured = checkpointed(measure(docs, id_col, text_col, lang_col, source_col), spark)
    usual = checkpointed(limits(sketches(measured), min_docs, spreads), spark).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *[f"{m}_range" for m in MEASURES])
    joined = measured.join(usual, measured["lang"].eqNullSafe(usual["of_lang"])
                           & measured["source"].eqNullSafe(usual["of_source"]), "left")
    inside = F.lit(True)
    for m, (value, _) in MEASURES.items():
        inside &= F.expr(value).between(F.col(f"{m}_range.low"), F.col(f"{m}_range.high"))
    return joined.withColumn("base_failed", base_failed()).select(
        *measured.columns, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))


def quality_query(spark, folder: str) -> DataFrame:
    """Judge all documents by the quality rules."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet")).drop("lang", "source")
