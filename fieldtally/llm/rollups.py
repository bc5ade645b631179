"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Adding a document adds its count, deleting it subtracts the count, and a revision does both. Each
batch of changes is summed and committed once: its sums are written to a folder of their own, and then an empty
file of the same name commits them in one step. A batch that failed half-way leaves no such file
and is simply run again; one that is run again after its commit changes nothing. Totals are the sums
over all committed batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.tokenize import TextEncoder

KEYS = ["source", "lang", "version"]


def count_tokens(docs: DataFrame, tokenizer: str, version: str, id_col: str = "doc_id", text_col: str = "text",
                 lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(doc_id, source, lang, version, n_tokens) of every document, over its whole text; null has no tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of(tokenizer)
        for batch in batches:
            sizes = np.fromiter(map(len, encoder.encode(batch.column(3))), np.int64, len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sizes)], ["doc_id", "source", "lang", "n_tokens"])
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(count, "doc_id long, source string, lang string, n_tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("version"), "n_tokens")


def commit_batch(changes: DataFrame, store: str, batch: str) -> bool:
    """Add a batch of changes to the totals in the folder ``store``; False if it was committed before.

    ``changes`` has source, lang, version, n_tokens and sign: 1 for a count that is added, -1 for one that no
    longer holds. Null sources, languages and versions are values like others. ``batch`` names the batch, and
    must be fit for a file name.
    """
    spark = changes.sparkSession
    if batch in _committed(spark, store):
        return False
    name = f"{batch}.{uuid.uuid4().hex}"
    sign = F.col("sign").cast("long")
    changes.groupBy(*KEYS).agg(F.sum(sign).alias("n_docs"), F.sum(sign * F.col("n_tokens")).alias("n_tokens")
                               ).write.parquet(f"{store}/sums/{name}")
    files, marker = _file_system(spark, f"{store}/commits/{name}")
    files.create(marker, False).close()
    return True


def _committed(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder with the sums of each committed batch; the first by name if two runs committed it at once."""
    files, path = _file_system(spark, f"{store}/commits")
    names = sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []
    return {name.rpartition(".")[0]: f"{store}/sums/{name}" for name in reversed(names) if not name.startswith(".")}


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """(source, lang, version, n_docs, n_tokens) over all committed batches; groups that hold nothing are left out."""
    folders = list(_committed(spark, store).values())
    schema = "source string, lang string, version string, n_docs long, n_tokens long"
    sums = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return sums.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
                                   ).filter("n_docs != 0 or n_tokens != 0")


def _file_system(spark: SparkSession, path: str):
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path
