"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns what the next one works on: documents fail the
quality rules and go, one document of each group of near-duplicates stays, secrets are masked, sources
are mixed to target weights, and the mix is packed into sequences. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.mixing import five_two_one, mix_sources, shuffled
from fieldtally.llm.packing import pack_documents
from fieldtally.llm.quality import judge
from fieldtally.llm.secrets import mask_secrets
from fieldtally.llm.simhash import near_duplicates
from fieldtally.llm.tokenize import tokenizer_path
from fieldtally.session import checkpointed, run_dir

# As many row keys may be sent to all tasks; beyond, the documents are shuffled to meet them.
BROADCAST_KEYS = 1_000_000


def with_row_keys(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of each row's own, as ids may be null or repeated, and the name of its column.

    Rows read straight from files are known by their file and place. Others are written and read again first,
    since they might come in another order when they are computed anew.
    """
    key = "_row"
    while key in map(str.lower, docs.columns):
        key += "_"
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation" or "_metadata" in docs.columns:
        out = run_dir(spark, "keyed-documents")
        docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(out)
        return spark.read.parquet(out), key
    paths = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())  # one for each file
    files = spark.createDataFrame(list(enumerate(paths)), f"`{key}file` long, `{key}path` string")
    place = F.shiftleft(f"{key}file", 40) + F.col("_metadata.row_index")
    return docs.join(F.broadcast(files), F.col("_metadata.file_path") == F.col(f"{key}path")).select(
        *[docs[c] for c in docs.columns], place.alias(key)), key


def without(docs: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The documents but for those with one of the keys."""
    keys = checkpointed(keys, docs.sparkSession)
    return docs.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, key, "left_anti").drop(key)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    keyed, key = with_row_keys(spark, docs)
    return without(keyed, judge(keyed, id_col=key).filter("not kept").select(F.col("doc_id").alias(key)), key)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest id, or with none if no row has an id."""
    keyed, key = with_row_keys(spark, docs)
    groups = near_duplicates(keyed, id_col=key).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key].alias(key)
    kept = groups.join(keyed.select(key, "doc_id"), key).groupBy("component_id").agg(first)
    return without(keyed, groups.join(kept.select(key), key, "left_anti").select(key), key)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets in the texts."""
    return mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that the sources have their target weights, shuffled."""
    return shuffled(mix_sources(docs, five_two_one)).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids into sequences; in short runs, as earlier stages leave executors little free memory."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), 1, run_bytes=1_000_000)


STAGES = [("quality", quality), ("near_copies", near_copies), ("secrets", secrets), ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written as Parquet and read again."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
