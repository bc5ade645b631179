"""Allowing and blocking web addresses: by rules for known sites, by a classifier for all others.

The classifier is a logistic regression on hashed character n-grams of the host and of the path,
trained on a small table of labelled addresses.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to the end of the host, and of the path.
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
NGRAM, HOST_FEATURES, PATH_FEATURES = 4, 1 << 14, 1 << 12
# Labelled addresses that are trained on, at most: those with the smallest hashes.
MAX_LABELLED = 20_000


def host_of(url: Column) -> Column:
    """The host, A-Z lower-cased; empty for null or an address without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The path from its slash to a ``?``, ``#`` or the end; empty for null or an address without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def _letters(text: Column) -> Column:
    """The characters of ``^text$``, so that n-grams tell the edges apart and short texts have some too."""
    return F.split(F.concat(F.lit("^^^"), text, F.lit("$")), "")


def _with_letters(urls: DataFrame) -> DataFrame:
    return urls.withColumns({"host_letters": _letters(F.col("host")), "path_letters": _letters(F.col("path"))})


def train_url_filter(labelled: DataFrame, url_col: str = "url", blocked_col: str = "blocked",
                     max_labelled: int = MAX_LABELLED) -> PipelineModel:
    """Train on addresses with a 0/1 or boolean label; null labels are left out, at most ``max_labelled`` rows used."""
    rows = labelled.select(host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"),
                           F.col(blocked_col).cast("double").alias("blocked")).dropna()
    rows = rows.orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(max_labelled)
    stages: list = []
    for part, size in (("host", HOST_FEATURES), ("path", PATH_FEATURES)):
        stages += [NGram(n=NGRAM, inputCol=f"{part}_letters", outputCol=f"{part}_ngrams"),
                   HashingTF(inputCol=f"{part}_ngrams", outputCol=f"{part}_features", numFeatures=size, binary=True)]
    stages += [VectorAssembler(inputCols=["host_features", "path_features"], outputCol="features"),
               LogisticRegression(labelCol="blocked", maxIter=50, regParam=0.001, predictionCol="blocks")]
    rows = _with_letters(rows).persist()
    try:
        return Pipeline(stages=stages).fit(rows)
    finally:
        rows.unpersist()


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], model: PipelineModel, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row; the verdict is ``allow`` or ``block``.

    A rule is a verdict and a host with the beginning of a path, like ``("block", "example.org/es/")``. It fits
    the host, all subdomains, and all paths that begin so. The longest fitting rule decides, and the
    classifier where none fits. A null address has an empty host and path and goes to the classifier too.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("blocks") == 1, "block").otherwise("allow")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):  # the longest is asked first
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return model.transform(_with_letters(rows)).select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
