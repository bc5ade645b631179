"""The corpus pipeline, stage by stage, on a few made-up documents with odd ones among them."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(i, n=60):
    return " ".join(f"word{i * 1000 + j}" for j in range(n))


def test_stages(spark):
    rows = [(i, _text(i), "en", "ab"[i % 2], 0) for i in range(40)]
    rows += [(100, _text(1), "en", "a", 0), (101, None, None, None, None), (102, "", "en", "a", 0),
             (103, f"{_text(200)} token = {'a1' * 10}", None, None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").cache()
        seen[name] = docs.collect()
        assert name == "packing" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = {*range(40), 103}
    assert {r.doc_id for r in seen["quality"]} == {*clean, 100}
    assert {r.doc_id for r in seen["near_copies"]} == {r.doc_id for r in seen["secrets"]} == clean
    assert next(r for r in seen["secrets"] if r.doc_id == 103).text == f"{_text(200)} [SECRET]"
    assert {r.doc_id for r in seen["packing"]} == {r.doc_id for r in seen["mixing"]} <= clean


def test_rows_with_repeated_and_null_ids(spark):
    rows = [(i, _text(i), "en", "a", 0) for i in range(20)]
    rows += [(3, _text(3), "en", "a", 0), (4, "too short", "en", "a", 0), (None, _text(5), "en", "a", 0), (None, "short", "en", "a", 0),
             (None, _text(50), "en", "a", 0), (None, _text(50), "en", "a", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    passed = corpus_pipeline.quality(spark, docs, "").cache()
    assert sorted(r.text for r in passed.collect()) == sorted(r[1] for r in rows if "short" not in r[1])
    left = corpus_pipeline.near_copies(spark, passed, "").collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in left) == [*((False, i, _text(i)) for i in range(20)), (True, 0, _text(50))]


def test_stages_without_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "") if "text" in docs.columns else docs
        assert docs.count() == 0


def test_rows_read_from_files(spark, tmp_path):
    """Rows without ids, in columns whose names the stages use themselves, are told apart by their place."""
    rows = [(None, _text(i // 2), "en", "a", 0, -1) for i in range(40)] + [(None, "too short", "en", "a", 0, -1)]
    spark.createDataFrame(rows, f"{SCHEMA}, _row long").repartition(3).write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    passed = corpus_pipeline.quality(spark, docs, "")
    assert passed.columns == docs.columns and passed.count() == 40
    passed.write.parquet(f"{tmp_path}/passed")
    left = corpus_pipeline.near_copies(spark, spark.read.parquet(f"{tmp_path}/passed"), "").collect()
    assert sorted(r.text for r in left) == sorted(_text(i) for i in range(20)) and {r["_row"] for r in left} == {-1}
