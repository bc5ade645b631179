"""Jobs on documents against plain Python versions, over small rows with odd ones among them.

All texts, secrets included, are made up for the tests.
"""

import zlib
from collections import Counter

import numpy as np
import pytest

from fieldtally.llm import mixing, packing, quality, rollups, secrets, simhash, token_files, toxicity, urls
from fieldtally.llm.tokenize import TextEncoder, tokenizer_path
from fieldtally.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, size long, part int, bits string"
WORDS = "one two three four five six seven eight nine ten eleven twelve".split()
LONG = " ".join(WORDS[i * i % 12] + str(i % 97) for i in range(30_000))
TEXTS = [None, "", " \n ", "one", "One two\nthree", LONG, LONG, LONG + " more", "a  b\t\tc\r\n\r\nd", "don't, it's. x\x1cy ² İ, ﬁ é",
         "<|endoftext|> 12,5 \U0010ffff z", "same line\nsame line\nsame line", "one two three four five " * 9]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names the jobs use themselves."""
    rows = [(i, t, "en" if i % 3 else None, ("a", "b", None)[i % 3], 7, 7, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_tokenizers_ids(name):
    import pyarrow as pa
    encoder = TextEncoder(tokenizer_path(name))
    for text, ids in zip(TEXTS, encoder.encode(pa.array(TEXTS))):
        assert ids.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_near_duplicates(spark, docs, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(found) == len(TEXTS)
    assert found[0].bits == found[1].bits == found[2].bits == 0 and found[2].component_id == 0
    assert found[5].bits == found[6].bits and found[6].component_id == 5
    assert simhash.near_duplicates(empty).count() == 0


def test_shards_lose_no_link(spark, monkeypatch):
    """Chains of fingerprints, with every shard searched in small blocks, against all pairs."""
    monkeypatch.setattr(simhash, "BLOCK", 40)
    rng = np.random.default_rng(5)
    start = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    prints = [start]
    for _ in range(8):
        prints.append(prints[-1] ^ np.bitwise_or.reduce([np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64) for _ in range(3)]))
    prints = np.unique(np.concatenate(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    want = np.arange(len(prints))
    for _ in prints:
        want = np.where(near, want[None, :], len(prints)).min(axis=1)
    signed = prints.view(np.int64)
    links = simhash.near_links(spark.createDataFrame([(int(p),) for p in signed], "bits long"), 4)
    group = {v: v for v in signed.tolist()}
    for r in simhash.connected_components(links).collect():
        group[r.vertex] = r.component
    assert len(set(zip(want.tolist(), (group[v] for v in signed.tolist())))) == len(set(want.tolist())) == len(set(group.values()))


def test_quality_counts_and_limits(spark, docs, empty):
    found = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert len(found) == len(TEXTS) and not any(found[i].kept for i in range(5))
    assert (found[11].n_dup_lines, found[11].n_repeat_words) == (2, 0)
    assert found[12].n_repeat_words == 45 and found[12].base_failed
    assert quality.judge(empty).count() == 0
    plain = [(i, " ".join(f"{w}{i}" for w in WORDS), "en", "s", 0, 0, "") for i in range(300)]
    noisy = (999, " ".join(f"{w}###" for w in WORDS), "en", "s", 0, 0, "")
    verdicts = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame([*plain, noisy], SCHEMA)).collect()}
    assert [i for i, kept in verdicts.items() if not kept] == [999]


def test_secrets(spark, empty):
    key = "aB3dE5fG7hJ9kL1mN3pQ5rS7"
    texts = {1: f"é password = '{'x' * 12}' and AKIA{'Z9' * 8}.", 2: f"see {key} here", 3: "token=short " + "0123456789abcdef" * 2,
             4: None, 5: "", 6: "id 123e4567-e89b-12d3-a456-426614174000 averyveryverylongcompoundword", 7: f"secret: {key} {key[::-1]}"}
    docs = spark.createDataFrame([(i, t, "mine") for i, t in texts.items()], "doc_id long, text string, secrets string")
    found = {r.doc_id: [(secrets.KINDS[s.kind], s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert found[1] == [("assign", 2, 26), ("access", 32, 52)]
    assert found[2] == [("entropy", 4, 28)] and found[3] == [("hex", 12, 44)]
    assert found[4] == found[5] == found[6] == [] and [k for k, *_ in found[7]] == ["assign", "entropy"]
    masked = {r.doc_id: r for r in secrets.mask_secrets(docs).collect()}
    assert masked[2].text == "see [SECRET] here" and masked[4].text is None and masked[2].secrets == "mine"
    assert secrets.find_secrets(empty).count() == 0


def test_random_keys_are_found(spark):
    """Keys drawn at random for the test, of every common alphabet, with and without a prefix."""
    rng = np.random.default_rng(8)
    lower, upper = "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    rows = [(f"{kind}{n}", prefix + "".join(rng.choice(list(chars), n)))
            for kind, chars, prefix in [("lower", lower, ""), ("sk-", lower, "sk-"), ("svc_", lower, "svc_"), ("upper", upper, "")]
            for n in (20, 24, 32, 40) for _ in range(500)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "kind string, text string").repartition(8))
    share = {r.kind: r.share for r in found.groupBy("kind").agg({"*": "count"}).join(
        found.filter("size(secrets) > 0").groupBy("kind").count(), "kind").selectExpr("kind", "count / `count(1)` share").collect()}
    assert len(share) == 16 and min(share.values()) > 0.95, share
    names = ["docs/2024/top-10-things-to-do-in-spring", "some_table_name_2024_part_12", "averyverylongcompoundword"]
    assert secrets.find_secrets(spark.createDataFrame([(n,) for n in names], "text string")).filter("size(secrets) > 0").count() == 0


def test_secrets_beside_allowed_strings(spark):
    """The keys are made up, but for the one from documentation."""
    key, shown = "aB3dE5fG7hJ9kL1mN3pQ5rS7", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"
    uuid = "123e4567-e89b-12d3-a456-426614174000"
    texts = [f"é backup-2024-01-15-{key}", f"logs/2024-01-15/{key}.gz", f"EXAMPLE_{key}", f"{uuid}={key}", f"{shown} {key}",
             shown, f"session_{uuid}", "report-2024-01-15-of-the-north-plots", "2024-01-15-2024-01-16"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert [masked[i] for i in range(5)] == ["é backup-2024-01-15[SECRET]", "logs/2024-01-15[SECRET].gz", "EXAMPLE[SECRET]",
                                             f"{uuid}[SECRET]", f"{shown} [SECRET]"]
    assert [masked[i] for i in range(5, len(texts))] == texts[5:]


def test_window_entropy(spark):
    from pyspark.sql import functions as F
    text = "aaaaaaaaaabcdefghijklmnopqrstuvwxyzz/+"

    def entropy(window):
        return -sum(c / len(window) * np.log2(c / len(window)) for c in Counter(window).values())
    got = spark.createDataFrame([(text,)], "t string").select(secrets.window_entropy(F.col("t"))).first()[0]
    assert got == pytest.approx(max(entropy(text[i:i + 20]) for i in range(len(text) - 19)))


def test_mix_targets():
    assert mixing.mix_targets({"a": 10, "b": 90, "c": 0}, {"a": 9, "b": 1, "c": 5}) == {"a": 30, "b": 70, "c": 0}


def test_shard_quotas_are_exact():
    quotas = [mixing.shard_quotas([50, 3, 0, 20], 7, shard, 1) for shard in range(7)]
    assert sum(q for q, _ in quotas).tolist() == [50, 3, 0, 20]
    assert all((quotas[i + 1][1] == sum(quotas[i])).all() for i in range(6))
    assert {int(q.sum()) for q, _ in quotas} <= {10, 11}


def test_mix(spark, docs, empty):
    def take():
        return mixing.mix_sources(docs, mixing.five_two_one, block_words=500, shard_words=9_000, untaken=True).collect()
    rows = take()
    assert sorted(rows, key=str) == sorted(take(), key=str)
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        taken[r.source] += r.mix.words
        target[r.source] = r.mix.target
        assert 0 <= r.mix.words <= r.mix.size == len((r.text or "").encode().split())
        assert (r.mix.shard is None) == (r.mix.words == 0)
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert mixing.mix_sources(empty, mixing.five_two_one).count() == 0


def test_packing(spark, docs, empty):
    limits = packing.Limits(tokens=256, segments=3, loss=100)
    examples = [(i, list(range(n)), None if i % 2 else [t % 2 == 0 for t in range(n)]) for i, n in enumerate([0, 1, 5, 700, 300, 40, 41, 9] * 9)]
    rows = packing.pack_examples(spark.createDataFrame(examples + [(None, None, None)], "doc_id long, ids array<int>, loss array<boolean>"), limits).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append(r)
    assert {i: [t for _, ids in sorted(p) for t in ids] for i, p in pieces.items()} == {i: ids for i, ids, _ in examples if ids}
    for s in sequences.values():
        total = sum(r.length for r in s)
        assert total & (total - 1) == 0 and total <= 256 and len(s) <= 3 and sum(r.n_loss for r in s) <= 100
        assert sorted(r.offset for r in s) == [0, *np.cumsum([r.length for r in sorted(s, key=lambda r: r.offset)])[:-1]]
    path = tokenizer_path("byte_bpe_50k.json")
    packed = packing.pack_documents(docs, path, 1).collect()
    assert {r.doc_id for r in packed} == set(range(len(TEXTS))) and packing.pack_documents(empty, path, 1).count() == 0


def test_token_files(spark, docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    files = token_files.write_tokens(docs, path, 2, run_dir(spark, "tokens"))
    encoder, start = TextEncoder(path).tokenizer, 0
    found = {r.doc_id: r for r in token_files.read_tokens(files).collect()}
    for i, text in enumerate(TEXTS):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found[i].start, zlib.crc32(found[i].ids)) == (start, zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert [r.doc_id for r in token_files.read_tokens(files, [4]).collect()] == [4]
    assert token_files.read_tokens(token_files.write_tokens(empty, path, 2, run_dir(spark, "tokens"))).count() == 0


def test_token_totals(spark, docs):
    store = run_dir(spark, "totals")
    assert rollups.token_totals(spark, store).count() == 0
    counts = rollups.count_tokens(docs, tokenizer_path("byte_bpe_50k.json"), "v1")
    one = counts.selectExpr("*", "1 as sign")
    assert rollups.commit_batch(one, store, "first") and not rollups.commit_batch(one, store, "first")
    assert rollups.commit_batch(counts.filter("source = 'a'").selectExpr("*", "-1 as sign"), store, "second")
    want = Counter()
    for r in counts.collect():
        if r.source != "a":
            want[r.source, r.lang] += r.n_tokens
    assert {(r.source, r.lang): r.n_tokens for r in rollups.token_totals(spark, store).collect()} == dict(want)


def test_shards_get_the_blocks_that_the_tree_deals(spark):
    """Each made-up document is a block of its own, so a shard's documents are its blocks."""
    rows = [(i, "w " * 10, "abc"[i % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, {"a": 3.0, "b": 2.0, "c": 1.0}, block_words=10, shard_words=700, seed=4)
    found = Counter((r.source, r.mix.shard) for r in mix.collect())
    blocks, n_shards = [450, 300, 150], round(9000 / 700)
    quotas = [mixing.shard_quotas(blocks, n_shards, shard, 4) for shard in range(n_shards)]
    assert found == Counter({(s, shard): int(n) for shard, (own, _) in enumerate(quotas) for s, n in zip("abc", own)})
    assert sum(own for own, _ in quotas).tolist() == blocks and max(sum(own) for own, _ in quotas) - min(sum(own) for own, _ in quotas) <= 1
    assert all((sum(own for own, _ in quotas[:i]) == before).all() for i, (_, before) in enumerate(quotas))


def test_a_batch_that_stopped_before_its_commit_is_run_again(spark, docs, monkeypatch):
    store = run_dir(spark, "stopped")
    changes = docs.selectExpr("source", "lang", "'v1' as version", "1L as n_tokens", "1 as sign")
    open_files = rollups._file_system

    def stop(spark, path):
        if "/commits/" in path:
            raise RuntimeError("stopped")
        return open_files(spark, path)
    with monkeypatch.context() as m:
        m.setattr(rollups, "_file_system", stop)
        with pytest.raises(RuntimeError):
            rollups.commit_batch(changes, store, "first")
    assert rollups.token_totals(spark, store).count() == 0
    assert rollups.commit_batch(changes, store, "first") and not rollups.commit_batch(changes, store, "first")
    assert rollups.token_totals(spark, store).groupBy().sum("n_tokens").first()[0] == len(TEXTS)


def test_toxicity_on_unseen_documents(spark, empty):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(900):
        bad = i % 4 == 0
        words = list(rng.choice(WORDS, 30)) + ["nasty"] * bad + ["spam"] * (i % 8 == 0)
        rows.append((i, " ".join(rng.permutation(words)), int(i % 8 == 0), int(bad)))
    rows.append((900, None, 0, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, spam int, toxic int")
    chain = toxicity.train_chain(docs, docs.filter("doc_id < 600").drop("text"), ["spam", "toxic"])
    found = chain.predict(docs.filter("doc_id >= 600")).collect()
    assert all((r.p_toxic > 0.5) == (r.doc_id % 4 == 0) and (r.p_spam > 0.5) == (r.doc_id % 8 == 0) for r in found if r.doc_id < 900)
    assert len(found) == 301 and chain.predict(empty).count() == 0


def test_urls(spark):
    labelled = spark.createDataFrame([(f"http://{n}{i}.net/x", n == "casino") for i in range(60) for n in ("casino", "garden")], "url string, blocked boolean")
    rules = [("allow", "org/"), ("block", "a.org/es/")]
    rows = {1: "HTTP://X.A.Org/es/1?q", 2: "http://a.org/en", 3: "http://ba.org/es/", 4: "http://casino99.net#t", 5: "http://garden77.net/x", 6: None, 7: "no address"}
    pages = spark.createDataFrame([(i, u, "h") for i, u in rows.items()], "page_id long, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, rules, urls.train_url_filter(labelled)).collect()}
    assert found[1] == ("x.a.org", "/es/1", "a.org/es/", "block") and found[2][2:] == ("org/", "allow") and found[3][2:] == ("org/", "allow")
    assert found[4] == ("casino99.net", "", None, "block") and found[5][3] == "allow" and found[6][:2] == found[7][:2] == ("", "")
