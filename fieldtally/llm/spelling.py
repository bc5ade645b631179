"""Spelling variants: words that differ by one letter, found by walking all words through a trie together.

The trie is a table of edges, level by level. A state (word, rest, node, size) says that a part of the
word led to a node and that its rest is still to come; its size is 0 before the edit, and afterwards the
length of the words that it can still reach. Every level joins the states with its edges: a state follows its
next letter, and one without an edit may also insert a letter or replace one by a later letter (words that are
shorter or come first find the others, and each pair is then turned round too). An edge has small filters
of the lengths, the next letters and the rests of the words below it, which end most states early. An edge with
a single word below it ends the walk at once: either that word is one edit away or not.

Two words one edit apart agree before the edit and after it, so each word begins in the middle: half of its
letters are taken as they are, forwards in one trie and backwards in another. That keeps the states away from
the top of the trie, where every node has an edge for every letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.session import checkpointed, run_dir

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Every level is a join, so words of that many letters and more are compared by hashes.
TRIE_LETTERS = 48
# Modulus and base of those hashes.
PRIME, BASE = (1 << 61) - 1, 1_000_003
NEAR = "word string, near string, near_n long"
STATE = "struct<word:string,n:bigint,rest:string,node:string,size:int,near:string,near_n:bigint>"


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """(doc_id, word): each run of Latin letters in the texts, with only A-Z lower-cased; null has none."""
    found = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    is_ascii = F.octet_length("word") == F.char_length("word")  # these are lower-cased faster
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.explode(found).alias("word")).withColumn(
        "word", F.when(is_ascii, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER)))


def count_words(words: DataFrame, min_count: int = 2) -> DataFrame:
    """(word, n): the words with their number of occurrences, rarer ones left out."""
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _first(text: Column) -> Column:
    return F.substring(text, 1, 1)


def _from(text: Column, place: int) -> Column:
    """The text from a character on, counted from 1."""
    return F.substring(text, place, 1 << 30)


def _bit(number: Column) -> Column:
    """One of 64 bits, by the lowest six of a number."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.cast("int"))


def _edges(words: DataFrame, out: str) -> None:
    """Write the edges of each level of the trie: node, letter, tail, near_n, sizes, next, rests.

    ``tail`` is the rest of the word below the edge if there is just one. A node without a second word is left
    out. The letter is empty where a word ends. ``sizes``, ``next`` and ``rests`` have a bit for each length of a
    word below the edge, for each letter that comes next, and for each rest of a word. Levels above a word's middle
    aren't needed for it.
    """
    length = F.char_length("word")
    middle = F.floor((length - 2) / 2).cast("int")  # of the shortest word that is one edit away
    at = words.select("word", "n", F.explode(F.sequence(middle + 1, length)).alias("level"))
    tail = F.substring("word", F.col("level") + 2, length)
    edges = at.select("level", F.substring("word", F.lit(1), F.col("level")).alias("node"), F.substring(
        "word", F.col("level") + 1, F.lit(1)).alias("letter"), length.alias("size"), tail.alias("tail"), "n").groupBy("level", "node", "letter").agg(
        F.count("*").alias("words"), F.min("tail").alias("tail"), F.sum("n").alias("near_n"), F.bit_or(_bit(F.col("size"))).alias("sizes"),
        F.bit_or(_bit(F.hash(_first(F.col("tail"))))).alias("next"), F.bit_or(_bit(F.hash("tail"))).alias("rests"))
    edge = F.struct("letter", F.when(F.col("words") == 1, F.col("tail")).alias("tail"), "near_n", "sizes", "next", "rests")
    nodes = edges.groupBy("level", "node").agg(F.collect_list(edge).alias("edges"), F.sum("words").alias("words"))  # an edge per letter
    nodes.filter("words > 1").select("level", "node", F.inline("edges")).write.partitionBy("level").parquet(out)


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states after one level, and the words found one edit away (``near``)."""
    # What only depends on the state is computed once, and not for each edge that it meets.
    rest = F.col("rest")
    asks = states.select("*", _first(rest).alias("first"), _from(rest, 2).alias("rest2"), F.char_length("word").cast("int").alias("length"), *[
        F.pmod(F.hash(text), F.lit(64)).cast("byte").alias(name) for name, text in (
            ("next1", _first(rest)), ("rests1", rest), ("next2", F.substring(rest, 2, 1)), ("rests2", _from(rest, 2)))])
    letter, tail, first, fresh = F.col("letter"), F.col("tail"), F.col("first"), F.col("size") == 0
    follows, later, single = letter == first, (letter > first) & (first != ""), tail.isNotNull()

    def leads(left: int, size: Column) -> Column:
        """Whether the edge may lead to a word of this length and rest."""
        bits = {"sizes": size, "next": F.col(f"next{left}"), "rests": F.col(f"rests{left}")}
        some = [F.col(name).bitwiseAND(_bit(number)) != 0 for name, number in bits.items()]
        return some[0] & some[1] & some[2]
    # A single word below the edge of another letter can only differ here; below its own letter a word finds itself.
    replaces = fresh & later & F.when(single, tail == F.col("rest2")).otherwise(leads(2, F.col("length")))
    inserts = fresh & (letter != "") & F.when(single, tail == rest).otherwise(leads(1, F.col("length") + 1))
    goes_on = follows & F.when(single, ~fresh & (tail == F.col("rest2"))).otherwise(fresh | leads(2, F.col("size")))
    moved = asks.join(edges, "node").filter(fresh | follows).filter(replaces | inserts | goes_on)

    def state(when: Column, left: Column, size: Column) -> Column:
        child = F.concat("node", letter)
        return F.when(when, F.struct("word", "n", left, child, size, F.when(single, F.concat(child, tail)), F.when(single, F.col("near_n"))).cast(STATE))
    after = F.array(state(goes_on, F.col("rest2"), F.col("size")), state(replaces, F.col("rest2"), F.col("length")),
                    state(inserts, rest, F.col("length") + 1))
    return moved.select(F.inline(F.array_compact(after)))


def _near_in_trie(words: DataFrame) -> DataFrame:
    """(word, near, near_n) of words of at most ``TRIE_LETTERS`` letters."""
    spark, out = words.sparkSession, run_dir(words.sparkSession, "spelling")
    # Backward words stand in the same trie, behind another first letter.
    both = words.select(F.concat(F.lit(">"), "word").alias("word"), "n").unionByName(
        words.select(F.concat(F.lit("<"), F.reverse("word")).alias("word"), "n"))
    _edges(both, f"{out}/edges")
    levels = spark.read.schema("node string, letter string, tail string, near_n long, sizes long, next long, rests long, level int").parquet(f"{out}/edges")
    depths = [r["level"] for r in levels.select("level").distinct().collect()]  # at most TRIE_LETTERS
    if not depths:
        return spark.createDataFrame([], NEAR)
    middle = F.floor((F.char_length("word") - 1) / 2).cast("int") + 1
    states, steps = None, []
    for level in range(min(depths), max(depths) + 1):
        begin = both.filter(middle == level).select("word", "n", _from(F.col("word"), level + 1).alias("rest"), F.substring(
            "word", 1, level).alias("node"), F.lit(0).alias("size"))
        states = begin if states is None else states.unionByName(begin)
        steps.append(f"{out}/level-{level}")
        _step(states, levels.filter(F.col("level") == level).drop("level")).write.parquet(steps[-1])
        states = spark.read.parquet(steps[-1]).filter("near is null").select("word", "n", "rest", "node", "size")

    def forward(word: str) -> Column:
        return F.when(_first(F.col(word)) == ">", _from(F.col(word), 2)).otherwise(F.reverse(_from(F.col(word), 2)))
    found = spark.read.parquet(*steps).filter("near is not null").select(
        forward("word").alias("word"), "n", forward("near").alias("near"), "near_n")
    return found.select(F.inline(F.array(F.struct("word", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))).distinct()


def _letter_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word its own hash (place -1), and the hash of what is left without each of its letters."""
    for pdf in batches:
        for word, n in zip(pdf["word"], pdf["n"]):
            before, after, power = [0], [0], [1]
            for c, last in zip(word, reversed(word)):
                before.append((before[-1] * BASE + ord(c)) % PRIME)
                after.append((after[-1] + ord(last) * power[-1]) % PRIME)
                power.append(power[-1] * BASE % PRIME)
            size = len(word)
            left = [(before[i] * power[size - 1 - i] + after[size - 1 - i]) % PRIME for i in range(size)]
            yield pd.DataFrame({"id": before[-1], "size": size, "place": np.arange(-1, size), "left": [before[-1], *left],
                                "word": [word] + [None] * size, "n": n})


def _near_by_hashes(words: DataFrame) -> DataFrame:
    """(word, near, near_n) of longer words: equal but for one place, or equal once one of them lacks a letter."""
    hashes = checkpointed(words.mapInPandas(
        _letter_hashes, "id long, size int, place int, left long, word string, n long"), words.sparkSession)
    a, b = (hashes.select(*[F.col(c).alias(f"{c}_{side}") for c in ("id", "size", "place", "left")]) for side in "ab")
    replaced = a.join(b, (F.col("left_a") == F.col("left_b")) & (F.col("size_a") == F.col("size_b")) & (
        F.col("place_a") == F.col("place_b"))).filter("place_a >= 0 and id_a != id_b").select("id_a", "id_b")
    shorter = a.join(b, (F.col("left_a") == F.col("left_b")) & (F.col("size_a") == F.col("size_b") + 1)).filter(
        "place_a >= 0 and place_b = -1").select("id_a", "id_b")
    ids = replaced.unionByName(shorter).unionByName(shorter.select(F.col("id_b").alias("id_a"), F.col("id_a").alias("id_b"))).distinct()
    whole = hashes.filter("place = -1")
    return ids.join(whole.select(F.col("id").alias("id_a"), "word"), "id_a").join(
        whole.select(F.col("id").alias("id_b"), F.col("word").alias("near"), F.col("n").alias("near_n")), "id_b").filter(
        F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) of every two words one inserted, deleted or replaced letter apart, both ways.

    ``words`` has distinct words of at least three letters and their numbers n.
    """
    letters = F.char_length("word")
    return _near_in_trie(words.filter(letters <= TRIE_LETTERS)).unionByName(
        _near_by_hashes(words.filter(letters >= TRIE_LETTERS))).distinct()


def spelling_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of ``words`` (word, n; other columns don't matter).

    A word's ``form`` is the most frequent of the ``n_near`` words one letter apart (the first in code-point
    order among equals), if that is at least ``factor`` times as frequent; else null, as is ``form_n``. ``root`` is
    where forms lead to in the end: the word itself if it has none. Repeated rows of a word add up; null
    and shorter words than three letters are left out. An empty table gives an empty result.
    """
    spark = words.sparkSession
    words = checkpointed(words.filter(F.char_length("word") >= 3).groupBy("word").agg(F.sum("n").cast("long").alias("n")), spark)
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    form = F.when(-F.col("best.col1") >= factor * F.col("n"), F.col("best.near"))
    forms = checkpointed(words.join(best, "word", "left").select(
        "word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form.isNotNull(), -F.col("best.col1")).alias("form_n")), spark)
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken; a step multiplies n, so there are few
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = checkpointed(roots.join(further, "root", "left"), spark)
        if roots.filter("further is not null").isEmpty():
            break
        roots = roots.select("word", F.coalesce("further", "root").alias("root"))
    return forms.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
