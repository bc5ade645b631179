"""Secrets in texts, found and masked with Spark's own string and array functions.

Patterns find what is written like a password, an access key or a hexadecimal key. Strings of other
forms are told by their randomness: the Shannon entropy in a window that slides over a candidate,
held against a limit for the kind of characters in it. What the allow-list's patterns match is left out.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An assignment's value, an access key and a hexadecimal key have at least 12, 18 and 16 characters.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
KINDS = ["assign", "access", "hex", "entropy"]

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Bits a character from which a window counts as random, by the characters that make up the candidate.
# The first class that fits counts; a candidate of none, such as a long word, isn't random. The limits of the
# first three leave out about one in a hundred random strings of 20 characters: hexadecimal digits, letters of
# one case with digits among them, and letters of both cases with a digit.
LIMITS = [("^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 2.9),
          ("^(?=[^0-9]*+[0-9][^A-Za-z]*+[A-Za-z][^0-9]*+[0-9])[A-Za-z0-9+/_=-]+$", 3.4),
          ("^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_=-]+$", 3.6),
          ("^(?=.*[0-9].*[0-9].*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/=]+$", 3.8)]
# Path names aren't random either: words with or without a number, and in lower case numbers alone too.
PATH_NAMES = ["^/?([A-Za-z]+[0-9]{0,4}[/_-])++[A-Za-z]*[0-9]{0,4}$", "^[/_-]?(([a-z]+[0-9]{0,4}|[0-9]{1,4})([/_-]|$))++$"]
# Strings that look random but are public: UUIDs, dates, keys from documentation. Only what a pattern matches
# is left out; the characters beside it, of the same candidate too, are searched.
ALLOWED = ["(?<![0-9a-fA-F])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-fA-F])",
           "(?<![0-9])[12][0-9]{3}-[01][0-9]-[0-3][0-9](?![0-9])",
           "[A-Za-z0-9+/]{30}EXAMPLEKEY", "(?<![A-Za-z0-9])[A-Za-z0-9]*EXAMPLE[A-Za-z0-9]*"]

SPANS = "array<struct<start:int,kind:int,end:int>>"


def spans_of(text: Column, pattern: str, kind: str, real=lambda match: F.lit(True)) -> Column:
    """Start and end, in code points, of the matches for which ``real`` holds, left to right."""
    lengths = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, m: F.struct(
        F.char_length(gap).alias("gap"), F.coalesce(F.char_length(m), F.lit(0)).alias("length"),
        (m.isNotNull() & real(m)).alias("real")))

    def add(found: Column, x: Column) -> Column:
        start = found["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + x["length"]).alias("end"))
        return F.struct((start + x["length"]).alias("at"),
                        F.when(x["real"], F.array_append(found["spans"], span)).otherwise(found["spans"]).alias("spans"))
    none = F.array().cast(SPANS)
    walk = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda found: found["spans"])
    return F.when(text.rlike(pattern), walk).otherwise(none)


def window_entropy(candidate: Column) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``WINDOW`` characters in a row.

    As the window slides, the count of the character that comes in goes up by one and that of the one
    that goes out down by one; the sum of count * log2(count) follows, and with it the entropy.
    """
    places = F.transform(F.split(candidate, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    gone = F.concat(F.array_repeat(F.lit(-1), WINDOW), places)
    steps = F.filter(F.zip_with(places, gone, lambda new, old: F.struct(new.alias("new"), old.alias("old"))),
                     lambda s: s["new"].isNotNull())
    weight = F.array(*[F.lit(c * log2(c) if c else 0.0) for c in range(WINDOW + 2)])

    def slide(state: Column, s: Column) -> Column:
        full = s["old"] >= 0
        count_new = F.get(state["counts"], s["new"])
        count_old = F.get(state["counts"], F.greatest(s["old"], F.lit(0))) + F.when(s["old"] == s["new"], 1).otherwise(0)
        total = (state["total"] + F.get(weight, count_new + 1) - F.get(weight, count_new)
                 - F.when(full, F.get(weight, count_old) - F.get(weight, count_old - 1)).otherwise(0.0))
        counts = F.transform(state["counts"], lambda c, i: c + F.when(i == s["new"], 1).otherwise(0)
                             - F.when(i == s["old"], 1).otherwise(0))
        seen = state["seen"] + 1
        entropy = F.when(seen >= WINDOW, F.lit(log2(WINDOW)) - total / WINDOW).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("total"), seen.alias("seen"),
                        F.greatest(state["most"], entropy).alias("most"))
    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0).alias("seen"), F.lit(0.0).alias("most"))
    return F.aggregate(steps, start, slide, lambda state: state["most"])


def is_random(candidate: Column) -> Column:
    """Whether a candidate's entropy reaches the limit of its class, unless it is a path name."""
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(LIMITS):
        limit = F.when(candidate.rlike(pattern), bits).otherwise(limit)
    return F.when(limit.isNull() | candidate.rlike("|".join(PATH_NAMES)), False).otherwise(window_entropy(candidate) >= limit)


def without_allowed(text: Column, allowed: list[str]) -> Column:
    """The text with as many spaces in place of whatever an allowed pattern matches, if it has candidates."""
    if not allowed:
        return text
    pattern = "|".join(allowed)
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, m: F.concat(gap, F.coalesce(F.repeat(F.lit(" "), F.char_length(m)), F.lit(""))))
    return F.when(text.rlike(CANDIDATE) & text.rlike(pattern), F.array_join(parts, "")).otherwise(text)


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: list[str] = ALLOWED, into: str = "secrets") -> DataFrame:
    """``docs`` with the column ``into`` (replaced if there is one): all spans, by start and then kind.

    A span has a start, an end (exclusive) and a kind, its place in ``KINDS``. A random string inside
    another kind's span isn't listed again. What a pattern of ``allowed`` matches is no random string, but
    what stands beside it may be. A null or empty text has no spans. Texts are scanned whole.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    value_long = lambda m: F.char_length(F.regexp_extract(m, ASSIGN, 1)) >= 12
    known = F.concat(spans_of(text, ASSIGN, "assign", value_long), spans_of(text, ACCESS, "access"), spans_of(text, HEX, "hex"))
    found = docs.withColumn(into, F.struct(
        known.alias("known"), spans_of(without_allowed(text, allowed), CANDIDATE, "entropy", is_random).alias("more")))
    known, more = F.col(into)["known"], F.col(into)["more"]
    new = F.filter(more, lambda s: ~F.exists(known, lambda k: (k["start"] <= s["start"]) & (k["end"] >= s["end"])))
    return found.withColumn(into, F.array_sort(F.concat(known, new)))


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``, overlapping ones by a single one."""
    text = F.col(text_col)

    def cut(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.when(s["start"] >= done["at"], F.struct(s["end"].alias("at"), F.concat(done["text"], before, F.lit(mask)).alias("text"))
                      ).otherwise(F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["text"].alias("text")))
    spans = "_spans_to_mask"
    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                         lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.char_length(text))))
    found = find_secrets(docs, text_col, into=spans)
    return found.withColumn(text_col, F.when(F.size(spans) > 0, masked).otherwise(text)).drop(spans)


def secrets_query(spark, folder: str) -> DataFrame:
    """The secrets of every document: their number by kind, and their places."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        kind = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] < KINDS.index("entropy"))
    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
