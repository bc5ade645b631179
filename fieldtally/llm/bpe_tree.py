"""Byte-level BPE of texts of any length: parts are encoded in parallel and joined up a tree.

A long text is cut into leaves of equal length, wherever that is, and the leaves are dealt out to all
tasks. Two neighbouring parts then become one: the tokens beside the cut are turned back into text and
encoded again together, in a window that doubles until it begins and ends with the very tokens that the
parts have there. As a sequence of tokens is what BPE gives for its text whenever every two neighbours
in it are, such a window fits in exactly. Halves are joined to wholes until one sequence is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.tokenize import BYTE_LETTERS, TextEncoder, tokenizer_path

# Characters of a leaf. Shorter texts are encoded where they are.
LEAF = 16_384
# Tokens on either side of a cut in the first window, and those that must agree at each of its ends.
WINDOW, AGREE = 16, 2
# Bytes of leaves that are encoded together: the worker that decodes needs memory at the same time.
RUN_BYTES = 1_500_000
_LETTER_BYTES = {chr(letter): byte for byte, letter in BYTE_LETTERS.items()}
_codecs: dict[str, "Codec"] = {}


class _TokenBytes(dict):
    """The bytes of each token; ids that stand for none give nothing."""

    def __missing__(self, key: int) -> bytes:
        return b""


class Codec:
    """A byte-level BPE tokenizer file: ids of windows and leaves, and the bytes of ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.path, self.tokenizer = path, Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.bytes = _TokenBytes({i: self._token_bytes(t) for t, i in self.tokenizer.get_vocab().items()})

    @classmethod
    def of(cls, path: str) -> "Codec":
        """The codec of this Python worker for a tokenizer file, kept from task to task."""
        if path not in _codecs:
            _codecs[path] = cls(path)
        return _codecs[path]

    @staticmethod
    def _token_bytes(token: str) -> bytes:
        if all(c in _LETTER_BYTES or ord(c) < 256 for c in token):
            return bytes(_LETTER_BYTES.get(c, ord(c) & 255) for c in token)
        return token.encode()

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def leaves(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as empty. Names of special tokens give these tokens."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        special = np.zeros(len(texts), bool)
        for name in self.special:
            special |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        for i, ids in enumerate(TextEncoder.of(self.path, RUN_BYTES).encode(texts)):
            yield self.ids(texts[i].as_py()) if special[i] else ids

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of a text, given those of its two parts."""
        size = WINDOW
        while True:
            start, end = max(len(left) - size, 0), min(size, len(right))
            # A window begins and ends between characters, which tokens may cut apart.
            while start and self._continues(left[start]):
                start -= 1
            while end < len(right) and self._continues(right[end]):
                end += 1
            a, b = left[start:], right[:end]
            ids = self.ids(self.decode(np.concatenate([a, b])))
            if ((not start or np.array_equal(ids[:AGREE], a[:AGREE]))
                    and (end == len(right) or np.array_equal(ids[-AGREE:], b[-AGREE:]))):
                return np.concatenate([left[:start], ids, right[end:]])
            size *= 2

    def _continues(self, token: int) -> bool:
        return 0x80 <= self.bytes[int(token)][0] < 0xC0

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """The ids of a whole text, given those of its leaves in order."""
        while len(parts) > 1:
            pairs = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = pairs + parts[len(pairs) * 2:]
        return parts[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that make no character become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", leaf: int = LEAF) -> DataFrame:
    """(doc_id, ids) of every row: the ids of its whole text, as little-endian unsigned 32-bit numbers.

    These are the ids that the tokenizer gives for the text without adding special tokens; their names in a
    text are read as such. ``tokenizer`` is the path of a byte-level BPE file, on every machine. Null and
    empty texts have no ids. Null and repeated doc_ids do no harm, and repeated rows come out as often as they
    go in. Other columns don't matter. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.char_length("text") > leaf, F.lit(False))

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(tokenizer)
        for batch in batches:
            ids = pa.array([own.astype("<u4").tobytes() for own in codec.leaves(batch.column(batch.num_columns - 1))], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], [*batch.schema.names[:-1], "ids"])

    def join_leaves(pdf: pd.DataFrame) -> pd.DataFrame:
        codec, pdf = Codec.of(tokenizer), pdf.sort_values("place")
        copies = int((pdf["place"] == 0).sum())  # equal rows have equal leaves
        ids = codec.join_all([np.frombuffer(part, "<u4") for part in pdf["ids"][::copies]])
        return pd.DataFrame({"doc_id": pdf["doc_id"].iloc[:1].repeat(copies), "ids": ids.astype("<u4").tobytes()})

    whole = rows.filter(~is_long).mapInArrow(encode_texts, "doc_id long, ids binary")
    # Leaves are told apart by the text they belong to, which survives tasks that run again.
    leaves = rows.filter(is_long).select("doc_id", F.sha2("text", 256).alias("of_text"), F.posexplode(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{leaf}}}"), F.lit(0))).alias("place", "part"))
    spread = leaves.repartition(F.col("of_text"), F.col("place")).mapInArrow(
        encode_texts, "doc_id long, of_text string, place int, ids binary")
    joined = spread.groupBy("doc_id", "of_text").applyInPandas(join_leaves, "doc_id long, ids binary")
    return whole.unionByName(joined)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, text): each row with the text of its ids; null ids count as none."""
    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(tokenizer)
        for batch in batches:
            texts = [codec.decode(np.frombuffer(ids or b"", "<u4")) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(decode_ids, "doc_id long, ids binary, text string")


def round_trip_query(spark, folder: str) -> DataFrame:
    """Encode all documents and decode them again; both sides are given by their checksums."""
    path = tokenizer_path("byte_bpe_50k.json")
    texts = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), path), path)
    return texts.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
