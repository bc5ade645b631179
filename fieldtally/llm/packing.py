"""Packing examples into training sequences under several limits at once.

A sequence has room for a number of tokens, of segments and of tokens that bear loss. Sequences are
filled one at a time by the dot-product heuristic for vector bin packing: among the examples that
fit, the one whose needs point most in the direction of what room is left goes in. What then remains
is filled by cutting an example. A sequence that a limit closes early is cut back to a power of two,
which needs no padding, and the rest goes back to the waiting examples.

Each task packs the rows that it reads and nothing is shuffled. Sequence numbers hold the number of
the partition, so a task that is run again on the same rows gives the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.tokenize import RUN_BYTES, TextEncoder, tokenizer_path

# Examples that wait to be chosen from, in each task.
WAITING = 512
BATCH_TOKENS = 2_000_000
PIECE = "doc_id long, start long, length long, n_loss long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass
class Limits:
    """What a sequence has room for."""
    tokens: int = 2048
    segments: int = 256
    loss: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss) < 1:
            raise ValueError("every limit must be at least 1")


@dataclass
class Piece:
    """Part of an example; ``loss[i]`` is the number of the example's loss-bearing tokens before token i."""
    doc_id: int | None
    ids: np.ndarray
    loss: np.ndarray
    start: int
    end: int

    def needs(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, int(self.loss[self.end] - self.loss[self.start])


class Packer:
    """Packs a stream of examples; holds ``WAITING`` of them, and one sequence, at a time."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.size = np.array([limits.tokens, limits.segments, limits.loss], np.float64)
        self.pieces: list[Piece | None] = [None] * WAITING
        self.needs = np.full((WAITING, 3), np.inf)

    def put(self, piece: Piece) -> None:
        """Let a piece wait; there must be a free place."""
        place = self.pieces.index(None)
        self.pieces[place], self.needs[place] = piece, piece.needs()

    def take(self, place: int) -> Piece:
        piece, self.pieces[place] = self.pieces[place], None
        self.needs[place] = np.inf
        return piece

    def sequence(self) -> list[Piece]:
        """Fill one sequence from the waiting pieces, of which there must be one."""
        room, chosen = self.size.copy(), []
        while room[0] > 0 and room[1] > 0:
            tokens = np.where(np.isinf(self.needs[:, 0]), -1, self.needs[:, 0])
            longest = int(np.argmax(tokens))
            fits = np.flatnonzero((self.needs <= room).all(axis=1))
            if len(fits) and tokens[longest] < self.limits.tokens:
                piece = self.take(int(fits[np.argmax((self.needs[fits] / self.size) @ (room / self.size))]))
            elif tokens[longest] > 0:  # cut what is left over, or what is longer than a sequence
                piece = self.pieces[longest]
                loss_left = piece.loss[piece.start] + int(room[2])
                end = min(piece.start + int(room[0]), int(np.searchsorted(piece.loss, loss_left, "right")) - 1, piece.end)
                if end <= piece.start:
                    break
                piece = self._cut(self.take(longest), end)
            else:
                break
            chosen.append(piece)
            room -= piece.needs()
        return self._cut_back(chosen)

    def _cut(self, piece: Piece, end: int) -> Piece:
        """The piece up to ``end``; the rest waits."""
        if end < piece.end:
            self.put(replace(piece, start=end))
        return replace(piece, end=end)

    def _cut_back(self, chosen: list[Piece]) -> list[Piece]:
        """The sequence itself if it is full, else as much of it as makes a power of two."""
        total = sum(p.end - p.start for p in chosen)
        over = 0 if total == self.limits.tokens else total - (1 << (total.bit_length() - 1))
        while over:
            piece = chosen.pop()
            end = max(piece.start, piece.end - over)
            over -= piece.end - end
            piece = self._cut(piece, end)
            if piece.end > piece.start:
                chosen.append(piece)
        return chosen

    def pack(self, examples: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield sequences, each full or of a power of two of tokens. Examples without tokens are left out."""
        for example in examples:
            if example.end:
                self.put(example)
            while self.pieces.count(None) < WAITING // 2:
                yield self.sequence()
        while self.pieces.count(None) < WAITING:
            yield self.sequence()


def _pieces(examples: Iterable[Piece], limits: Limits) -> Iterator[pa.RecordBatch]:
    """The packed pieces of one task."""
    from pyspark import TaskContext
    names = [field.split()[0] for field in PIECE.split(", ")]
    types = [pa.binary() if name == "ids" else pa.int64() for name in names]
    rows, tokens, number = [], 0, TaskContext.get().partitionId() << 36

    def batch() -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
    for sequence in Packer(limits).pack(examples):
        offset = 0
        for p in sequence:
            length, _, n_loss = p.needs()
            rows.append((p.doc_id, p.start, length, n_loss, p.ids[p.start:p.end].astype("<u4").tobytes(), len(p.ids), number, offset))
            offset += length
        number, tokens = number + 1, tokens + offset
        if tokens > BATCH_TOKENS:
            yield batch()
            rows, tokens = [], 0
    yield batch()


def pack_examples(examples: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", ids_col: str = "ids",
                  loss_col: str | None = "loss") -> DataFrame:
    """Pack examples of token ids (an array of integers) into sequences.

    ``loss_col`` holds an array of booleans, as long as the ids, that marks the tokens that bear loss; where
    it is null, or None is given, all do. Returns a row for each piece of an example: doc_id, start (the
    example's tokens before it), length, n_loss, ids (little-endian unsigned 32-bit), doc_tokens (of the
    whole example), sequence_id, and offset, its place in the sequence. Null or empty ids make no piece.
    Equal rows are packed each on its own. An empty table gives no sequences.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each():
            for batch in batches:
                for doc_id, ids, loss in zip(*(c for c in batch.columns)):
                    ids = np.array(ids.as_py() or [], np.uint32)
                    bears = np.ones(len(ids), bool) if loss.as_py() is None else np.array(loss.as_py(), bool)
                    yield Piece(doc_id.as_py(), ids, np.concatenate([[0], np.cumsum(bears)]), 0, len(ids))
        return _pieces(each(), limits)
    loss = F.lit(None).cast("array<boolean>") if loss_col is None else F.col(loss_col)
    return examples.select(F.col(id_col).cast("long").alias("doc_id"), F.col(ids_col).alias("ids"), loss.alias("loss")
                           ).mapInArrow(pack, PIECE)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), id_col: str = "doc_id",
                   text_col: str = "text", run_bytes: int = RUN_BYTES) -> DataFrame:
    """Encode every whole text, append ``end_id``, and pack the ids as ``pack_examples`` does; all bear loss.

    A null text counts as empty, so it is packed as its end id alone. Smaller ``run_bytes`` save memory and
    take more time; the result is the same.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of(tokenizer, run_bytes)

        def each():
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                    n = len(ids) + 1
                    yield Piece(doc_id, np.append(ids, np.uint32(end_id)), np.arange(n + 1), 0, n)
        return _pieces(each(), limits)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(pack, PIECE)


def packing_query(spark, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; the ids are given by their checksum."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"), 1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "n_loss")
