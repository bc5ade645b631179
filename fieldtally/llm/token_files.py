"""Token ids in files of independent zstandard frames, one for each document.

A file is a sequence of zstandard frames with a seek table at its end, in the public "seekable"
layout: any zstandard tool can unpack it, and a reader that knows the table unpacks just the
documents it wants. Each frame holds a document's ids as little-endian unsigned 32-bit numbers. A
skippable frame before the seek table holds the documents' numbers (doc_id, 64-bit).

Files are opened through Arrow's file systems, so the folder may be on a shared disk, HDFS or an
object store that Arrow knows.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.tokenize import TextEncoder, tokenizer_path
from fieldtally.session import run_dir

# Numbers of the layout: skippable frames, the seek table's frame and its footer.
IDS_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
NO_ID = -(1 << 63)  # stands for a null doc_id
BATCH_BYTES = 8_000_000


def write_file(stream, documents: Iterable[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Write (doc_id, ids) pairs; returns the number of documents and of ids."""
    import xxhash
    import zstandard
    pack, doc_ids, table = zstandard.ZstdCompressor(write_checksum=True).compress, [], []
    for doc_id, ids in documents:
        data = np.ascontiguousarray(ids, "<u4").tobytes()
        frame = pack(data)
        stream.write(frame)
        doc_ids.append(doc_id)
        table.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
    packed_ids = pack(np.array(doc_ids, "<i8").tobytes())
    stream.write(struct.pack("<II", IDS_MAGIC, len(packed_ids)) + packed_ids)
    entries = np.array(table, ENTRY)
    stream.write(struct.pack("<II", TABLE_MAGIC, entries.nbytes + 9) + entries.tobytes())
    stream.write(struct.pack("<IBI", len(entries), CHECKSUMS, SEEKABLE_MAGIC))
    return len(entries), int(entries["size"].sum(dtype=np.int64)) // 4


def read_file(file, wanted: set[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """Yield (doc_id, number of ids before it in the file, ids as bytes), unpacking only wanted documents."""
    import xxhash
    import zstandard
    unpack, size = zstandard.ZstdDecompressor().decompress, file.size()
    file.seek(size - 9)
    n, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file has no seek table")
    table_at = size - 9 - n * ENTRY.itemsize - 8
    file.seek(table_at + 8)
    table = np.frombuffer(file.read(n * ENTRY.itemsize), ENTRY)
    ends = np.cumsum(table["packed"], dtype=np.int64)
    ids_at = int(ends[-1]) if n else 0
    file.seek(ids_at + 8)
    doc_ids = np.frombuffer(unpack(file.read(table_at - ids_at - 8)), "<i8") if n else []
    before = np.cumsum(table["size"], dtype=np.int64) - table["size"]
    at = None
    for i, doc_id in enumerate(map(int, doc_ids)):
        if wanted is None or doc_id in wanted:
            start = int(ends[i]) - int(table["packed"][i])
            if start != at:
                file.seek(start)
            data, at = unpack(file.read(int(table["packed"][i]))), int(ends[i])
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != table["checksum"][i]:
                raise ValueError(f"document {doc_id}: the checksum doesn't fit")
            yield doc_id, int(before[i]) // 4, data


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id``, and write files in ascending order of doc_id.

    Returns a row for each file: path, n_docs, n_tokens, and ``start``, the number of ids in all files
    before it. Each attempt at a task writes a new file, and only those of attempts that ended well are
    returned, so lost executors do no harm. Null texts count as empty; documents with a null id come
    first, and rows of equal id in any order. An empty table gives no files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        from pyarrow.fs import FileSystem
        encoder, first = TextEncoder.of(tokenizer), []

        def documents():
            for batch in batches:
                ids = batch.column(0).fill_null(NO_ID).to_pylist()
                first.extend(ids[:1] if not first else [])
                for doc_id, tokens in zip(ids, encoder.encode(batch.column(1))):
                    yield doc_id, np.append(tokens, np.uint32(end_id))
        waiting = documents()
        one = next(waiting, None)
        if one is None:
            return
        system, root = FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.tokens.zst"
        with system.open_output_stream(f"{root}/{name}", compression=None) as stream:
            n_docs, n_tokens = write_file(stream, (d for part in ([one], waiting) for d in part))
        yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "first_id": first[0], "n_docs": n_docs, "n_tokens": n_tokens}])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    files = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        write, "path string, first_id long, n_docs long, n_tokens long").collect()  # a row for each file
    start, index = 0, []
    for f in sorted(files, key=lambda f: f["first_id"]):
        index.append((f["path"], f["n_docs"], f["n_tokens"], start))
        start += f["n_tokens"]
    return docs.sparkSession.createDataFrame(index, "path string, n_docs long, n_tokens long, start long")


def read_tokens(files: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, start, ids) of all documents in the files, or of those asked for.

    ``start`` is the number of ids in all documents before it, ``ids`` the bytes of its little-endian
    unsigned 32-bit ids. Every frame's checksum is verified.
    """
    wanted = None if doc_ids is None else set(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem
        for path, start in ((r["path"], r["start"]) for batch in batches for r in batch.to_pylist()):
            system, name = FileSystem.from_uri(path)
            rows, size = [], 0
            with system.open_input_file(name) as file:
                for doc_id, before, data in read_file(file, wanted):
                    rows.append((None if doc_id == NO_ID else doc_id, start + before, data))
                    size += len(data)
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
            yield _batch(rows)
    return files.select("path", "start").repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, starts, data = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(data, pa.binary())],
                                      ["doc_id", "start", "ids"])


def token_files_query(spark, folder: str) -> DataFrame:
    """Write all documents as token ids, read them back, and return each document's place and checksum."""
    files = write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path("word_bpe_49k.json"), 2,
                         run_dir(spark, "token-files"))
    return read_tokens(files).select("doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
