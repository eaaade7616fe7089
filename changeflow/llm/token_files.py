"""Token-id files that readers can open at any document.

A file is a row of independent zstandard frames, one per document and each with
a content checksum, followed by two skippable frames: the ids of the documents,
then the seek table of the public zstandard seekable format (compressed size,
content size and checksum of every frame).  Any zstandard tool can therefore
decompress a whole file, while ``read_documents`` fetches the tail and only the
frames asked for.

Documents lie in ascending ``doc_id`` order over the files; null ids come first,
and equal ids are ordered by text.  A null or empty text is the end token alone.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.arrow import slices
from changeflow.llm.pieces import piece_encoder
from changeflow.session import fresh_dir

SKIPPABLE_IDS, SKIPPABLE_SEEK, SEEK_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
NO_ID = -(1 << 63)  # stands for a null doc_id in a file
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or plain path, and the path in it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


class TokenFileWriter:
    """Appends one frame per document to an open binary file."""

    def __init__(self, sink, level: int = 3):
        self.sink = sink
        self.packer = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.sink.write(frame)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)

    def finish(self) -> None:
        own = np.array(self.doc_ids, "<i8").tobytes()
        table = np.array(self.entries, ENTRY).tobytes()
        self.sink.write(struct.pack("<II", SKIPPABLE_IDS, len(own)) + own)
        self.sink.write(struct.pack("<II", SKIPPABLE_SEEK, len(table) + 9) + table)
        self.sink.write(struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEK_MAGIC))


@dataclass
class TokenFileIndex:
    """What the tail of a file says: documents, their frames and where each frame starts."""

    doc_ids: np.ndarray
    entries: np.ndarray
    starts: np.ndarray


def read_index(source) -> TokenFileIndex:
    """Read the seek table and document ids of an open file."""
    size = source.size()
    source.seek(size - 9)
    count, flags, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEK_MAGIC or flags != HAS_CHECKSUMS:
        raise ValueError("not a token file: no seek table at its end")
    source.seek(size - 9 - 12 * count - 8 - 8 * count)
    tail = source.read(8 * count + 8 + 12 * count)
    entries = np.frombuffer(tail[8 * count + 8:], ENTRY)
    starts = np.concatenate([[0], np.cumsum(entries["packed"], dtype=np.int64)])
    return TokenFileIndex(np.frombuffer(tail[:8 * count], "<i8"), entries, starts)


def read_documents(source, index: TokenFileIndex, which: Iterable[int]) -> Iterator[tuple[int | None, bytes]]:
    """``(doc_id, ids)`` of the documents at the given places of a file; checksums are verified."""
    unpacker = zstandard.ZstdDecompressor()
    for i in which:
        source.seek(int(index.starts[i]))
        entry = index.entries[i]
        ids = unpacker.decompress(source.read(int(entry["packed"])), max_output_size=int(entry["plain"]))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entry["check"]:
            raise ValueError(f"document {i} fails its checksum")
        yield None if index.doc_ids[i] == NO_ID else int(index.doc_ids[i]), ids


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs`` into files in ``folder``; returns their manifest.

    The manifest (``file, first_token, n_documents, n_tokens`` in file order) is a
    table in ``folder``.  A repeated task writes a new file, and only files named
    in the committed manifest count, so lost executors leave no half-written data.
    Readers and writers need a folder that pyarrow can open (a mounted path, or a
    URI of a supported store).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_store(f"{folder}/ids-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.zst")
        encoder, end, writer, tokens = piece_encoder(tokenizer, True), end_id.to_bytes(4, "little"), None, 0
        for batch in batches:
            for part in slices(batch, "text"):
                if writer is None:
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    writer = TokenFileWriter(store.open_output_stream(path, compression=None))
                ids = encoder.encode(part.column("text").to_pylist())
                for doc_id, own in zip(part.column("doc_id").to_pylist(), ids, strict=True):
                    writer.add(doc_id, own + end)
                    tokens += len(own) // 4 + 1
        if writer:
            writer.finish()
            writer.sink.close()
            yield pa.RecordBatch.from_pylist([{
                "part": TaskContext.get().partitionId(), "file": path.rpartition("/")[2],
                "n_documents": len(writer.entries), "n_tokens": tokens}])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(run, "part long, file string, n_documents long, n_tokens long").write.parquet(
        f"{folder}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/written").select(
        "file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token"), "n_documents", "n_tokens")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """All documents of the files: ``doc_id, start`` (tokens before it), ``n_tokens, ids_crc32``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _open_store(f"{folder}/{row['file']}")
                with store.open_input_file(path) as source:
                    index, start = read_index(source), row["first_token"]
                    for first in range(0, len(index.doc_ids), 10_000):
                        rows = []
                        which = range(first, min(first + 10_000, len(index.doc_ids)))
                        for doc_id, ids in read_documents(source, index, which):
                            rows.append((doc_id, start, len(ids) // 4, crc32(ids)))
                            start += len(ids) // 4
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(v, pa.int64()) for v in zip(*rows, strict=True)],
                            ["doc_id", "start", "n_tokens", "ids_crc32"])

    # about one file a task; without a number, adaptive execution would join the few rows in one task
    return manifest.repartition(max(1, manifest.count()), "file").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digests(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write ``docs`` as token files in a new scratch folder and read every document back."""
    folder = fresh_dir(spark, "token-ids")
    return read_token_files(write_token_files(spark, docs, tokenizer, folder, end_id), folder)
