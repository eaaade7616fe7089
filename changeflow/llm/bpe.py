"""Byte-level BPE for a whole corpus, encoding each distinct word once.

1. Every text is cut into words (with the white space before them) and their
   positions.  Tasks write the positions of a few million words as one block,
   which lists its distinct words.
2. The words are shuffled by their hash, so all blocks' copies of a word meet
   and it is encoded once.
3. The ids go back to the blocks, which put them together by position.

Only distinct words and packed positions are shuffled, never one row per word,
and a word that fills a third of the corpus is one entry of each block.
Decoding looks up the bytes of each id in the tokenizer's table.

Null and empty texts have no ids.  Repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.arrow import slices
from changeflow.llm.pieces import SPACED_PIECES

#: How the rank files' tokenizers split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose positions form one block (a task's memory is about 40 bytes for each).
BLOCK_WORDS = 2_500_000
#: zstandard level of what is shuffled
LEVEL = 9
#: part of the rows that carry positions
POSITIONS = -1


@lru_cache(maxsize=2)
def token_bytes(rank_file: str) -> dict[int, bytes]:
    """The bytes that each id of a rank file stands for."""
    with open(rank_file, "rb") as lines:
        return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}


def _pack(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays, all first bytes together, then all second bytes, and so on."""
    packer, out = zstandard.ZstdCompressor(level=LEVEL), []
    for values in arrays:
        planes = np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4).T
        frame = packer.compress(planes.tobytes())
        out += [len(frame).to_bytes(8, "little"), frame]
    return b"".join(out)


def _unpack(packed: bytes) -> list[np.ndarray]:
    unpacker, out, at = zstandard.ZstdDecompressor(), [], 0
    while at < len(packed):
        size = int.from_bytes(packed[at:at + 8], "little")
        planes = np.frombuffer(unpacker.decompress(packed[at + 8:at + 8 + size]), np.uint8)
        out.append(np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").reshape(-1))
        at += 8 + size
    return out


def _block_rows(block: int, words: list[str], docs: list[tuple[int | None, np.ndarray]], parts: int) -> pa.RecordBatch:
    positions = np.concatenate([own for _, own in docs])
    # frequent words get small numbers, which pack well
    by_count = np.argsort(-np.bincount(positions, minlength=len(words)), kind="stable")
    number = np.empty(len(words), np.uint32)
    number[by_count] = np.arange(len(words), dtype=np.uint32)
    raw = [words[i].encode() for i in by_count.tolist()]
    part = np.fromiter((crc32(word) % parts for word in raw), np.int64, len(raw))
    order = np.argsort(part, kind="stable")
    present, firsts = np.unique(part[order], return_index=True)
    rows = [{"block": block, "part": POSITIONS, "doc_ids": [doc_id for doc_id, _ in docs], "packed": _pack(
        part, np.array([len(own) for _, own in docs]), number[positions]), "words": None}]
    for name, own in zip(present.tolist(), np.split(order, firsts[1:]), strict=True):
        chosen = [raw[i] for i in own]
        rows.append({"block": block, "part": name, "doc_ids": None, "packed": _pack(np.array([len(w) for w in chosen])),
                     "words": zstandard.compress(b"".join(chosen), LEVEL)})
    return pa.RecordBatch.from_pylist(rows, pa.schema(BLOCK_FIELDS))


BLOCK_FIELDS = [("block", pa.int64()), ("part", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                ("packed", pa.binary()), ("words", pa.binary())]
BLOCK_DDL = "block long, part int, doc_ids array<long>, packed binary, words binary"


def _cut_blocks(docs: DataFrame, parts: int) -> DataFrame:
    """Blocks of word positions, and the distinct words of each block by part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        index: dict[str, int] = defaultdict(lambda: len(index))
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    words = SPACED_PIECES.findall(text or "")
                    held.append((doc_id, np.fromiter(map(index.__getitem__, words), np.uint32, len(words))))
                    size += len(words)
                if size >= BLOCK_WORDS:
                    yield _block_rows(block, list(index), held, parts)
                    index.clear()
                    block, held, size = block + 1, [], 0
        if held:
            yield _block_rows(block, list(index), held, parts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCK_DDL)


def _encode_words(blocks: DataFrame, rank_file: str) -> DataFrame:
    """Replace each part's words by their ids; rows with positions pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {token: rank for rank, token in token_bytes(rank_file).items()}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != POSITIONS:
                    joined = zstandard.decompress(row["words"])
                    ends = np.cumsum(_unpack(row["packed"])[0], dtype=np.int64).tolist()
                    ids = []
                    for start, end in zip([0, *ends], ends, strict=False):
                        word = joined[start:end]
                        if (own := known.get(word)) is None:
                            own = known[word] = encoding.encode_ordinary(word.decode())
                        ids.append(own)
                    row |= {"words": None, "packed": _pack(
                        np.fromiter(map(len, ids), np.uint32, len(ids)),
                        np.array([i for own in ids for i in own], np.uint32))}
                yield pa.RecordBatch.from_pylist([row], pa.schema(BLOCK_FIELDS))

    # rows with positions are spread over all tasks and wait for the second shuffle
    target = F.when(F.col("part") == POSITIONS, F.xxhash64("block")).otherwise(F.col("part"))
    return blocks.repartition(target).mapInArrow(run, BLOCK_DDL)


def _put_together(rows: pa.Table) -> pa.Table:
    """The ids of one block's documents."""
    replies = {row["part"]: row for row in rows.to_pylist()}
    positions = replies.pop(POSITIONS)
    part, n_words, words = _unpack(positions["packed"])
    if set(replies) != set(part.tolist()):
        raise RuntimeError("a block misses ids of some of its words; its input was not read alike twice")
    own = [_unpack(replies[name]["packed"]) for name in sorted(replies)]
    counts = np.zeros(len(part), np.int64)
    starts = np.zeros(len(part), np.int64)
    ids = np.zeros(0, "<u4")
    if own:
        order = np.argsort(part, kind="stable")
        counts[order] = np.concatenate([c for c, _ in own])
        starts[order] = np.cumsum(counts[order]) - counts[order]
        ids = np.concatenate([i for _, i in own]).astype("<u4")
    out, at = [], 0
    for n in n_words.tolist():
        which = words[at:at + n]
        long = counts[which]
        ends = np.cumsum(long)
        places = np.repeat(starts[which] - ends + long, long) + np.arange(ends[-1] if n else 0)
        out.append(ids[places].tobytes())
        at += n
    return pa.table({"doc_id": pa.array(positions["doc_ids"], pa.int64()), "ids": pa.array(out, pa.binary())})


def encode_texts(spark: SparkSession, docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids``: the token ids of each text as little-endian unsigned 32-bit integers."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    encoded = _encode_words(_cut_blocks(docs, parts), rank_file)
    return encoded.groupBy("block").applyInArrow(_put_together, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(rank_file)
        for batch in batches:
            for part in slices(batch, "ids"):
                texts = [b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                         for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
