"""Find out which documents share keys, with packed arrays in place of one row per key.

Tasks gather the keys of many documents, keep one document for each key and send
it to the part of the key space that the key belongs to.  There the documents of
all tasks meet.  Documents that share a key with another one of their own task
learn it at once, so a key that a third of all documents hold arrives once for
each task and not once for each document.  The answers return in bulk to the
home of each document, a hash bucket of ids.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["part", "settled", "doc_ids", "counts", "keys"]
DDL = "part int, settled boolean, doc_ids binary, counts binary, keys binary"
SCHEMA = pa.schema(zip(FIELDS, (pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()), strict=True))


def combined(keys: np.ndarray, parts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of each key, and what is stored of it there: its lowest ``width`` bytes."""
    return ((keys >> np.uint64(40)) % np.uint64(parts)).astype(np.int64), keys.astype(f"<u{width}")


def _first_of_key(docs: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort by key and document without repeats; also the first document of each entry's key, and the last."""
    order = np.lexsort((docs, keys))
    docs, keys = docs[order], keys[order]
    new_key = np.append(True, keys[1:] != keys[:-1])
    fresh = new_key | np.append(True, docs[1:] != docs[:-1])
    docs, keys, new_key = docs[fresh], keys[fresh], new_key[fresh]
    starts = np.flatnonzero(new_key)
    sizes = np.diff(np.append(starts, len(keys)))
    return docs, keys, np.repeat(docs[starts], sizes), np.repeat(docs[starts + sizes - 1], sizes), new_key


def _told(docs: np.ndarray, first: np.ndarray, last: np.ndarray, later_only: bool) -> np.ndarray:
    return docs != first if later_only else first != last


def _packed(part: int, settled: bool, docs: np.ndarray, keys: np.ndarray) -> dict:
    """Keys in document order, with the number of keys of each document."""
    order = np.argsort(docs, kind="stable")
    ids, counts = np.unique(docs, return_counts=True)
    return {"part": part, "settled": settled, "doc_ids": ids.astype("<i8").tobytes(),
            "counts": counts.astype("<u4").tobytes(), "keys": keys[order].tobytes()}


def rows_to_send(docs: np.ndarray, keys: np.ndarray, parts: int, width: int, later_only: bool) -> pa.RecordBatch:
    """What a task sends for the keys of its documents."""
    docs, keys, first, last, new_key = _first_of_key(docs, keys)
    part, stored = combined(keys, parts, width)
    rows = []
    for settled, chosen in ((False, new_key), (True, _told(docs, first, last, later_only))):
        own = np.flatnonzero(chosen)
        own = own[np.argsort(part[own], kind="stable")]
        names, starts = np.unique(part[own], return_index=True)
        rows += [_packed(name, settled, docs[group], stored[group])
                 for name, group in zip(names.tolist(), np.split(own, starts[1:]), strict=False)]
    return pa.RecordBatch.from_pylist(rows, SCHEMA)


def home_of(doc_id: str, text: str, homes: int) -> Column:
    """The home of a document; those without an id are spread by their text."""
    return (F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.col(text), F.lit("")).cast("binary")) % homes).cast("int")


#: Settled keys of a part that a task gathers before it passes them on.
SETTLED = 1_000_000
REPLY_DDL = "home int, part int, doc_ids binary, counts binary, keys binary"


def replies(sent: DataFrame, width: int, later_only: bool, homes: int, notes: np.dtype | None = None) -> DataFrame:
    """Tell documents which of their keys others hold too, packed by the documents' home.

    With ``later_only``, a document learns only of keys that a smaller id holds.
    ``notes`` is the type of the values that come with ``note``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        settled: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                ids, counts = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["counts"], "<u4")
                held = (settled if row["settled"] else waiting)[row["part"]]
                held.append((np.repeat(ids, counts), np.frombuffer(row["keys"], notes if row["part"] < 0 else f"<u{width}")))
                if row["settled"] and sum(len(keys) for _, keys in held) > SETTLED:
                    yield _sent_home(row["part"], *(np.concatenate(x) for x in zip(*held, strict=True)), homes)
                    held.clear()
        for part, held in settled.items():
            if held:
                yield _sent_home(part, *(np.concatenate(x) for x in zip(*held, strict=True)), homes)
        while waiting:
            part, held = waiting.popitem()
            docs, keys, first, last, _ = _first_of_key(*(np.concatenate(x) for x in zip(*held, strict=True)))
            told = _told(docs, first, last, later_only)
            yield _sent_home(part, docs[told], keys[told], homes)

    return sent.repartition("part").mapInArrow(run, REPLY_DDL)


def _sent_home(part: int, docs: np.ndarray, keys: np.ndarray, homes: int) -> pa.RecordBatch:
    ids, which = np.unique(docs, return_inverse=True)
    home = np.fromiter((crc32(b"%d" % i) % homes for i in ids.tolist()), np.int64, len(ids))[which]
    order = np.argsort(home, kind="stable")
    names, starts = np.unique(home[order], return_index=True)
    rows = []
    for name, own in zip(names.tolist(), np.split(order, starts[1:]), strict=False):
        row = _packed(part, True, docs[own], keys[own])
        rows.append([name, part, row["doc_ids"], row["counts"], row["keys"]])
    types = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      ["home", "part", "doc_ids", "counts", "keys"])


def told_keys(rows: pa.Table, width: int) -> dict[int, np.ndarray]:
    """What the replies of one home say: the keys of each document, as ``comparable`` makes them."""
    docs, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for row in rows.to_pylist():
        docs.append(np.repeat(np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["counts"], "<u4")))
        own = np.frombuffer(row["keys"], f"<u{width}").astype(np.uint64)
        keys.append(own if width == 8 else own | np.uint64(row["part"] << 32))
    docs, keys = np.concatenate(docs), np.concatenate(keys)
    order = np.argsort(docs, kind="stable")
    names, starts = np.unique(docs[order], return_index=True)
    return dict(zip(names.tolist(), np.split(keys[order], starts[1:]), strict=False))


def comparable(keys: np.ndarray, parts: int, width: int) -> np.ndarray:
    """Keys in the form in which replies name them."""
    if width == 8:
        return keys
    part, stored = combined(keys, parts, width)
    return stored.astype(np.uint64) | part.astype(np.uint64) << np.uint64(32)


def note(docs: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """One value for each document, to be sent to its home along with the answers.

    Notes travel under negative parts, spread by their first document.
    """
    return pa.RecordBatch.from_pylist([_packed(-1 - int(docs[0]) % 4096, True, docs, values)], SCHEMA)


def notes_and_told(rows: pa.Table, kind: np.dtype, width: int) -> tuple[list[tuple], dict[int, np.ndarray]]:
    """The notes of one home as ``(doc_id, value)``, and what its answers say."""
    is_note = [part < 0 for part in rows.column("part").to_pylist()]
    notes = []
    for row in rows.filter(pa.array(is_note)).to_pylist():
        docs = np.repeat(np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["counts"], "<u4"))
        notes += zip(docs.tolist(), np.frombuffer(row["keys"], kind), strict=True)
    return notes, told_keys(rows.filter(pa.array([not x for x in is_note])), width)


def gathered(batches: Iterable[pa.RecordBatch], keys_of: Callable[[dict], np.ndarray],
             send: Callable[[np.ndarray, np.ndarray], pa.RecordBatch], size: int = 1_500_000) -> Iterator[pa.RecordBatch]:
    """Call ``send`` with the document ids and keys of about ``size`` keys at a time."""
    from changeflow.llm.arrow import slices

    docs, keys, n = [], [], 0
    for batch in batches:
        for part in slices(batch, "text"):
            for row in part.select(["doc_id", "text"]).to_pylist():
                if row["doc_id"] is not None and len(own := keys_of(row)):
                    docs.append(np.full(len(own), row["doc_id"], np.int64))
                    keys.append(own)
                    n += len(own)
            if n >= size:
                yield send(np.concatenate(docs), np.concatenate(keys))
                docs, keys, n = [], [], 0
    if n:
        yield send(np.concatenate(docs), np.concatenate(keys))
