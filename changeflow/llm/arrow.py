"""Run Python on Arrow batches of a document table, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that one slice holds, unless a single text is longer.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``size`` bytes of ``column`` (one row at least)."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = pc.cumulative_sum(pc.cast(lengths, pa.int64())).to_numpy()
    start, before = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(ends.searchsorted(before + size, side="right")))
        yield batch.slice(start, stop - start)
        start, before = stop, int(ends[stop - 1])


def append_columns(frame: DataFrame, added: str, make: Callable[[pa.RecordBatch], list],
                   text: str = "text", size: int = SLICE_BYTES) -> DataFrame:
    """``frame`` with columns computed in Python from each slice of rows.

    ``added`` is a DDL list of the new columns; ``make`` returns their values in
    that order.  An existing column of the same name is replaced.  ``size`` bounds a
    slice's bytes of ``text``.
    """
    new = T.StructType.fromDDL(added)
    names = [f.name for f in new.fields]
    kept = [c for c in frame.columns if c not in names]
    schema = T.StructType([frame.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in new.fields]
        for batch in batches:
            for part in slices(batch, text, size):
                columns = [v if isinstance(v, pa.Array) else pa.array(v, t)
                           for v, t in zip(make(part), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + columns, kept + names)

    return frame.mapInArrow(run, schema)
