"""Bounded pieces of Arrow batches, and words cut from text as bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
# bytes.split() and bytes.lower() treat exactly these, and only A-Z, specially.


def slices(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``max_bytes`` of text, so that a task's
    memory follows its longest text and not the length of a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes.astype(np.int64)) // max_bytes
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(a, b - a)


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def with_columns(batch: pa.RecordBatch, **more: pa.Array) -> pa.RecordBatch:
    """The batch with further columns; a column of the same name is replaced."""
    kept = [n for n in batch.schema.names if n not in more]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *more.values()], [*kept, *more])


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of the table has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
