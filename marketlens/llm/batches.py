"""Arrow batches in and out of Python tasks, shared by the text operators.

A new column replaces an input column of the same name (compared without
case, as Spark does), so tables may carry any extra columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import DataType, StructField, StructType


def extended(schema: StructType, new: dict[str, DataType]) -> StructType:
    """``schema`` with the columns of ``new`` at its end."""
    taken = {name.lower() for name in new}
    kept = [field for field in schema if field.name.lower() not in taken]
    return StructType(kept + [StructField(name, kind) for name, kind in new.items()])


def extend(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    """The rows of ``batch`` with the columns of ``new`` at their end, as :func:`extended` orders them."""
    taken = {name.lower() for name in new}
    kept = {name: batch.column(i) for i, name in enumerate(batch.schema.names) if name.lower() not in taken}
    return pa.RecordBatch.from_pydict(kept | new)


def portions(batches: Iterator[pa.RecordBatch], name: str, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches: each ends with the row that fills ``size`` bytes of a string column, or elements of a list column."""
    for batch in batches:
        column = batch.column(name)
        length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        lengths = pc.fill_null(length(column), 0).to_numpy(zero_copy_only=False)
        full = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(full)) + 1).tolist(), len(full)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def utf8(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A string column as UTF-8 bytes; null reads as empty."""
    return [value or b"" for value in batch.column(name).cast(pa.binary()).to_pylist()]
