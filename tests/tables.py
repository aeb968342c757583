"""Write small source tables, built in a test, as parquet files a job can read."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from marketlens.schemas import SOURCE_SCHEMAS

_ARROW = {
    T.StringType: pa.string(),
    T.DoubleType: pa.float64(),
    T.IntegerType: pa.int32(),
    T.TimestampNTZType: pa.timestamp("us"),
    T.BinaryType: pa.binary(),
}


def arrow_schema(schema: T.StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, _ARROW[type(f.dataType)]) for f in schema.fields])


def write_tables(**tables: list[dict]) -> str:
    """A new folder holding every source table; tables not given are empty."""
    root = tempfile.mkdtemp(prefix="marketlens-tables-")
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        arrow = arrow_schema(schema)
        columns = {f.name: [r.get(f.name) for r in rows] for f in arrow}
        pq.write_table(pa.table(columns, schema=arrow), os.path.join(root, f"{name}.parquet"))
    return root
