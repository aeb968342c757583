"""Headered CSV files that round-trip free text exactly.

Review messages hold line breaks (``\\n`` and ``\\r\\n``), double quotes,
leading and trailing white space, no-break spaces and emoji. Written with
quotes doubled and white space kept, and read back with ``multiLine``
and the same quoting, each record comes back whole and unchanged. Without
``multiLine`` a quoted line break splits one record into two broken rows.

``multiLine`` makes a file unsplittable (one task per file), so writers
should produce many files of moderate size rather than one large file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Read-side stand-in for a quoted empty field (an empty string), so that it
# is not taken for the unquoted empty field that encodes NULL.
_EMPTY_MARK = "\u0000"

FILE_ROWS = 1_000_000

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV to a new folder ``path`` (an existing one is an error).

    NULL is an empty field and an empty string is a quoted empty field, so
    the two stay apart when read back. No file has more than ``FILE_ROWS`` rows,
    as files with line breaks in their texts can't be split."""
    df.write.mode("errorifexists").options(**_COMMON).option("maxRecordsPerFile", FILE_ROWS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, lenient: bool = False, multi_line: bool = True
) -> DataFrame:
    """Read headered CSV with an explicit schema.

    With ``multi_line`` quoted records may span lines (needed for free text);
    without it each file can be split across tasks. An unquoted empty field
    reads as NULL and a quoted one as the empty string. A value that does not
    parse as its column's type fails the read, or with ``lenient`` becomes NULL.
    """
    raw = (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("multiLine", "true" if multi_line else "false")
        .option("emptyValue", _EMPTY_MARK)
        .option("mode", "PERMISSIVE" if lenient else "FAILFAST")
        .csv(path)
    )
    strings = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return raw.select(
        *[
            F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)).alias(c) if c in strings else F.col(c)
            for c in raw.columns
        ]
    )


def header_schema(spark: SparkSession, path: str, declared: T.StructType) -> T.StructType:
    """A read schema in the files' own column order: declared types, strings for unknown columns.

    Spark applies a CSV schema by position, so it is built from the header,
    which is the only part read here.
    """
    header = spark.read.options(**_COMMON).option("inferSchema", "false").csv(path).columns
    types = {f.name: f.dataType for f in declared.fields}
    return T.StructType([T.StructField(c, types.get(c, T.StringType()), True) for c in header])
