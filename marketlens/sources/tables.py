"""Typed readers for the marketplace source tables.

A table ``name`` lives at ``{root}/{name}.parquet`` (a file or a folder of
part files). Reading checks the stored schema against the declared one
from :mod:`marketlens.schemas` using only file footers, then projects the
declared columns in declared order so that column pruning still reaches
the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.schemas import SOURCE_SCHEMAS
from marketlens.sources.csv_io import header_schema, read_csv


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` when ``actual`` misses or retypes a declared column."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType:
            problems.append(f"column {f.name} is {stored[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one declared source table, failing on a missing or mistyped column."""
    declared = SOURCE_SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


# Tables whose free text may hold line breaks inside quoted fields.
MULTI_LINE_TABLES = ("order_reviews",)


def read_source_csv(
    spark: SparkSession, path: str, name: str, lenient: bool = False, multi_line: bool | None = None
) -> DataFrame:
    """Read a headered CSV export of table ``name`` with its declared types.

    Columns are matched by header name (exports may add or reorder
    columns); a declared column missing from the header fails the read.
    Records of the review table may span lines inside quotes; the other
    tables are read line by line, so their files split across tasks, unless
    ``multi_line`` says that their text may hold line breaks, too.
    """
    declared = SOURCE_SCHEMAS[name]
    schema = header_schema(spark, path, declared)
    check_schema(name, schema, declared)
    multi_line = name in MULTI_LINE_TABLES if multi_line is None else multi_line
    return read_csv(spark, path, schema, lenient=lenient, multi_line=multi_line).select(
        *[f.name for f in declared.fields]
    )


@dataclass
class MarketTables:
    """Lazy handles on the source tables under one root folder.

    Each attribute access builds (once) a DataFrame over the parquet files;
    nothing is read until an action runs.
    """

    spark: SparkSession
    root: str
    _frames: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.root, name)
        return self._frames[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def translation(self) -> DataFrame:
        return self.table("category_translation")

    @property
    def boundaries(self) -> DataFrame:
        return self.table("state_boundaries")


def load_tables(spark: SparkSession, root: str) -> MarketTables:
    return MarketTables(spark, root)
