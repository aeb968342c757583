"""Source loading, validation and profiling jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.values import nan_to_null, normalise_nans
from marketlens.operators import cleaning as C
from marketlens.operators import profiling as Q
from marketlens.plans.fact import CLEAN_PRODUCTS_SQL, CLEAN_REVIEWS_SQL, ORDERS_FORWARD_FILL_SQL
from marketlens.schemas import PRODUCT_MEASURES, SOURCE_SCHEMAS, SOURCE_TABLES
from marketlens.session import new_run_dir
from marketlens.sources.csv_io import read_csv, write_csv
from marketlens.sources.tables import load_tables, read_source, read_source_csv


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = load_tables(spark, root)
    return {name: t.table(name) for name in SOURCE_TABLES}


def source_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return Q.null_profiles(_raw(spark, root))


def source_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profiles of the raw tables and of the tables as cleaned for the sales fact."""
    raw = _raw(spark, root)
    cleaned = {
        "order_reviews": C.clean_reviews(raw["order_reviews"]),
        "products": C.clean_products(raw["products"]),
        "shop_orders": C.forward_fill_orders(raw["shop_orders"]),
    }
    frames = []
    for name, df in raw.items():
        if name in cleaned:
            frames.append(Q.schema_profile(name, df, ["raw"]))
            frames.append(Q.schema_profile(name, cleaned[name], ["clean"]))
        else:
            frames.append(Q.schema_profile(name, df, ["raw", "clean"]))
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return reduce(lambda a, b: a.unionByName(b), [Q.duplicate_profile(n, df) for n, df in raw.items()])


def referential_checks(spark: SparkSession, root: str) -> DataFrame:
    return Q.referential_checks(_raw(spark, root))


def load_validate(spark: SparkSession, root: str, target: str, parallelism: int = 4) -> DataFrame:
    """Read every source table with its declared schema, write typed copies and quarantine.

    A missing or mistyped column raises before anything is written. NaN in
    double columns becomes NULL; no row is dropped. Under ``target``:
    ``typed/<table>`` holds every row, ``quarantine/<table>`` the rows that
    break a rule, with the rule names in ``broken_rules``; these folders
    must not exist yet. The tables are
    independent jobs, run from a few driver threads. Returns rows read and
    rows flagged per table, counted from the written files.
    """
    frames = {name: normalise_nans(read_source(spark, root, name)) for name in SOURCE_TABLES}

    def write(item: tuple[str, DataFrame]) -> DataFrame:
        name, df = item
        typed_path, bad_path = f"{target}/typed/{name}", f"{target}/quarantine/{name}"
        df.write.mode("errorifexists").parquet(typed_path)
        flagged = Q.flag_rows(spark.read.parquet(typed_path)).where(F.size("broken_rules") > 0)
        flagged.write.mode("errorifexists").parquet(bad_path)
        read_back = spark.read.parquet(typed_path).agg(F.count(F.lit(1)).alias("rows_read"))
        bad = spark.read.parquet(bad_path).agg(F.count(F.lit(1)).alias("rows_flagged"))
        return read_back.crossJoin(bad).select(F.lit(name).alias("table_name"), "rows_read", "rows_flagged")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(write, frames.items()))
    return reduce(lambda a, b: a.unionByName(b), counts)


def source_load_validate(spark: SparkSession, root: str) -> DataFrame:
    return load_validate(spark, root, new_run_dir(spark, "source_load"))


def reviews_csv_round_trip(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write the reviews as CSV files under ``folder`` and read them back with the declared schema."""
    write_csv(load_tables(spark, root).reviews, folder)
    return read_csv(spark, folder, SOURCE_SCHEMAS["order_reviews"])


def review_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    return reviews_csv_round_trip(spark, root, f"{new_run_dir(spark, 'review_csv')}/order_reviews_csv")


def csv_exports(spark: SparkSession, root: str, folder: str, parallelism: int = 4) -> dict[str, DataFrame]:
    """Write each table but the outlines as a headered CSV export under ``folder``, and read it back with its types.

    Any text may hold line breaks, so each file is read whole.
    """
    names = [name for name in SOURCE_TABLES if name != "state_boundaries"]

    def export(name: str) -> DataFrame:
        write_csv(read_source(spark, root, name), f"{folder}/{name}")
        return read_source_csv(spark, f"{folder}/{name}", name, multi_line=True)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(zip(names, pool.map(export, names)))


def content_counts(name: str, table: DataFrame) -> DataFrame:
    """One row with the table's rows, its values that are neither null nor NaN, and the characters of its texts."""
    filled = [F.count(nan_to_null(f.name) if _is_double(f.dataType) else F.col(f.name)) for f in table.schema]
    texts = [F.coalesce(F.sum(F.char_length(f.name)), F.lit(0)) for f in table.schema if isinstance(f.dataType, T.StringType)]
    characters = reduce(lambda a, b: a + b, texts, F.lit(0)).cast("long")
    return table.agg(F.count(F.lit(1)).alias("rows"), reduce(lambda a, b: a + b, filled).alias("filled_values"), characters.alias("characters")).select(
        F.lit(name).alias("table_name"), "rows", "filled_values", "characters"
    )


def csv_exports_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load all nine marketplace tables from CSV exports, and count what arrived of each."""
    loaded = csv_exports(spark, root, new_run_dir(spark, "csv_exports"))
    return reduce(DataFrame.unionAll, [content_counts(name, table) for name, table in loaded.items()])


# ------------------------------------------------------------------------- SQL


def _is_double(t: T.DataType) -> bool:
    return isinstance(t, T.DoubleType)


def _missing_sql(name: str, t: T.DataType) -> str:
    return f"({name} IS NULL OR isnan({name}))" if _is_double(t) else f"{name} IS NULL"


CSV_EXPORTS_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS rows, "
    + " + ".join(f"count(*) FILTER (WHERE NOT {_missing_sql(f.name, f.dataType)})" for f in schema.fields)
    + " AS filled_values, CAST("
    + " + ".join(["0", *[f"coalesce(sum(length({f.name})), 0)" for f in schema.fields if isinstance(f.dataType, T.StringType)]])
    + f" AS BIGINT) AS characters FROM {table}"
    for table, schema in SOURCE_SCHEMAS.items()
    if table != "state_boundaries"
)

SOURCE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE {_missing_sql(f.name, f.dataType)}) AS null_count FROM {table}"
    for table, schema in SOURCE_SCHEMAS.items()
    for f in schema.fields
)

_CLEAN_SOURCES = {
    "order_reviews": f"({CLEAN_REVIEWS_SQL})",
    "products": f"({CLEAN_PRODUCTS_SQL})",
    "shop_orders": f"({ORDERS_FORWARD_FILL_SQL})",
}

SOURCE_SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, '{table}' AS table_name, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, count(*) AS row_count, "
    f"count(*) FILTER (WHERE NOT {_missing_sql(f.name, f.dataType)}) AS non_null_count "
    f"FROM {(_CLEAN_SOURCES.get(table, table) if stage == 'clean' else table)}"
    for stage in ("raw", "clean")
    for table, schema in SOURCE_SCHEMAS.items()
    for f in schema.fields
)

DUPLICATE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows, "
    f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows, "
    f"(SELECT count(DISTINCT {schema.fields[0].name}) FROM {table}) AS distinct_keys"
    for table, schema in SOURCE_SCHEMAS.items()
)

REFERENTIAL_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, count({cc}) AS child_rows, "
    f"count({cc}) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{pc} = {c}.{cc})) AS orphan_rows FROM {c}"
    for c, cc, p, pc in Q.RELATIONS
)


def _rules_sql(schema: T.StructType) -> str:
    names = [f.name for f in schema.fields]
    conds = []
    ids = [n for n in names if n.endswith("_id") or n == "sigla"]
    if ids:
        conds.append("(" + " OR ".join(f"{n} IS NULL" for n in ids) + ")")
    zips = [n for n in names if n.endswith("zip_code_prefix")]
    if zips:
        conds.append("(" + " OR ".join(f"coalesce(NOT regexp_full_match({n}, '[0-9]{{5}}'), true)" for n in zips) + ")")
    if "review_score" in names:
        conds.append(
            "coalesce(NOT isnan(review_score) AND review_score NOT IN (1, 2, 3, 4, 5), false)"
        )
    negs = [n for n in names if n in ("price", "freight_value", "payment_value", *PRODUCT_MEASURES)]
    if negs:
        conds.append("(" + " OR ".join(f"coalesce({n} < 0 AND NOT isnan({n}), false)" for n in negs) + ")")
    return " OR ".join(conds) if conds else "false"


SOURCE_LOAD_VALIDATE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE {_rules_sql(schema)}) AS rows_flagged "
    f"FROM {table}"
    for table, schema in SOURCE_SCHEMAS.items()
)

REVIEW_CSV_INGEST_SQL = (
    "SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, "
    "review_creation_date, review_answer_timestamp FROM order_reviews"
)
