"""Hand-worked edge cases of the cleaning, join, report, calendar, text, map and forecast steps."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import dates
from marketlens.functions.reviews import review_class
from marketlens.functions.text import tokens
from marketlens.operators import cleaning as C
from marketlens.operators import reports as R
from marketlens.plans import fact, forecast
from marketlens.schemas import CUSTOMERS, ORDER_REVIEWS
from marketlens.sources.csv_io import read_csv, write_csv
from tables import write_tables


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


# ------------------------------------------------------------------ cleaning


def test_forward_fill_takes_the_last_value_above(spark):
    values = [None, "a", None, None, "b", None]
    rows = [(f"o{i}", ts(f"2018-01-01 10:0{i}:00"), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "order_id string, t timestamp_ntz, v string")
    out = C.forward_fill(df, ["t", "order_id"]).orderBy("t").collect()
    assert [r["v"] for r in out] == [None, "a", "a", "a", "b", "b"]


def test_forward_fill_carries_across_ranges_of_nulls(spark):
    # With as many ranges as rows, the third and fourth hold only a null and
    # must take 'a' from an earlier one.
    values = [None, "a", None, None, "b", None]
    rows = [(f"o{i}", datetime(2018, 1, 1 + i, 12), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "order_id string, t timestamp_ntz, v string").repartition(3)
    out = C.forward_fill(df, ["t", "order_id"], ranges=6).orderBy("t").collect()
    assert [r["v"] for r in out] == [None, "a", "a", "a", "b", "b"]


def test_forward_fill_breaks_timestamp_ties_by_order_id(spark):
    t0 = ts("2018-01-01 10:00:00")
    rows = [("b", t0, None), ("a", t0, 1.0), ("c", t0, None), ("d", ts("2018-01-01 09:00:00"), None)]
    df = spark.createDataFrame(rows, "order_id string, t timestamp_ntz, v double")
    out = {r["order_id"]: r["v"] for r in C.forward_fill(df, ["t", "order_id"]).collect()}
    assert out == {"d": None, "a": 1.0, "b": 1.0, "c": 1.0}


def test_median_fill_uses_mean_of_middle_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    out = [r["x"] for r in C.fill_with_medians(df, ["x"]).collect()]
    assert sorted(out) == [1.0, 2.0, 2.5, 2.5, 3.0, 10.0]


def test_approximate_median_is_a_value_between_the_middle_ranks(spark):
    values = [float(v) for v in range(1, 1001)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (None,)], "x double")
    v = C.column_medians(df, ["x"], exact=False).first()["x"]
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    assert below >= 0.49 * len(values) and above >= 0.49 * len(values)
    out = [r["x"] for r in C.fill_with_medians(df, ["x"], exact=False).collect()]
    assert sorted(out) == sorted(values + [v, v])


def test_clean_reviews_keeps_blank_text_and_nulls_nan_scores(spark):
    rows = [("r1", "o1", float("nan"), None, None, None, None), ("r2", "o1", 4.0, "", "  ", None, None)]
    out = {r["review_id"]: r for r in C.clean_reviews(spark.createDataFrame(rows, ORDER_REVIEWS)).collect()}
    assert out["r1"]["review_score"] is None
    assert (out["r1"]["review_comment_title"], out["r1"]["review_comment_message"]) == ("None", "No Comment")
    assert (out["r2"]["review_comment_title"], out["r2"]["review_comment_message"]) == ("", "  ")


# ---------------------------------------------------------------------- fact


def _fact_tables(**extra):
    base = dict(
        shop_orders=[
            dict(order_id="A", customer_id="cA", order_status="delivered", order_purchase_timestamp=ts("2018-01-01 10:00:00")),
            dict(order_id="B", customer_id="cB", order_status="delivered", order_purchase_timestamp=ts("2018-01-02 10:00:00")),
        ],
        order_items=[
            dict(order_id=o, order_item_id=i, product_id="p1", seller_id="s1", price=10.0 * i, freight_value=1.0,
                 shipping_limit_date=ts("2018-01-05 00:00:00"))
            for o in ("A", "B") for i in (1, 2)
        ],
        sellers=[dict(seller_id="s1", seller_zip_code_prefix="01037", seller_city="x", seller_state="SP")],
        products=[dict(product_id="p1", product_category_name="cama")],
        category_translation=[dict(product_category_name="cama", product_category_name_english="bed")],
        order_reviews=[
            dict(review_id=f"r{o}{k}", order_id=o, review_score=5.0, review_creation_date=ts("2018-01-09 00:00:00"),
                 review_answer_timestamp=ts("2018-01-10 00:00:00"))
            for o in ("A", "B") for k in (1, 2)
        ],
        order_payments=[
            dict(order_id="A", payment_sequential=s, payment_type="voucher", payment_installments=1, payment_value=5.0)
            for s in (1, 2, 3)
        ],
    )
    base.update(extra)
    return write_tables(**base)


def test_fact_grain_is_item_by_review_by_payment(spark):
    out = fact.sales_fact(spark, _fact_tables())
    counts = {r["order_id"]: (r["n"], r["unpaid"]) for r in out.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("payment_sequential").isNull()).alias("unpaid")).collect()}
    assert counts == {"A": (12, 0), "B": (4, 4)}


def test_untranslated_and_missing_categories_drop_from_the_fact(spark):
    root = _fact_tables(
        products=[dict(product_id="p1", product_category_name=None)],
        category_translation=[dict(product_category_name="cama", product_category_name_english="bed")],
    )
    assert fact.sales_fact(spark, root).count() == 0


# ------------------------------------------------------------------- reports


def test_satisfaction_shares_follow_their_class(spark):
    scores = [5.0] * 5 + [1.0] * 3 + [3.0] * 2
    df = spark.createDataFrame([(s,) for s in scores], "review_score double")
    out = {r["review_class"]: (r["rows"], r["share"]) for r in R.satisfaction_shares(df).collect()}
    assert out == {"Excelente!": (5, 0.5), "Mala": (3, 0.3), "Buena": (2, 0.2)}


def test_top_customers_break_ties_by_smallest_id(spark):
    df = spark.createDataFrame([(f"c{i:02d}",) for i in range(11)], "customer_id string")
    out = [r["customer_id"] for r in R.top_customers(df).collect()]
    assert out == [f"c{i:02d}" for i in range(10)]


def test_review_classes(spark):
    scores = [5.0, 4.0, 3.5, 3.0, 1.0, None, float("nan")]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    out = [r["c"] for r in df.select(review_class("s").alias("c")).collect()]
    assert out == ["Excelente!", "Excelente!", "Mala", "Buena", "Mala", "Mala", "Mala"]


# ------------------------------------------------------------------ calendar


def test_weekday_counts_from_monday(spark):
    df = spark.createDataFrame([(ts("2018-01-01 00:00:00"),), (ts("2018-01-07 00:00:00"),)], "t timestamp_ntz")
    out = [tuple(r) for r in df.select(dates.weekday("t"), dates.day_name("t"), dates.day_name("t", True)).collect()]
    assert out == [(0, "Monday", "Mon"), (6, "Sunday", "Sun")]


def test_time_of_day_bins_are_right_closed(spark):
    hours = [0, 6, 7, 12, 13, 18, 19, 23]
    df = spark.createDataFrame([(datetime(2018, 1, 1, h),) for h in hours], "t timestamp_ntz")
    out = [r[0] for r in df.select(dates.time_of_day("t")).collect()]
    assert out == ["Madrugrada"] * 2 + ["Mañana"] * 2 + ["Tarde"] * 2 + ["Noche"] * 2


def test_delivery_time_is_elapsed_seconds(spark):
    df = spark.createDataFrame([(ts("2018-01-01 23:00:00"), ts("2018-01-02 01:00:00"))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(dates.elapsed_seconds("a", "b")).first()[0] == 7200


def test_orders_by_weekday_labels_follow_the_weekday(spark):
    # More Sunday orders than Monday orders: labels must not follow the rank.
    rows = [(f"o{i}", ts("2018-01-07 10:00:00")) for i in range(3)] + [("m", ts("2018-01-01 10:00:00"))]
    df = spark.createDataFrame(rows, "order_id string, order_purchase_timestamp timestamp_ntz")
    out = {r["weekday"]: (r["label"], r["orders"]) for r in R.orders_by_weekday(df).collect()}
    assert out == {6: ("Dom", 3), 0: ("Lun", 1)}


# ---------------------------------------------------------------------- text


# Review messages made up for the test.
@pytest.mark.parametrize(
    "message,expected",
    [
        ("Muito BOM, bom! Bem-feito.", ["bom", "bom", "bemfeito"]),
        ("!!!", []),
        ("ótimo produto\r\nchegou\tantes", ["ótimo", "produto", "chegou", "antes"]),
        ("“Adorei” ¡já! …", ["“adorei”", "¡já", "…"]),
    ],
)
def test_tokens(spark, message, expected):
    df = spark.createDataFrame([(message,)], "m string")
    assert df.select(tokens("m", ["muito"])).first()[0] == expected


# ----------------------------------------------------------------------- csv


def test_csv_round_trip_keeps_records_and_leading_zeros(spark, scratch):
    # Made-up review text with a quoted line break and doubled quotes.
    reviews = spark.createDataFrame(
        [("r1", "o1", 5.0, None, 'linha 1\r\nlinha "2"', None, None), ("r2", "o2", None, "", " x ", None, None)],
        ORDER_REVIEWS,
    )
    write_csv(reviews, f"{scratch}/reviews")
    back = read_csv(spark, f"{scratch}/reviews", ORDER_REVIEWS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, reviews.collect()), key=str)
    customers = spark.createDataFrame([("c1", "u1", "01037", "sao paulo", "SP")], CUSTOMERS)
    write_csv(customers, f"{scratch}/customers")
    assert read_csv(spark, f"{scratch}/customers", CUSTOMERS).first()["customer_zip_code_prefix"] == "01037"


# ----------------------------------------------------------------------- geo


def _geo_tables(points, prices=None):
    orders = [dict(order_id=f"o{i}", customer_id=f"c{i}", order_status="delivered",
                   order_purchase_timestamp=ts("2018-01-01 10:00:00")) for i in (1, 2)]
    customers = [dict(customer_id=f"c{i}", customer_unique_id=f"u{i}", customer_zip_code_prefix="01037",
                      customer_city="x", customer_state="SP") for i in (1, 2)]
    geolocation = [dict(geolocation_zip_code_prefix="01037", geolocation_lat=lat, geolocation_lng=lng,
                        geolocation_city="x", geolocation_state="SP") for lat, lng in points]
    items = [dict(order_id=o, order_item_id=k + 1, product_id="p", seller_id="s", price=p, freight_value=1.0,
                  shipping_limit_date=ts("2018-01-05 00:00:00"))
             for o, ps in (prices or {}).items() for k, p in enumerate(ps)]
    return write_tables(shop_orders=orders, customers=customers, geolocation=geolocation, order_items=items)


# ------------------------------------------------------------------ forecast


def test_series_counts_items_per_day_and_as_written(spark):
    items = [dict(order_id=f"o{i}", order_item_id=1, product_id="p", seller_id="s", price=1.0, freight_value=0.0,
                  shipping_limit_date=ts("2018-03-15 09:00:00")) for i in range(3)]
    root = write_tables(order_items=items)
    assert [tuple(r) for r in forecast.forecast_series(spark, root).collect()] == [(date(2018, 3, 15), 3.0)]
    assert [tuple(r) for r in forecast.forecast_series_day_of_month(spark, root).collect()] == [
        (date(2018, 3, 15), 15.0, 3)
    ]


def test_future_calendar_adds_horizon_days(spark):
    items = [dict(order_id=f"o{i}", order_item_id=1, product_id="p", seller_id="s", price=1.0, freight_value=0.0,
                  shipping_limit_date=datetime(2018, 3, 1 + 2 * i)) for i in range(10)]
    cal = forecast.future_calendar(spark, write_tables(order_items=items))
    assert cal.count() == 910
    assert cal.where("history").count() == 10
    assert cal.agg(F.max("ds")).first()[0] == date(2018, 3, 19) + timedelta(days=900)


def test_series_columns_and_types(spark):
    df = forecast.forecast_series(spark, write_tables())
    assert [(f.name, f.dataType) for f in df.schema] == [("ds", T.DateType()), ("y", T.DoubleType())]
    assert df.count() == 0


def test_csv_exports_are_read_by_header_name(spark, scratch):
    from marketlens.sources.tables import SchemaMismatch, read_source_csv

    # A made-up export with an extra column and the declared ones out of order.
    rows = [("sp", "c1", "01037", "u1", "sao paulo", "x"), ("RJ", "c2", "20000", "u2", "rio", "y")]
    df = spark.createDataFrame(rows, "customer_state string, customer_id string, customer_zip_code_prefix string, "
                                     "customer_unique_id string, customer_city string, extra string")
    write_csv(df, f"{scratch}/customers")
    back = read_source_csv(spark, f"{scratch}/customers", "customers")
    assert back.columns == [f.name for f in CUSTOMERS.fields]
    assert sorted(map(tuple, back.collect())) == [
        ("c1", "u1", "01037", "sao paulo", "sp"),
        ("c2", "u2", "20000", "rio", "RJ"),
    ]
    write_csv(df.drop("customer_city"), f"{scratch}/broken")
    with pytest.raises(SchemaMismatch, match="missing column customer_city"):
        read_source_csv(spark, f"{scratch}/broken", "customers")


def test_csv_strict_and_lenient_parsing(spark, scratch):
    from marketlens.sources.tables import read_source_csv

    bad = spark.createDataFrame([("s1", "01037", "x", "SP")], "seller_id string, seller_zip_code_prefix string, "
                                                                  "seller_city string, seller_state string")
    write_csv(bad, f"{scratch}/sellers")
    assert read_source_csv(spark, f"{scratch}/sellers", "sellers").count() == 1
    items = spark.createDataFrame([("o1", "one", "p", "s", "2018-01-01 00:00:00", "1.5", "0")],
                                  "order_id string, order_item_id string, product_id string, seller_id string, "
                                  "shipping_limit_date string, price string, freight_value string")
    write_csv(items, f"{scratch}/items")
    with pytest.raises(Exception):
        read_source_csv(spark, f"{scratch}/items", "order_items").collect()
    lenient = read_source_csv(spark, f"{scratch}/items", "order_items", lenient=True).first()
    assert lenient["order_item_id"] is None and lenient["price"] == 1.5
