"""Reports over a small marketplace, with every expected row worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from marketlens.plans import insights, profiling, reports, text
from marketplace import at, small_marketplace

# Orders o1 and o2 reach the sales fact: o1 with its 2 items, o2 with 2 item
# rows x 2 reviews x 3 payment rows = 12. The category of o3 has no English name.
EXPECTED = {
    reports.status_counts: [("delivered", 14)],
    reports.avg_score_by_customer: [("c1", 5.0), ("c2", 4.0)],
    reports.avg_score_by_category: [("home", 5.0, 1), ("toys", (5 + 6 * 4) / 7, 13)],
    reports.top_rated_categories: [("home", 5.0), ("toys", (5 + 6 * 4) / 7)],
    reports.monthly_sales: [(2017, 1, "January", 2), (2017, 2, "February", 12)],
    reports.sales_by_category: [("home", 1), ("toys", 13)],
    reports.top_categories: [("home", 1), ("toys", 13)],
    reports.first_20_categories: [(1, "toys", 13), (2, "home", 1)],
    reports.items_by_seller: [("s1", 13), ("s2", 1)],
    reports.top_sellers: [("s1", 13), ("s2", 1)],
    reports.orders_per_customer: [("c1", 2), ("c2", 12)],
    reports.top_customers: [("c1", 2), ("c2", 12)],
    reports.sales_by_weekday: [(0, "Monday", 14)],
    reports.orders_per_person: [("u1", 2, at("2017-01-02 10:00"), at("2017-02-06 09:00")), ("u2", 1, at("2017-02-07"), at("2017-02-07"))],
    reports.delivery_time_by_state: [("SP", 2, (3 + 10.5) / 2, 1)],
    reports.monthly_revenue: [(2017, 1, 2, 40.0, 6.0), (2017, 2, 3, 20.0, 11.0)],
    reports.untranslated_categories: [("raro", 1, 1)],
    reports.customers_by_state: [("RJ", 1), ("SP", 2), ("sp", 1)],
    reports.sellers_by_state: [("RJ", 1), ("SP", 1)],
    reports.payment_type_counts: [("boleto", 1), ("credit_card", 2), ("voucher", 3)],
    insights.seller_delivery_performance: [("s1", 3, 2, (1 + 2 + 2) / 3), ("s2", 2, 1, (1 + 0.5) / 2)],
    insights.seller_rating_vs_lateness: [("s1", 3, 2 / 3, (5 + 4 + 4) / 3), ("s2", 2, 1 / 2, (5 + 1) / 2)],
    insights.category_revenue_share: [(2017, 1, "home", 1, 30.0, 0.75), (2017, 1, "toys", 1, 10.0, 0.25), (2017, 2, "toys", 2, 20.0, 1.0)],
    insights.review_response_time: [(1, 1, 48.0), (4, 1, 12.0), (5, 1, 24.0)],
    insights.repeat_buyer_rate_by_state: [("RJ", 1, 0, 0.0), ("SP", 1, 1, 1.0)],
    insights.freight_ratio_by_state: [("RJ", 1, 0.0, 5.0, None), ("SP", 4, 60.0, 12.0, 0.2)],
    insights.delivery_promise_accuracy: [(2017, 1, 1, 0, 0.0, -(4 + 14 / 24)), (2017, 2, 1, 1, 1.0, 21 / 24)],
    insights.buyer_cohort_retention: [(date(2017, 1, 1), 0, 1, 1.0), (date(2017, 1, 1), 1, 1, 1.0), (date(2017, 2, 1), 0, 1, 1.0)],
    insights.payment_installments_profile: [("boleto", 1, 1, 4.0), ("credit_card", 1, 1, 6.5), ("credit_card", 3, 1, 46.0), ("voucher", 1, 3, 22 / 3)],
    insights.category_voucher_revenue: [(None, 0.0, 0.0, 0.0), ("home", 30.0, 0.0, 30.0), ("toys", 20.0, 5.0, 15.0)],
    # Three degrees along the equator are 334 km.
    insights.freight_by_distance: [(0, 4, (2 + 3 + 3 + 5) / 4), (300, 1, 4.0)],
    insights.order_payment_reconciliation: [
        ("o1", "delivered", 46.0, 46.0, "balanced"), ("o2", "delivered", 13.0, 13.0, "balanced"), ("o3", "shipped", 5.0, 4.0, "underpaid"), ("o4", "canceled", None, 9.0, "no_items"),
    ],
}


@pytest.fixture(scope="module")
def root() -> str:
    return small_marketplace()


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report(spark, root, report):
    rows = sorted((tuple(r) for r in report(spark, root).collect()), key=str)
    expected = sorted(EXPECTED[report], key=str)
    close = [tuple(pytest.approx(x) if isinstance(x, float) else x for x in row) for row in expected]
    assert rows == close


def test_orphans_are_counted_per_relation(spark, root):
    orphans = {r.child: r.orphan_rows for r in profiling.referential_checks(spark, root).collect()}
    assert {child for child, n in orphans.items() if n} == {
        "shop_orders.customer_id", "products.product_category_name", "customers.customer_zip_code_prefix", "customers.customer_state"
    }
    assert set(orphans.values()) == {0, 1} and len(orphans) == 11


def test_repeated_rows_are_counted_per_table(spark, root):
    repeated = {r.table_name: r.repeated_rows for r in profiling.duplicate_profile(spark, root).collect()}
    assert {name for name, n in repeated.items() if n == 1} == {"geolocation", "order_items", "order_payments"}
    assert sum(repeated.values()) == 3


def test_orders_that_do_not_balance_have_a_table_of_their_own(spark, root, scratch):
    insights.order_payment_reconciliation(spark, root, scratch + "/checked")
    assert {r.order_id for r in spark.read.parquet(scratch + "/checked/unbalanced").collect()} == {"o3", "o4"}


def test_zip_codes_with_a_line_break_are_flagged(spark):
    from marketlens.operators.profiling import flag_rows

    rows = spark.createDataFrame([("12345",), ("12345\n",), ("1234",), (None,)], "seller_zip_code_prefix string")
    assert [len(r.broken_rules) for r in flag_rows(rows).collect()] == [0, 1, 1, 1]


def test_review_classes_are_read_from_unseen_comments(spark, sf001):
    from marketlens.functions.reviews import review_class

    out = text.review_class_prediction(spark, sf001)
    scored = out.where("review_score is not null").select("predicted_class", review_class("review_score").alias("true")).toPandas()
    assert (scored.predicted_class == scored.true).mean() > scored.true.value_counts(normalize=True).max()
    assert out.count() == text.commented_reviews(spark, sf001).count() and out.where("predicted_class is null").count() == 0
    assert text.review_class_prediction(spark, small_marketplace()).count() == 0
