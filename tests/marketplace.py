"""A marketplace of four orders, small enough to work out every report by hand."""

from __future__ import annotations

from datetime import datetime

from tables import write_tables


def _rows(columns: str, *rows) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def at(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def small_marketplace() -> str:
    """Order o4 was cancelled and its customer is unknown; o2 has a repeated item and a repeated payment row."""
    orders = [
        ("o1", "c1", "delivered", "2017-01-02 10:00", "2017-01-02 12:00", "2017-01-03 12:00", "2017-01-05 10:00", "2017-01-10"),
        ("o2", "c2", "delivered", "2017-02-06 09:00", "2017-02-06 09:00", "2017-02-08 09:00", "2017-02-16 21:00", "2017-02-16"),
        ("o3", "c3", "shipped", "2017-02-07 00:00", "2017-02-07 00:00", "2017-02-07 12:00", None, "2017-02-20"),
        ("o4", "c9", "canceled", "2016-12-31 23:59", None, None, None, "2017-01-20"),
    ]
    reviews = [
        ("r1", "o1", 5.0, "2017-01-06", "2017-01-07"),
        ("r2", "o2", 4.0, "2017-02-17", "2017-02-17 12:00"),
        ("r3", "o2", float("nan"), "2017-02-18", "2017-02-19"),
        ("r4", "o3", 1.0, "2017-02-21", "2017-02-23"),
    ]
    copy = ("o2", 1, "p1", "s1", at("2017-02-07"), 10.0, 3.0)
    voucher = ("o2", 1, "voucher", 1, 6.5)
    return write_tables(
        customers=_rows(
            "customer_id customer_unique_id customer_zip_code_prefix customer_city customer_state",
            ("c1", "u1", "01000", "a", "SP"), ("c2", "u1", "01000", "a", "SP"), ("c3", "u2", "20000", "b", "RJ"), ("c4", "u3", "99999", "c", "sp"),
        ),
        geolocation=_rows(
            "geolocation_zip_code_prefix geolocation_lat geolocation_lng geolocation_city geolocation_state",
            ("01000", 0.0, 0.0, "a", "SP"), ("01000", 0.0, 0.0, "a", "SP"), ("01000", 80.0, 90.0, "a", "SP"), ("20000", 0.0, 2.0, "b", "RJ"), ("20000", 0.0, 4.0, "b", "RJ"),
        ),
        shop_orders=_rows(
            "order_id customer_id order_status order_purchase_timestamp order_approved_at order_delivered_carrier_date order_delivered_customer_date order_estimated_delivery_date",
            *[(*row[:3], *map(at, row[3:])) for row in orders],
        ),
        order_items=_rows(
            "order_id order_item_id product_id seller_id shipping_limit_date price freight_value",
            ("o1", 1, "p1", "s1", at("2017-01-04"), 10.0, 2.0), ("o1", 2, "p2", "s2", at("2017-01-02"), 30.0, 4.0), copy, copy, ("o3", 1, "p3", "s2", at("2017-02-08"), 0.0, 5.0),
        ),
        order_payments=_rows(
            "order_id payment_sequential payment_type payment_installments payment_value",
            ("o1", 1, "credit_card", 3, 46.0), voucher, voucher, ("o2", 2, "credit_card", 1, 6.5), ("o3", 1, "boleto", 1, 4.0), ("o4", 1, "voucher", 1, 9.0),
        ),
        order_reviews=_rows(
            "review_id order_id review_score review_creation_date review_answer_timestamp", *[(*row[:3], at(row[3]), at(row[4])) for row in reviews]
        ),
        products=_rows("product_id product_category_name", ("p1", "brinquedos"), ("p2", "casa"), ("p3", "raro"), ("p4", None)),
        sellers=_rows("seller_id seller_zip_code_prefix seller_city seller_state", ("s1", "01000", "a", "SP"), ("s2", "20000", "b", "RJ")),
        category_translation=_rows("product_category_name product_category_name_english", ("brinquedos", "toys"), ("casa", "home")),
        state_boundaries=_rows("sigla state_name geometry", ("SP", "Sao Paulo", b"x"), ("RJ", "Rio", b"y")),
    )
