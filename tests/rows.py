"""Small hand-built tables for the tests. Every name, place and value here is made up."""

from __future__ import annotations

import datetime as dt

from freightline.schemas import FACT_ORDERS, ORDER_LINES

LANDED = dt.datetime(2025, 7, 1, 8, 0, 0)


def line(**values) -> dict:
    """One raw order line with plain defaults; keyword arguments override columns."""
    row = {
        "source_file": "landing_a.csv",
        "line_no": 1,
        "loaded_at": LANDED,
        "order_id": 1,
        "order_item_id": 1,
        "customer_id": 10,
        "customer_fname": "Ana",
        "customer_lname": "Lind",
        "customer_segment": "Consumer",
        "customer_city": "Oakport",
        "customer_state": "OP",
        "customer_country": "Westland",
        "product_card_id": 100,
        "product_name": "Kettle",
        "category_name": "Kitchen",
        "department_name": "Home",
        "product_price": 20.0,
        "market": "Europe",
        "order_region": "North",
        "order_country": "Westland",
        "order_city": "Oakport",
        "order_date_dateorders": "2/7/2025 17:17",
        "shipping_date_dateorders": "2/9/2025 9:05",
        "shipping_mode": "Standard Class",
        "days_for_shipment_scheduled": 4,
        "days_for_shipping_real": 5,
        "delivery_status": "late",
        "order_status": "COMPLETE",
        "benefit_per_order": 3.5,
        "sales": 40.0,
        "order_item_quantity": 2,
        "late_delivery_risk": 1,
    }
    unknown = set(values) - set(row)
    assert not unknown, f"unknown columns {unknown}"
    row.update(values)
    return row


def lines_frame(spark, rows: list[dict]):
    names = [f.name for f in ORDER_LINES.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], ORDER_LINES)


def fact(**values) -> dict:
    """One stored fact row with plain defaults."""
    row = {
        "order_id": 1,
        "order_item_id": 1,
        "customer_id": 10,
        "product_card_id": 100,
        "location_id": 1,
        "order_date": dt.datetime(2024, 3, 1, 10, 0),
        "shipping_date": dt.datetime(2024, 3, 3, 10, 0),
        "shipping_mode": "Standard Class",
        "days_scheduled": 4,
        "days_real": 5,
        "delivery_status": "late",
        "order_status": "COMPLETE",
        "benefit_per_order": 3.5,
        "sales_amount": 40.0,
        "order_quantity": 2,
        "late_delivery_risk": 1,
    }
    unknown = set(values) - set(row)
    assert not unknown, f"unknown columns {unknown}"
    row.update(values)
    return row


def facts_frame(spark, rows: list[dict]):
    names = [f.name for f in FACT_ORDERS.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], FACT_ORDERS)
