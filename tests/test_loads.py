"""Warehouse loads, key checks before writing, CSV reading and CSV export on small rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from freightline.plans import etl
from freightline.schemas import ORDER_LINES
from freightline.sources import csv as csv_source
from freightline.sources import export
from freightline.sources.warehouse import MissingWarehouseError, Warehouse
from tests.rows import LANDED, fact, facts_frame, line, lines_frame
from tests.tables import assert_same_rows, spark_rows


def _counts(warehouse: Warehouse) -> dict[str, int]:
    return {name: warehouse.read(name).count() for name in ("dim_customers", "dim_products", "dim_location", "fact_orders")}


def test_load_into_empty_warehouse(spark, scratch):
    rows = [
        line(line_no=1),
        line(line_no=1),  # the same line stored twice counts once
        line(line_no=2, order_item_id=2, customer_id=11, order_city=None, order_date_dateorders=None, shipping_date_dateorders=None),
    ]
    warehouse = Warehouse(spark, f"{scratch}/wh")
    facts = etl.load_landing(lines_frame(spark, rows), warehouse)
    got = {r.order_item_id: r for r in facts.collect()}
    assert set(got) == {1, 2}
    assert got[1].location_id == 1 and got[2].location_id == 2
    assert got[1].order_date == dt.datetime(2025, 2, 7, 17, 17) and got[2].order_date is None
    assert (got[1].days_scheduled, got[1].sales_amount, got[1].order_quantity) == (4, 40.0, 2)
    assert _counts(warehouse) == {"dim_customers": 2, "dim_products": 1, "dim_location": 2, "fact_orders": 2}


def test_repeated_item_in_a_landing_writes_nothing(spark, scratch):
    rows = [line(line_no=1), line(line_no=2, order_status="CLOSED")]
    warehouse = Warehouse(spark, f"{scratch}/wh")
    with pytest.raises(etl.KeyConflictError, match="rejected before any write"):
        etl.load_landing(lines_frame(spark, rows), warehouse)
    assert _counts(warehouse) == {"dim_customers": 0, "dim_products": 0, "dim_location": 0, "fact_orders": 0}


def _stored(spark, scratch) -> Warehouse:
    warehouse = Warehouse(spark, f"{scratch}/stored")
    warehouse.create_tables()
    warehouse.append("dim_customers", spark.createDataFrame([(10, "Ana", None, "Consumer", "Oakport", "OP", "Westland")], "customer_id long, f_name string, l_name string, segment string, city string, state string, country string"))
    warehouse.append("dim_location", spark.createDataFrame([(4, "Europe", "North", "Westland", "Oakport")], "location_id long, market string, order_region string, order_country string, order_city string"))
    warehouse.append("fact_orders", facts_frame(spark, [fact(order_item_id=7, location_id=4)]))
    return warehouse


def test_append_rejects_stored_keys_before_writing(spark, scratch):
    warehouse = _stored(spark, scratch)
    before = _counts(warehouse)
    with pytest.raises(etl.KeyConflictError):
        etl.append_landing(lines_frame(spark, [line(line_no=1, order_item_id=8)]), warehouse)
    assert _counts(warehouse) == before


def test_append_skips_stored_keys_and_reuses_location_ids(spark, scratch):
    warehouse = _stored(spark, scratch)
    rows = [
        line(line_no=1, order_item_id=7),
        line(line_no=2, order_item_id=8, customer_id=12),
        line(line_no=3, order_item_id=9, order_city="Elmtown", product_card_id=101),
    ]
    added = {r.table_name: r.rows_added for r in etl.append_landing(lines_frame(spark, rows), warehouse, on_conflict="skip").collect()}
    assert added == {"dim_customers": 1, "dim_products": 2, "dim_location": 1, "fact_orders": 2}
    ids = {r.order_item_id: r.location_id for r in warehouse.read("fact_orders").collect()}
    assert ids == {7: 4, 8: 4, 9: 5}
    with pytest.raises(etl.KeyConflictError):
        etl.append_landing(lines_frame(spark, [line(line_no=1, order_item_id=20), line(line_no=2, order_item_id=20)]), warehouse, on_conflict="skip")


def test_upsert_applies_landings_in_order_and_a_rerun_changes_nothing(spark, scratch):
    stored = _stored(spark, scratch)
    later = LANDED + dt.timedelta(days=1)
    rows = [
        line(line_no=1, order_item_id=7, order_status="CLOSED"),
        line(source_file="b.csv", line_no=1, loaded_at=later, order_item_id=8, order_status="PENDING"),
        line(source_file="c.csv", line_no=4, loaded_at=later, order_item_id=8, order_status="COMPLETE"),
        # The first file lands again later; it is skipped.
        line(line_no=1, loaded_at=later + dt.timedelta(days=3), order_item_id=7, order_status="CLOSED"),
        line(line_no=2, loaded_at=later + dt.timedelta(days=3), order_item_id=9, order_status="CLOSED"),
    ]
    lines = lines_frame(spark, rows)
    first = Warehouse(spark, f"{scratch}/first")
    facts = {r.order_item_id: r.order_status for r in etl.upsert_landings(lines, stored, first).collect()}
    assert facts == {7: "CLOSED", 8: "COMPLETE"}
    again = Warehouse(spark, f"{scratch}/again")
    rerun = etl.upsert_landings(lines, first, again)
    assert_same_rows(spark_rows(rerun), spark_rows(first.read("fact_orders")))
    assert _counts(again) == _counts(first)


def test_create_tables_twice_changes_nothing(spark, scratch):
    warehouse = _stored(spark, scratch)
    assert warehouse.create_tables() == []
    assert _counts(warehouse)["fact_orders"] == 1


def test_missing_warehouse_is_an_error_naming_it(spark, scratch):
    with pytest.raises(MissingWarehouseError, match="dim_customers"):
        Warehouse(spark, f"{scratch}/nowhere").read("dim_customers")


def test_csv_binds_by_name_and_reads_missing_tokens(spark, scratch):
    names = [f.name for f in ORDER_LINES.fields]
    values = line(
        product_name='Kettle, "large"',
        customer_fname="Zoë",
        customer_lname="N/A",
        order_city="",
        customer_city=" Oak\nport ",
    )
    header = list(reversed(names)) + ["remark"]

    def field(name):
        value = values.get(name)
        if name == "loaded_at":
            return "2025-07-01 08:00:00"
        if name == "remark":
            return "ignored"
        if value is None or value == "":
            return ""
        text = str(value)
        if any(ch in text for ch in ',"\n'):
            return '"' + text.replace('"', '""') + '"'
        return text

    path = os.path.join(scratch, "lines.csv")
    with open(path, "w", encoding="latin-1", newline="") as f:
        f.write(",".join(header) + "\n")
        f.write(",".join(field(n) for n in header) + "\n")
    (row,) = csv_source.read_order_lines_csv(spark, path).collect()
    assert row.product_name == 'Kettle, "large"'
    assert row.customer_fname == "Zoë" and row.customer_lname is None and row.order_city is None
    assert row.customer_city == " Oak\nport "
    assert row.loaded_at.replace(tzinfo=None) == LANDED
    assert (row.line_no, row.product_price, row.late_delivery_risk) == (1, 20.0, 1)


def test_csv_export_reads_back_equal(spark, scratch):
    warehouse = _stored(spark, scratch)
    warehouse.append("dim_products", spark.createDataFrame([(100, 'Mug, "tall"', "Kitchen", "Home", None)], "product_card_id long, product_name string, category_name string, department_name string, product_price double"))
    out = f"{scratch}/export"
    export.export_star_csv(spark, warehouse, out)
    sizes = {r.table_name: (r.rows, r.columns) for r in export.export_star_csv(spark, warehouse, out).collect()}
    assert sizes == {"Dim_Customers": (1, 7), "Dim_Products": (1, 5), "Dim_Location": (1, 5), "Fact_Shipments": (1, 16)}
    back = export.read_back(spark, f"{out}/Dim_Products").collect()
    assert [tuple(r) for r in back] == [("100", 'Mug, "tall"', "Kitchen", "Home", None)]
    facts = export.read_back(spark, f"{out}/Fact_Shipments").collect()
    assert facts[0]["order_date"] == "2024-03-01 10:00:00"
