"""Landings that arrive in parts, tables that change between calls, and CSV files that differ."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from freightline import jobs
from freightline.operators import integrity, landings, metrics
from freightline.plans import etl
from freightline.schemas import DIM_CUSTOMERS, DIM_LOCATION, DIM_PRODUCTS, ORDER_LINES
from freightline.sources import csv as csv_source
from freightline.sources import export
from freightline.sources.warehouse import Warehouse
from tests.rows import LANDED, fact, facts_frame, line, lines_frame

LATER = LANDED + dt.timedelta(days=1)


def test_a_landing_that_grew_after_its_load_is_named(spark, scratch):
    rows = [line(line_no=1, customer_id=None), line(line_no=2, order_item_id=2)]
    empty, first, second = (Warehouse(spark, f"{scratch}/{name}") for name in ("empty", "first", "second"))
    empty.create_tables()
    etl.upsert_landings(lines_frame(spark, rows), empty, first)
    assert etl.upsert_landings(lines_frame(spark, rows), first, second).count() == 2
    more = [line(source_file="b", order_item_id=5, customer_id=None), *rows]
    third = Warehouse(spark, f"{scratch}/third")
    assert etl.upsert_landings(lines_frame(spark, more), second, third).count() == 3
    assert third.read("dim_customers").where("customer_id IS NULL").count() == 1
    with pytest.raises(etl.ChangedLandingError, match=r"landing_a.csv \(2 to 3 lines\)"):
        etl.upsert_landings(lines_frame(spark, [*rows, line(line_no=3, order_item_id=3)]), first, second)


def test_queries_see_a_table_that_was_replaced(spark, scratch):
    def store(modes: dict[str, int]) -> None:
        rows = [fact(order_item_id=n, shipping_mode=mode, late_delivery_risk=late)
                for n, (mode, late) in enumerate(list(modes.items()) * 60)]
        facts_frame(spark, rows).write.mode("overwrite").parquet(f"{scratch}/fact_orders.parquet")

    spark.createDataFrame([(1, "Europe", "North", "Westland", "Oakport")], DIM_LOCATION).write.parquet(f"{scratch}/dim_location.parquet")
    spark.createDataFrame([(100, "Kettle", "Kitchen", "Home", 20.0)], DIM_PRODUCTS).write.parquet(f"{scratch}/dim_products.parquet")

    def late_modes() -> set[str]:
        predicted = jobs.late_probability(spark, scratch).where("Predicted_Late_Delivery = 1")
        modes = spark.read.parquet(f"{scratch}/fact_orders.parquet").select("order_item_id", "shipping_mode")
        return {row.shipping_mode for row in predicted.join(modes, "order_item_id").collect()}

    store({"First Class": 1, "Same Day": 0})
    assert jobs.cached_delivery_view(spark, scratch).count() == 120 and late_modes() == {"First Class"}
    store({"First Class": 0, "Same Day": 1, "Second Class": 0})
    assert jobs.delivery_view(spark, scratch).count() == 180 and late_modes() == {"Same Day"}
    assert jobs.cached_delivery_view(spark, scratch).count() == 120  # kept for an hour


def test_each_csv_file_binds_by_its_own_header(spark, scratch):
    names = [field.name for field in ORDER_LINES.fields]
    rows = [line(order_item_id=n, customer_city=f"city {n}", customer_state=f"state {n}", loaded_at="2025-07-01 08:00:00") for n in (1, 2)]
    for row, order in zip(rows, (names, names[::-1])):
        with open(f"{scratch}/part {row['order_item_id']}.csv", "w", encoding="latin-1") as out:
            out.write(",".join(order) + "\n" + ",".join("" if row[c] is None else str(row[c]) for c in order) + "\n")
    read = csv_source.read_order_lines_csv(spark, f"{scratch}/*.csv").collect()
    assert {(r.order_item_id, r.customer_city, r.customer_state) for r in read} == {
        (1, "city 1", "state 1"), (2, "city 2", "state 2"),
    }
    with open(f"{scratch}/equal.csv", "w") as out:
        out.write("Order Id,Order Id\n1,2\n")
    with pytest.raises(csv_source.HeaderError, match="both clean to 'order_id'"):
        csv_source.csv_header_table(spark, f"{scratch}/equal.csv")


def test_reviews_and_what_ifs(spark):
    rows = [
        line(line_no=1, order_date_dateorders="6/29/2025 23:59"),
        line(line_no=1, order_date_dateorders="6/29/2025 23:59"),
        line(line_no=2, order_date_dateorders="6/20/2025 1:00"),
        line(line_no=3, order_date_dateorders=None),
        line(source_file="b", order_date_dateorders=None, customer_city="Elmtown", loaded_at=LATER),
        line(source_file="landing_a.csv", customer_city="Old town", loaded_at=LATER + dt.timedelta(days=3)),
    ]
    lines = lines_frame(spark, rows)
    fresh = {(r.source_file, r.loaded_at): tuple(r)[2:] for r in landings.landing_freshness(lines).collect()}
    assert set(fresh.values()) == {(2, 6.5, 11), (148, 148.0, 148), (None, None, None)}
    stored = spark.createDataFrame([(10, "Ana", "Lind", "Consumer", "Oakport", "OP", "Westland")], DIM_CUSTOMERS)
    (change,) = integrity.customer_changes(lines, stored).collect()
    assert (change.stored_city, change.latest_city, change.latest_f_name) == ("Oakport", "Elmtown", "Ana")

    facts = facts_frame(spark, [
        fact(order_item_id=1, shipping_mode="First Class", sales_amount=10.0, days_real=3),
        fact(order_item_id=2, shipping_mode="First Class", sales_amount=None, days_real=2, late_delivery_risk=None),
        fact(order_item_id=3, shipping_mode=None, location_id=9),
    ])
    costs = {r.shipping_mode: tuple(r)[1:] for r in metrics.scenario_cost_by_mode(facts, export.scenario_rows(spark)).collect()}
    assert costs["First Class"] == (2, 10.0, 15.0, pytest.approx(2.5 / 1.3)) and costs["Unknown"][2:] == (None, None)
    places = spark.createDataFrame([(1, "Europe", "North", "Westland", "Oakport")], DIM_LOCATION)
    products = spark.createDataFrame([(100, "Kettle", "Kitchen", "Home", 20.0)], DIM_PRODUCTS)
    assert [tuple(r) for r in metrics.late_rate_by_category(facts, places, products).collect()] == [("Kitchen", "Home", 2, 1, 0.5)]


def test_csv_files_without_line_breaks_in_fields_are_split(spark, scratch):
    rows = [line(order_item_id=n, line_no=n, customer_city='He said "hi", twice') for n in range(400)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        for name, city, parted in (("plain", "Caguas", True), ("broken", "Ca\nguas", False)):
            rows[7]["customer_city"] = city
            lines = lines_frame(spark, rows).withColumn("loaded_at", F.date_format("loaded_at", csv_source.INSTANT_FORMAT))
            lines.coalesce(1).write.csv(f"{scratch}/{name}", header=True, escape='"', encoding="ISO-8859-1")
            found = csv_source.read_order_lines_csv(spark, f"{scratch}/{name}")
            assert (found.rdd.getNumPartitions() > 1) == parted
            assert {r.order_item_id: r.customer_city for r in found.collect()} == {r["order_item_id"]: r["customer_city"] for r in rows}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
