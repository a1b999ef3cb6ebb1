"""Merging landings into a published warehouse: what is merged, what is rewritten, what readers see."""

from __future__ import annotations

import datetime as dt
import os
import zlib

import pytest

from freightline import jobs
from freightline.operators import landings
from freightline.plans import etl, refresh
from freightline.sources import tables
from freightline.sources.published import PublishedWarehouse
from freightline.sources.warehouse import Warehouse
from tests.rows import LANDED, fact, facts_frame, line, lines_frame
from tests.tables import assert_same_rows, spark_rows


def manifest(spark, rows):
    """What the sender of these lines would say of their files."""
    sent = {}
    for file, at, item in {(row["source_file"], row["line_no"], row["order_item_id"]) for row in rows}:
        n, checksum = sent.get(file, (0, 0))
        sent[file] = n + 1, checksum + zlib.crc32(f"{at},{item}".encode())
    listed = [(file, n, checksum) for file, (n, checksum) in sent.items()]
    return spark.createDataFrame(listed, "source_file string, expected_lines long, checksum long")


@pytest.fixture
def warehouse(spark, scratch):
    stored = Warehouse(spark, f"{scratch}/stored")
    stored.create_tables()
    facts = [
        fact(order_item_id=1, order_date=dt.datetime(2024, 1, 31, 23, 59)),
        fact(order_item_id=2, order_date=dt.datetime(2024, 2, 1)),
        fact(order_item_id=3, order_date=dt.datetime(2024, 5, 1), sales_amount=None),
        fact(order_item_id=4, order_date=None),
    ]
    stored.append("fact_orders", facts_frame(spark, facts))
    published = PublishedWarehouse(spark, f"{scratch}/published")
    published.adopt(stored)
    return published


def months(result):
    return {
        row.order_month and row.order_month.month: (row.items_before, row.items_after, row.inserted, row.replaced, row.touched)
        for row in result.months.collect()
    }


def test_only_touched_months_are_written(spark, warehouse):
    rows = [
        line(source_file="a", line_no=1, order_item_id=1, order_date_dateorders="2/3/2024 9:00"),  # was in January
        line(source_file="a", line_no=2, order_item_id=9, order_date_dateorders="2/4/2024 9:00"),
        line(source_file="a", line_no=2, order_item_id=9, order_date_dateorders="2/4/2024 9:00"),  # stored twice
    ]
    before = {part.part: part.path for part in warehouse.snapshot().parts if part.table_name == "fact_orders"}
    found = refresh.refresh(lines_frame(spark, rows), manifest(spark, rows), warehouse)
    after = {part.part: part.path for part in warehouse.snapshot().parts if part.table_name == "fact_orders"}
    assert months(found) == {
        1: (1, 0, 0, 0, True),
        2: (1, 3, 1, 1, True),
        5: (1, 1, 0, 0, False),
        None: (1, 1, 0, 0, False),
    }
    assert set(after) == {"2024-02", "2024-05", "none"}
    assert after["2024-05"] == before["2024-05"] and after["none"] == before["none"]
    assert after["2024-02"] != before["2024-02"]

    parts = warehouse.snapshot().parts
    again = refresh.refresh(lines_frame(spark, rows), manifest(spark, rows), warehouse)
    assert warehouse.snapshot().parts == parts
    assert not any(touched for *_, touched in months(again).values())


def test_files_that_did_not_arrive_whole_are_held_back(spark, warehouse):
    later = LANDED + dt.timedelta(days=1)
    rows = [
        line(source_file="a", order_item_id=10, order_status="PENDING"),
        line(source_file="b", order_item_id=20),
        line(source_file="c", order_item_id=10, loaded_at=later),
        line(source_file="c", order_item_id=10, loaded_at=later + dt.timedelta(days=1), customer_id=77),
    ]
    sent = manifest(spark, [*rows, line(source_file="b", line_no=2, order_item_id=21)])
    found = refresh.refresh(lines_frame(spark, rows), sent, warehouse)
    assert [(row.source_file, row.status) for row in found.held_back.collect()] == [("b", "truncated")]
    now = warehouse.snapshot()
    assert {row.order_item_id: row.order_status for row in now.read("fact_orders").collect()}[10] == "COMPLETE"
    assert sorted(row.customer_id for row in now.read("dim_customers").collect()) == [10]
    assert sorted(row.source_file for row in now.landing_log().collect()) == ["a", "c"]

    whole = [*rows, line(source_file="b", order_item_id=20, loaded_at=later), line(source_file="b", line_no=2, order_item_id=21, loaded_at=later)]
    refresh.refresh(lines_frame(spark, whole), manifest(spark, whole), warehouse)
    assert {20, 21} <= {row.order_item_id for row in warehouse.snapshot().read("fact_orders").collect()}


def test_a_load_that_stops_changes_nothing_for_readers(spark, warehouse, monkeypatch):
    rows = [line(source_file="a", order_item_id=n, customer_id=n, order_city=f"City {n}") for n in (1, 30)]
    rows[1]["line_no"] = 2
    lines, sent = lines_frame(spark, rows), manifest(spark, rows)
    tables_of = lambda: {name: spark_rows(warehouse.snapshot().read(name)) for name in ("fact_orders", "dim_customers", "dim_location")}
    before, reader = tables_of(), warehouse.snapshot()

    def stop(*_):
        raise RuntimeError("the machine is gone")

    with monkeypatch.context() as patch:
        patch.setattr(PublishedWarehouse, "write_months", stop)  # dimensions are written by then
        with pytest.raises(RuntimeError, match="machine"):
            refresh.refresh(lines, sent, warehouse)
    assert tables_of() == before

    refresh.refresh(lines, sent, warehouse)
    after = tables_of()
    assert len(after["dim_customers"]) == 2 and len(after["fact_orders"]) == 5
    assert_same_rows(spark_rows(reader.read("fact_orders")), before["fact_orders"])  # a reader that had begun


def test_the_second_of_two_loads_from_one_snapshot_fails(spark, warehouse):
    since = warehouse.snapshot()
    warehouse.publish(since, [])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        warehouse.publish(since, [])


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_refresh_equals_a_whole_merge_of_the_complete_landings(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    lines, sent = tables.order_lines(spark, data_dir), tables.landing_manifest(spark, data_dir)
    complete = landings.landing_completeness(lines, sent).where("status = 'complete'")
    whole = etl.upsert_landings(
        lines.join(complete, ["source_file", "loaded_at"], "left_semi"), Warehouse(spark, data_dir), Warehouse(spark, f"{scratch}/whole")
    )
    published = PublishedWarehouse(spark, f"{scratch}/published")
    published.adopt(Warehouse(spark, data_dir))
    result = refresh.refresh(lines, sent, published)
    assert_same_rows(spark_rows(published.snapshot().read("fact_orders")), spark_rows(whole))
    for name in ("dim_customers", "dim_products", "dim_location"):
        assert_same_rows(spark_rows(published.snapshot().read(name)), spark_rows(Warehouse(spark, f"{scratch}/whole").read(name)))
    rows = result.months.collect()
    assert sum(row.items_after for row in rows) == whole.count()
    assert all(row.touched or (row.items_before == row.items_after and not row.inserted + row.replaced) for row in rows)


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_landing_completeness_by_plain_counting(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    landed, want = {}, set()
    for row in tables.order_lines(spark, data_dir).select("source_file", "loaded_at", "line_no", "order_item_id").distinct().collect():
        landed.setdefault((row.source_file, row.loaded_at), []).append(zlib.crc32(f"{row.line_no},{row.order_item_id}".encode()))
    sent = {row.source_file: (row.expected_lines, row.checksum) for row in tables.landing_manifest(spark, data_dir).collect()}
    for (file, at), checksums in landed.items():
        n, (expected, checksum) = len(checksums), sent.get(file, (None, None))
        if expected is None:
            status = "unlisted"
        elif (n, sum(checksums)) == (expected, checksum):
            status = "complete"
        else:
            status = "truncated" if n < expected else "surplus" if n > expected else "altered"
        want.add((file, at, n, sum(checksums), expected, status))
    want |= {(file, None, 0, 0, expected, "missing") for file, (expected, _) in sent.items() if file not in {f for f, _ in landed}}
    rows = [tuple(row) for row in jobs.landing_completeness(spark, data_dir).collect()]
    assert len(rows) == len(want) and set(rows) == want
    assert len({row[-1] for row in rows}) >= 4
