"""The dashboard's view in memory and its stored sums, and a session without a shared folder."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from freightline import jobs
from freightline.operators import views
from freightline.plans import delivery_cube as cube
from freightline.plans import etl
from freightline.plans.dashboard import CachedView, DeliveryDashboard
from freightline.sources import tables
from freightline.sources.warehouse import Warehouse
from tests.rows import line, lines_frame
from tests.tables import assert_same_rows, spark_rows
from tests.test_plans import plan_text

SELECTIONS = ((None, "All"), (["Europe", None], "All"), (["Asia Pacific"], "First Class"), ([], "All"), (None, "no such mode"))


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_stored_sums_give_the_figures_of_the_view(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    dashboard = DeliveryDashboard(lambda: tables.fact_orders(spark, data_dir), lambda: tables.dim_location(spark, data_dir))
    stored = jobs.delivery_cube(spark, data_dir)
    for markets, mode in SELECTIONS:
        want, got = dashboard.report(markets, mode), cube.report(stored, markets, mode)
        for figure in vars(want):
            assert getattr(got, figure).columns == getattr(want, figure).columns
            assert_same_rows(spark_rows(getattr(got, figure)), spark_rows(getattr(want, figure)))
            assert "fact_orders" not in plan_text(getattr(got, figure))
    assert_same_rows(spark_rows(cube.filter_options(stored)), spark_rows(jobs.filter_options(spark, data_dir)))


def test_the_view_stays_in_memory_until_it_is_an_hour_old(spark):
    now, rows = [0.0], [1]
    view = CachedView(lambda: spark.range(rows[0]), clock=lambda: now[0])
    first = view.get()
    assert first.storageLevel.useMemory and first.count() == 1
    assert "InMemoryTableScan" in plan_text(view.get().where("id >= 0"))
    rows[0], now[0] = 2, 3599.0
    assert view.get() is first
    now[0] = 3600.0
    assert view.get().count() == 2 and view.builds == 2
    assert not first.storageLevel.useMemory


def test_other_queries_do_not_read_the_view_in_memory(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    jobs.cached_delivery_view(spark, data_dir).count()
    assert "InMemoryTableScan" not in plan_text(jobs.filter_markets(spark, data_dir))


def test_filter_options_follow_the_tables(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    facts, places = tables.fact_orders(spark, data_dir), tables.dim_location(spark, data_dir)
    places.write.parquet(f"{scratch}/dim_location.parquet")
    facts.where("shipping_mode = 'Same Day'").write.parquet(f"{scratch}/fact_orders.parquet")
    jobs.cached_delivery_view(spark, scratch).count()
    facts.where("shipping_mode = 'First Class'").write.mode("overwrite").parquet(f"{scratch}/fact_orders.parquet")
    modes = [row.value for row in jobs.filter_options(spark, scratch).where("field = 'shipping_mode'").collect()]
    assert modes == ["First Class"]
    assert views.ALL_MODES not in modes


def test_only_absent_tables_are_created(spark, data_root, scratch):
    for name in ("dim_products", "dim_location", "fact_orders"):
        tables.read_table(spark, os.path.join(data_root, "sf0.001"), name).write.parquet(f"{scratch}/{name}.parquet")
    columns = jobs.create_star_tables(spark, scratch).collect()
    assert len(columns) == 33 and len({row.table_name for row in columns}) == 4
    assert not os.path.exists(f"{scratch}/dim_customers.parquet")
    warehouse = Warehouse(spark, f"{scratch}/beside", base=Warehouse(spark, scratch))
    assert warehouse.create_tables() == ["dim_customers"] and warehouse.create_tables() == []
    assert warehouse.read("dim_products").count() == tables.dim_products(spark, scratch).count() > 0


def test_a_csv_export_with_a_line_twice_is_rejected(spark, scratch):
    lines = lines_frame(spark, [line(), line()])
    lines.withColumn("loaded_at", lines.loaded_at.cast("timestamp_ntz")).write.options(
        header="true", timestampNTZFormat="yyyy-MM-dd HH:mm:ss"
    ).csv(f"{scratch}/csv")
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    with pytest.raises(etl.KeyConflictError, match="fact_orders:1 .repeated"):
        etl.load_csv(spark, f"{scratch}/csv", warehouse)
    assert warehouse.read("dim_customers").count() == warehouse.read("fact_orders").count() == 0


def test_a_session_without_a_shared_folder_gets_its_own(data_root, scratch):
    code = (
        "from freightline import jobs; from freightline.session import build_session, shared_dir\n"
        "spark = build_session('local[2]', shuffle_partitions=2)\n"
        "assert spark.conf.get('spark.checkpoint.dir', None) is None\n"
        f"assert jobs.location_dimension(spark, {os.path.join(data_root, 'sf0.001')!r}).count() > 0\n"
        "assert shared_dir(spark) == shared_dir(spark)\n"
    )
    # An empty folder of settings, so that none names a shared folder.
    result = subprocess.run([sys.executable, "-c", code], env=os.environ | {"SPARK_CONF_DIR": scratch}, capture_output=True, text=True)
    assert result.returncode == 0, result.stderr[-2000:]
