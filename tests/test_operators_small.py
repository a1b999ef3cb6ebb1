"""Operators on small hand-built rows, including the odd ones: nulls, copies, ties, bad text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from freightline.operators import features, integrity, landings, metrics, model, ordering, star, views
from freightline.operators.numbering import number_in_order
from freightline.sources import csv as csv_source
from tests.rows import LANDED, fact, facts_frame, line, lines_frame


def test_first_line_wins_and_keeps_its_nulls(spark):
    later = LANDED + dt.timedelta(days=1)
    rows = [
        # The earliest line: second file name sorts first but lands later, so it is not first.
        line(source_file="b.csv", line_no=1, loaded_at=LANDED, customer_lname=None, customer_segment=" Consumer"),
        line(source_file="a.csv", line_no=5, loaded_at=later, customer_lname="Lind", customer_segment="Corporate"),
        line(source_file="b.csv", line_no=2, loaded_at=LANDED, customer_id=None, customer_fname="Nobody"),
        line(source_file="b.csv", line_no=3, loaded_at=LANDED, customer_id=None, customer_fname="Other"),
    ]
    got = {r.customer_id: r for r in star.customer_dimension(lines_frame(spark, rows)).collect()}
    assert set(got) == {10, None}
    assert got[10].l_name is None and got[10].segment == " Consumer"
    assert got[None].f_name == "Nobody"


def test_product_keeps_first_price(spark):
    rows = [
        line(line_no=2, product_price=25.0, product_name="Kettle v2"),
        line(line_no=1, product_price=20.0),
    ]
    (only,) = star.product_dimension(lines_frame(spark, rows)).collect()
    assert (only.product_name, only.product_price) == ("Kettle", 20.0)


def test_locations_numbered_by_first_appearance_and_matched_null_safely(spark):
    rows = [
        line(line_no=1, order_city=None),
        line(line_no=2, market="Asia Pacific", order_region="East"),
        line(line_no=3, order_city=None, order_item_id=3),
        line(line_no=4, order_city="Oakport", order_item_id=4),
    ]
    lines = lines_frame(spark, rows)
    locations = star.location_dimension(lines)
    got = sorted((r.location_id, r.market, r.order_city) for r in locations.collect())
    assert got == [(1, "Europe", None), (2, "Asia Pacific", "Oakport"), (3, "Europe", "Oakport")]
    ids = {r.line_no: r.location_id for r in star.attach_location_ids(lines, locations).collect()}
    assert ids == {1: 1, 2: 2, 3: 1, 4: 3}


def test_location_ids_reach_many_lines_without_shuffling_them(spark):
    place = [F.concat(F.lit(name), (F.col("id") % 2).cast("string")).alias(name) for name in star.GEOGRAPHY]
    order = [F.lit("a.csv").alias("source_file"), F.lit(LANDED).alias("loaded_at"), F.col("id").alias("line_no")]
    lines = spark.range(1_000_000).select(*order, *place)
    located = star.attach_location_ids(lines, star.location_dimension(lines))
    plan = located._sc._jvm.PythonSQLUtils.explainString(located._jdf.queryExecution(), "formatted")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {r.location_id for r in located.select("location_id").distinct().collect()} == {1, 2}


def test_new_locations_continue_after_stored_maximum(spark):
    rows = [line(line_no=1), line(line_no=2, order_city="Elmtown"), line(line_no=3, order_region=None)]
    stored = spark.createDataFrame(
        [(7, "Europe", "North", "Westland", "Oakport")],
        "location_id long, market string, order_region string, order_country string, order_city string",
    )
    got = sorted((r.location_id, r.order_region, r.order_city) for r in star.new_locations(lines_frame(spark, rows), stored, 8).collect())
    assert got == [(8, "North", "Elmtown"), (9, None, "Oakport")]


def test_numbering_follows_the_order_across_partitions(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k")).distinct()
    numbered = number_in_order(df, ["k"], "n", start=3, partitions=7)
    keys = sorted(row.k for row in df.collect())
    assert sorted(map(tuple, numbered.collect())) == list(zip(keys, range(3, 3 + len(keys))))


def test_latest_line_prefers_later_landing_then_file_then_line(spark):
    later = LANDED + dt.timedelta(hours=1)
    rows = [
        line(source_file="a.csv", line_no=9, order_status="PENDING"),
        line(source_file="b.csv", line_no=1, order_status="PROCESSING"),
        line(source_file="a.csv", line_no=2, loaded_at=later, order_status="COMPLETE"),
        line(source_file="a.csv", line_no=2, loaded_at=later, order_status="COMPLETE"),
        line(source_file="z.csv", line_no=1, order_item_id=2, order_status="CLOSED"),
        line(source_file="z.csv", line_no=3, order_item_id=2, order_status="CANCELED"),
    ]
    got = {r.order_item_id: r for r in ordering.latest_lines(lines_frame(spark, rows)).collect()}
    assert got[1].order_status == "COMPLETE" and got[1].line_no == 2
    assert got[2].order_status == "CANCELED"


def test_file_load_log_counts_each_check(spark):
    again = LANDED + dt.timedelta(days=2)
    rows = [
        line(line_no=1, order_item_id=1),
        line(line_no=1, order_item_id=1),  # verbatim copy of line 1
        line(line_no=2, order_item_id=1, order_status="complete"),
        line(line_no=3, order_item_id=2, order_date_dateorders=None, shipping_date_dateorders=None, order_status=None),
        line(line_no=4, order_item_id=99),
        line(line_no=1, order_item_id=1, loaded_at=again),
    ]
    facts = facts_frame(spark, [{**_fact(99)}])
    got = {r.loaded_at.replace(tzinfo=None): r for r in landings.file_load_log(lines_frame(spark, rows), facts).collect()}
    first = got[LANDED]
    assert (first.lines, first.distinct_lines, first.repeated_items) == (5, 4, 1)
    assert (first.null_dates, first.odd_status, first.stored_items, first.first_landing) == (1, 2, 1, True)
    second = got[again]
    assert (second.lines, second.distinct_lines, second.first_landing) == (1, 1, False)


def _fact(item):
    return fact(order_item_id=item)


def test_late_arrivals_need_more_than_seven_days(spark):
    loaded = dt.datetime(2025, 3, 9, 23, 30)
    rows = [
        line(line_no=1, loaded_at=loaded, order_date_dateorders="3/2/2025 0:00"),  # 7 days: not late
        line(line_no=2, loaded_at=loaded, order_date_dateorders="3/1/2025 23:59"),  # 8 days
        line(line_no=3, loaded_at=loaded, order_date_dateorders=None),
    ]
    got = [(r.line_no, r.lag_days) for r in landings.late_arrivals(lines_frame(spark, rows)).collect()]
    assert got == [(2, 8)]


def test_dates_parse_strictly(spark):
    good = lines_frame(spark, [line(order_date_dateorders="12/31/2025 0:05", shipping_date_dateorders=None)])
    (row,) = landings.parse_line_dates(good).collect()
    assert row.order_date == dt.datetime(2025, 12, 31, 0, 5) and row.shipping_date is None
    for bad in ("2025-02-07 10:00", "2/30/2025 1:00", "garbage"):
        df = lines_frame(spark, [line(order_date_dateorders=bad)])
        with pytest.raises(PySparkException):
            landings.parse_line_dates(df).collect()


def test_key_checks_report_repeats_and_stored_keys(spark):
    load = lines_frame(spark, [line(line_no=1), line(line_no=2), line(line_no=3, order_item_id=5, customer_id=None)])
    stored_customers = spark.createDataFrame([(10,)], "customer_id long")
    got = {
        (r.table_name, r.key_value, r.reason): r.occurrences
        for r in integrity.key_violations(load, {"dim_customers": (stored_customers, "customer_id")}).collect()
    }
    assert got == {("fact_orders", 1, "repeated"): 2, ("dim_customers", 10, "stored"): 2}


def test_orphans_skip_null_keys(spark):
    facts = facts_frame(spark, [_fact(1), {**_fact(2), "location_id": None}, {**_fact(3), "location_id": 9}])
    dim = spark.createDataFrame([(1,)], "location_id long")
    got = [(r.order_item_id, r.fk_value) for r in integrity.foreign_key_orphans(facts, {"location_id": (dim, "location_id")}).collect()]
    assert got == [(3, 9)]


def test_conflicts_count_distinct_attribute_sets(spark):
    rows = [
        line(line_no=1),
        line(line_no=2, customer_segment=" Consumer"),
        line(line_no=3),
        line(line_no=4, customer_id=11, customer_lname=None),
        line(line_no=5, customer_id=11, customer_lname=None),
    ]
    got = integrity.attribute_conflicts(lines_frame(spark, rows), "customer_id", ["customer_segment", "customer_lname"], "customer")
    assert [(r.key_value, r.versions) for r in got.collect()] == [(10, 2)]


def _view(spark, rows):
    return spark.createDataFrame(
        rows,
        "order_item_id long, order_id long, days_real int, days_scheduled int, late_delivery_risk int, "
        "sales_amount double, shipping_mode string, order_status string, market string, order_region string",
    )


def test_kpis_of_an_empty_selection(spark):
    (row,) = metrics.kpis(_view(spark, [])).collect()
    assert (row.total_orders, row.late_orders, row.on_time_rate, row.vs_target, row.avg_sales) == (0, 0, 0.0, -85.0, None)


def test_kpis_count_null_flags_as_on_time(spark):
    view = _view(spark, [(1, 1, 3, 2, 1, 10.0, "A", "COMPLETE", "M", "R"), (2, 1, 3, 2, None, None, "A", "COMPLETE", "M", "R")])
    (row,) = metrics.kpis(view).collect()
    assert (row.total_orders, row.late_orders, row.on_time_rate, row.avg_sales) == (2, 1, 50.0, 10.0)


def test_market_filter_with_null_and_empty_lists(spark):
    view = _view(spark, [(1, 1, 1, 1, 0, 1.0, "A", "COMPLETE", None, "R"), (2, 1, 1, 1, 0, 1.0, "A", "COMPLETE", "M", "R")])
    assert views.filter_markets(view, []).count() == 0
    assert [r.order_item_id for r in views.filter_markets(view, [None]).collect()] == [1]
    assert views.filter_shipping_mode(view, "All").count() == 2


def test_default_markets_follow_first_appearance_with_null_a_value(spark):
    view = _view(
        spark,
        [(5, 1, 1, 1, 0, 1.0, "A", "COMPLETE", "X", "R"), (2, 1, 1, 1, 0, 1.0, "A", "COMPLETE", None, "R"),
         (3, 1, 1, 1, 0, 1.0, "A", "COMPLETE", "Y", "R"), (9, 1, 1, 1, 0, 1.0, "A", "COMPLETE", "Z", "R")],
    )
    got = [(r.position, r.market) for r in views.default_markets(view).orderBy("position").collect()]
    assert got == [(1, None), (2, "Y"), (3, "X")]
    assert sorted(r.order_item_id for r in views.select_markets(view).collect()) == [2, 3, 5]


def test_top_regions_break_ties_by_name(spark):
    per_region = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7)] + [(f"r{i:02d}", 1) for i in range(12)], "order_region string, late_count long")
    got = [(r.rank, r.order_region) for r in metrics.top_late_regions(per_region).orderBy("rank").collect()]
    assert got[:4] == [(1, "c"), (2, "a"), (3, "b"), (4, "r00")] and len(got) == 10


def test_rollup_risk_is_sales_weighted_and_null_without_sales(spark):
    view = _view(
        spark,
        [(1, 1, 1, 1, 1, 30.0, "A", "COMPLETE", "M", "R1"), (2, 1, 1, 1, 0, 10.0, "A", "COMPLETE", "M", "R1"),
         (3, 1, 1, 1, 1, 0.0, "A", "COMPLETE", "M", "R2"), (4, 1, 1, 1, 1, None, "A", "COMPLETE", "M", None)],
    )
    got = {(r.level, r.order_region): (r.sales, r.risk) for r in metrics.market_region_rollup(view).collect()}
    assert got == {("region", "R1"): (40.0, 0.75), ("region", "R2"): (0.0, None), ("market", None): (40.0, 0.75)}


def test_correlation_of_a_constant_column_is_null(spark):
    df = spark.createDataFrame([(1, 5, 2.0), (2, 5, 4.0), (3, 5, None)], "a int, c int, b double")
    got = {(r.col_a, r.col_b): r.corr for r in metrics.correlation_matrix(df, ["a", "c", "b"]).collect()}
    assert len(got) == 9
    assert got[("a", "c")] is None and got[("c", "c")] is None
    assert got[("a", "b")] == pytest.approx(1.0) and got[("b", "a")] == pytest.approx(1.0)


def test_codes_rank_by_code_point_with_null_as_minus_one(spark):
    df = spark.createDataFrame([(1, "b"), (2, "B"), (3, None), (4, "a"), (5, "b")], "order_item_id long, m string")
    coded = features.encode_categories(df, {"m": "m_code"})
    assert {r.order_item_id: r.m_code for r in coded.collect()} == {1: 2, 2: 0, 3: -1, 4: 1, 5: 2}


def test_fill_mean_stays_fractional(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "order_item_id long, days_scheduled int")
    got = {r.order_item_id: r.days_scheduled for r in features.fill_mean(df).collect()}
    assert got == {1: 1.0, 2: 2.0, 3: 1.5}


def test_class_weights_balance_the_classes(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "label int")
    got = {r.label: (r.rows, r.weight) for r in features.class_weights(df).collect()}
    assert got == {0: (3, pytest.approx(4 / 6)), 1: (1, pytest.approx(2.0))}


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(1, 20001).withColumnRenamed("id", "order_item_id")
    one = df.coalesce(1).withColumn("split", features.split_flag())
    many = df.repartition(13).withColumn("split", features.split_flag())
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    test = one.where("split = 'test'").count()
    assert abs(test - 4000) <= 4 * (0.16 * 20000) ** 0.5 + 1


def test_report_gives_zero_for_undefined_ratios(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (1, 0)], "label int, prediction int")
    got = {r["class"]: r for r in model.classification_report(df).collect()}
    assert set(got) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert (got["1"].precision, got["1"].recall, got["1"].f1, got["1"].support) == (0.0, 0.0, 0.0, 2)
    assert got["0"].precision == pytest.approx(1 / 3) and got["0"].recall == 1.0
    assert got["accuracy"].precision == pytest.approx(1 / 3) and got["accuracy"].support == 3
    assert got["macro avg"].recall == pytest.approx(0.5)
    assert got["weighted avg"].recall == pytest.approx(1 / 3)


def test_header_cleaning_keeps_runs_and_rejects_collisions():
    assert csv_source.clean_header("  Order Item (Quantity) ") == "order_item_quantity"
    assert csv_source.clean_header("A - B") == "a___b"
    assert csv_source.clean_header("Tab\tInside") == "tab\tinside"
    with pytest.raises(csv_source.HeaderError):
        csv_source.header_mapping(["Sales", " sales "])


def test_cached_view_is_reused_until_it_is_an_hour_old(spark):
    from freightline.plans.dashboard import CachedView

    now = [0.0]
    view = CachedView(lambda: spark.range(3), clock=lambda: now[0])
    first = view.get()
    now[0] = 3599.0
    assert view.get() is first and view.builds == 1
    now[0] = 3600.0
    assert view.get() is not first and view.builds == 2
