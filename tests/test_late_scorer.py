"""The stored late-delivery scorer: what it remembers, when it is fitted, and how well it foretells."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from freightline import jobs
from freightline.operators.views import scoring_view
from freightline.plans import late_scorer
from freightline.plans.late_scorer import LateScorer
from freightline.sources import tables
from tests.rows import LANDED, fact, facts_frame, line, lines_frame

MODES = ("First Class", "Second Class")


def view_of(spark, facts):
    locations = spark.createDataFrame([(1, "Europe", "North", "", "")], "location_id long, market string, order_region string, order_country string, order_city string")
    products = spark.createDataFrame([(100, "", "Kitchen", "", None)], "product_card_id long, product_name string, category_name string, department_name string, product_price double")
    return scoring_view(facts_frame(spark, facts), locations, products)


@pytest.fixture(scope="module")
def facts():
    late = [fact(order_item_id=n, shipping_mode="First Class", days_scheduled=1, late_delivery_risk=1) for n in range(40)]
    on_time = [fact(order_item_id=n, days_scheduled=(4, None)[n % 2], late_delivery_risk=(0, None)[n % 2]) for n in range(40, 80)]
    return late + on_time + [fact(order_item_id=80, shipping_mode=None, late_delivery_risk=0)]


@pytest.fixture(scope="module")
def scorer(spark, facts):
    return LateScorer.fit(view_of(spark, facts), num_trees=10)


def confidences(scorer, rows):
    spark = scorer.codes.sparkSession
    schema = "n int, shipping_mode string, days_scheduled int, market string, category_name string"
    scored = scorer.score(spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], schema))
    return [row.Prediction_Confidence for row in scored.orderBy("n").collect()]


def test_unseen_and_missing_values_are_scored(scorer):
    first, standard, unseen, missing, new_market = confidences(
        scorer,
        [
            ("First Class", 1, "Europe", "Kitchen"),
            ("Standard Class", 4, "Europe", "Kitchen"),
            ("By Balloon", 4, "Europe", "Kitchen"),
            (None, 4, "Europe", "Kitchen"),
            ("First Class", None, "Atlantis", "Garden"),
        ],
    )
    assert first > 0.5 > standard
    assert unseen == missing and 0 <= new_market <= 1


def test_a_stored_scorer_scores_as_before(spark, scorer, scratch):
    rows = [("First Class", 1, "Europe", "Kitchen"), ("x", None, None, None)]
    scorer.save(f"{scratch}/scorer")
    assert confidences(LateScorer.load(spark, f"{scratch}/scorer"), rows) == confidences(scorer, rows)


def test_it_is_fitted_again_only_when_the_facts_change(spark, facts, monkeypatch):
    fits = []
    fit = LateScorer.fit
    monkeypatch.setattr(LateScorer, "fit", lambda view: fits.append(1) or fit(view, num_trees=2))
    own = [*facts, fact(order_item_id=81, days_scheduled=int(dt.datetime.now().timestamp()) % 100_000)]
    for rows, n_fits in ((own, 1), (own[::-1], 1), ([*own, fact(order_item_id=82)], 2)):
        late_scorer.stored_scorer(view_of(spark, rows))
        assert len(fits) == n_fits


def test_counted_items_give_the_scorer_of_the_items_themselves(spark, facts):
    rows = [("First Class", 1, "Europe", "Kitchen"), ("Standard Class", None, None, None)]
    view = view_of(spark, [*facts, fact(order_item_id=91, days_scheduled=None), fact(order_item_id=92, late_delivery_risk=None)])
    counted = late_scorer.alike_rows(view)
    halves = counted.withColumn("items", F.col("items") * 2).unionByName(counted)
    assert counted.count() < 10 < view.count() == counted.agg(F.sum("items")).first()[0]
    scorer = LateScorer.fit_counted(halves, num_trees=5)
    thrice = LateScorer.fit(view.unionByName(view).unionByName(view), num_trees=5)
    assert scorer.mean_days == thrice.mean_days
    assert confidences(scorer, rows) == confidences(thrice, rows)


def test_one_label_is_an_error(spark):
    with pytest.raises(ValueError, match="single class"):
        LateScorer.fit(view_of(spark, [fact(), fact(order_item_id=2)]))


def test_new_items_are_scored_from_their_last_line(spark, scorer, facts):
    later = LANDED + dt.timedelta(days=1)
    rows = [
        line(order_item_id=3),  # stored already
        line(order_item_id=500, line_no=2, late_delivery_risk=1),
        line(order_item_id=500, line_no=2, late_delivery_risk=1),
        line(order_item_id=500, loaded_at=later, shipping_mode="First Class", days_for_shipment_scheduled=1, late_delivery_risk=0),
        line(order_item_id=501, line_no=3, shipping_mode="First Class", days_for_shipment_scheduled=1, late_delivery_risk=None),
    ]
    found = late_scorer.new_order_scores(scorer, lines_frame(spark, rows), facts_frame(spark, facts)).collect()
    assert sorted(row.order_item_id for row in found) == [500, 501]
    assert len({row.Prediction_Confidence for row in found}) == 1
    assert {row.Predicted_Late_Delivery for row in found} == {1}


def test_new_orders_are_foretold_at_least_as_well_as_by_mode(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    scores = jobs.score_new_orders(spark, data_dir)
    latest = jobs.latest_order_lines(spark, data_dir).select("order_item_id", "shipping_mode", "late_delivery_risk")
    rows = scores.join(latest, "order_item_id").withColumn("label", F.coalesce("late_delivery_risk", F.lit(0)))
    assert scores.count() == latest.join(tables.fact_orders(spark, data_dir), "order_item_id", "left_anti").count() == rows.count()
    rule = F.coalesce(F.col("shipping_mode").isin(*MODES), F.lit(False)).cast("int")

    def balanced(prediction):
        hit = (prediction == F.col("label")).cast("double")
        return sum(F.avg(F.when(F.col("label") == label, hit)) for label in (0, 1)) / 2

    own, by_mode = rows.agg(balanced(F.col("Predicted_Late_Delivery")), balanced(rule)).first()
    assert own >= by_mode - 0.04


def test_backtest_looks_at_earlier_items_only(spark, data_root):
    view = scoring_view(*(read(spark, os.path.join(data_root, "sf0.01")) for read in (tables.fact_orders, tables.dim_location, tables.dim_products)))
    some = view.where("order_date < '2023-10-01' OR order_date IS NULL")
    rows = sorted(map(tuple, late_scorer.quarterly_backtest(some).collect()))
    assert [row[0] for row in rows] == [dt.date(2023, 4, 1), dt.date(2023, 7, 1)]
    assert rows[1][1] == rows[0][1] + rows[0][2]
    earlier = late_scorer.quarterly_backtest(some.where("order_date < '2023-07-01'")).collect()
    assert list(map(tuple, earlier)) == rows[:1]


def test_backtest_of_one_label_has_no_recall(spark):
    dates = [dt.datetime(2024, month, 1) for month in (1, 4, 4, 7)]
    view = view_of(spark, [fact(order_item_id=n, order_date=date, late_delivery_risk=n % 2) for n, date in enumerate(dates)])
    rows = late_scorer.quarterly_backtest(view).collect()
    assert [(row.fitted_items, row.items, row.late_items) for row in rows] == [(1, 2, 1), (3, 1, 1)]
    assert rows[0].recall_late is None and rows[0].recall_on_time is None
    assert rows[1].recall_late is not None and rows[1].recall_on_time is None


def test_risk_under_each_mode(spark, facts):
    modes = spark.createDataFrame([("First Class",), ("Standard Class",), ("Same Day",)], "Scenario_Mode string")
    found = late_scorer.mode_risk(view_of(spark, facts), modes, num_trees=20).collect()
    rows = {(row.shipping_mode, row.scenario_mode): row for row in found}
    assert len(rows) == 9 and sum(row.items for row in found) == 3 * len(facts)
    assert rows["First Class", "Same Day"].late_rate == 1.0
    assert rows["Standard Class", "First Class"].late_probability > 0.5 > rows["First Class", "Standard Class"].late_probability


def test_usual_days_takes_the_smaller_of_two_equally_common(spark):
    days = [4, 4, 2, 2, 3, None]
    view = view_of(spark, [fact(order_item_id=n, days_scheduled=d) for n, d in enumerate(days)])
    assert [tuple(row) for row in late_scorer.usual_days(view).collect()] == [("Standard Class", 2)]
