"""Properties of the late-delivery models on the sf0.01 tables.

Forests cannot match another library's trees row for row, so these tests check laws: the
splits are disjoint, complete and about 80/20; predictions are at least as good as a plain
rule on shipping mode; probabilities and importances are well formed.
"""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from freightline import jobs
from freightline.operators import features, model
from freightline.operators.views import FACT_COLUMNS
from freightline.plans import scoring
from freightline.sources import export

FAST_MODES = ("First Class", "Second Class")


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _rule(mode_col="shipping_mode"):
    return F.when(F.col(mode_col).isin(*FAST_MODES), 1).otherwise(0)


def _balanced_accuracy(df, label="label", prediction="prediction"):
    row = df.agg(
        F.avg(F.when(F.col(label) == 1, (F.col(prediction) == 1).cast("double"))).alias("r1"),
        F.avg(F.when(F.col(label) == 0, (F.col(prediction) == 0).cast("double"))).alias("r0"),
    ).first()
    return (row.r0 + row.r1) / 2


def test_split_is_complete_disjoint_and_about_a_fifth(spark, data_dir):
    split = jobs.train_test_split(spark, data_dir)
    rows = jobs.analysis_view(spark, data_dir).where(F.col("late_delivery_risk").isNotNull())
    n = rows.count()
    assert split.count() == n == split.select("order_item_id").distinct().count()
    test = split.where(F.col("split") == "test").count()
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    assert set(r.split for r in split.select("split").distinct().collect()) == {"train", "test"}


def test_held_out_predictions_beat_the_mode_rule(spark, data_dir):
    predicted = jobs.predict_late(spark, data_dir)
    test_ids = jobs.train_test_split(spark, data_dir).where(F.col("split") == "test")
    assert predicted.columns == ["order_item_id", "label", "prediction"]
    assert predicted.count() == test_ids.count()
    assert {r.prediction for r in predicted.select("prediction").distinct().collect()} <= {0, 1}
    rule = (
        jobs.analysis_view(spark, data_dir)
        .join(test_ids, "order_item_id", "left_semi")
        .select((F.col("late_delivery_risk") == _rule()).cast("double").alias("hit"))
        .agg(F.avg("hit"))
        .first()[0]
    )
    accuracy = predicted.select((F.col("label") == F.col("prediction")).cast("double").alias("hit")).agg(F.avg("hit")).first()[0]
    assert accuracy >= rule - 0.02


def test_delay_analysis_report_laws(spark, data_dir):
    report = {r["class"]: r for r in jobs.delay_analysis(spark, data_dir).collect()}
    assert set(report) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    held_out = jobs.train_test_split(spark, data_dir).where(F.col("split") == "test").count()
    assert report["0"].support + report["1"].support == held_out
    acc = report["accuracy"]
    assert acc.precision == acc.recall == acc.f1
    for row in report.values():
        assert 0.0 <= row.precision <= 1.0 and 0.0 <= row.recall <= 1.0 and 0.0 <= row.f1 <= 1.0


def test_feature_ranking_laws(spark, data_dir):
    ranking = jobs.feature_ranking(spark, data_dir).orderBy("rank").collect()
    assert [r.rank for r in ranking] == [1, 2, 3, 4]
    assert sorted(r.feature for r in ranking) == sorted(features.FEATURES)
    assert all(r.importance >= 0 for r in ranking)
    assert sum(r.importance for r in ranking) == pytest.approx(1.0)
    assert ranking[0].feature in ("shipping_mode_code", "days_scheduled")


def test_forests_have_the_requested_trees(spark, data_dir):
    assert jobs.train_forest(spark, data_dir).count() == 100
    assert jobs.train_balanced_forest(spark, data_dir).count() == 50


def test_late_probability_laws(spark, data_dir):
    scored = jobs.late_probability(spark, data_dir)
    facts = jobs.fill_label(spark, data_dir)
    assert scored.count() == facts.count() == scored.select("order_item_id").distinct().count()
    bad = scored.where(
        (F.col("Prediction_Confidence") < 0)
        | (F.col("Prediction_Confidence") > 1)
        | ((F.col("Prediction_Confidence") > 0.5) & (F.col("Predicted_Late_Delivery") != 1))
        | ((F.col("Prediction_Confidence") < 0.5) & (F.col("Predicted_Late_Delivery") != 0))
    )
    assert bad.count() == 0
    joined = scored.join(facts, "order_item_id").join(jobs.fill_unknown(spark, data_dir), "order_item_id")
    model = _balanced_accuracy(joined.withColumnRenamed("Predicted_Late_Delivery", "prediction"))
    rule = _balanced_accuracy(joined.withColumn("prediction", _rule()))
    assert model >= rule - 0.02


def test_scored_export_writes_five_tables(spark, data_dir):
    scored = jobs.scored_export(spark, data_dir)
    assert scored.columns == [*FACT_COLUMNS, "Predicted_Late_Delivery", "Prediction_Confidence"]
    assert dict(scored.dtypes)["days_scheduled"] == "double"
    assert scored.where(F.col("days_scheduled").isNull() | F.col("shipping_mode").isNull()).count() == 0
    stored = spark.read.parquet(os.path.join(data_dir, "fact_orders.parquet"))
    assert scored.count() == stored.count()
    assert scored.where(F.col("late_delivery_risk").isNull()).count() == stored.where(F.col("late_delivery_risk").isNull()).count()


def test_scenario_table_is_fixed(spark, data_dir):
    got = {tuple(r) for r in jobs.scenario_params(spark, data_dir).collect()}
    assert got == set(export.SCENARIOS)


def test_scored_export_folders_read_back(spark, data_dir, scratch):
    out = f"{scratch}/bi"
    scored = scoring.scored_export(spark, data_dir, out)
    fact = export.read_back(spark, f"{out}/Fact_Shipments")
    assert fact.columns == scored.columns
    assert not {"market", "order_region", "category_name", "shipping_mode_code", "market_code", "category_code"} & set(fact.columns)
    assert fact.count() == scored.count()
    scenarios = {tuple(r) for r in export.read_back(spark, f"{out}/Param_Scenarios").collect()}
    assert scenarios == {(m, str(c), str(s)) for m, c, s in export.SCENARIOS}
    for name, table in (("Dim_Customers", "dim_customers"), ("Dim_Products", "dim_products"), ("Dim_Location", "dim_location")):
        stored = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
        back = export.read_back(spark, f"{out}/{name}")
        assert back.columns == stored.columns and back.count() == stored.count()


def test_a_forest_keeps_few_of_many_equal_rows_and_counts_them_all(spark, monkeypatch):
    # Of 10,000 rows with each code, 9,000 and 2,000 are late.
    kinds = [(1.0, 1, 9000), (1.0, 0, 1000), (2.0, 1, 2000), (2.0, 0, 8000)]
    kinds = spark.createDataFrame(kinds, "code double, label int, n int")
    rows = model.assemble(kinds.select("code", "label", F.explode(F.sequence(F.lit(1), "n"))), ["code"])
    fitted, fit = [], model.RandomForestClassifier.fit
    monkeypatch.setattr(model.RandomForestClassifier, "fit", lambda self, df: fitted.append(df) or fit(self, df))
    forest = model.train_forest(rows, num_trees=20)
    n, weight = fitted[0].agg(F.count("*"), F.sum("_weight")).first()
    assert n <= 4 * 256 and weight == pytest.approx(20000)
    codes = model.assemble(kinds.select("code", F.col("code").alias("known")).distinct(), ["code"])
    scores = {r.known: r.p_late for r in model.score(forest, codes).collect()}
    assert scores[1.0] == pytest.approx(0.9, abs=0.02) and scores[2.0] == pytest.approx(0.2, abs=0.02)


def test_codes_reach_a_large_table_without_shuffling_it_by_category(spark):
    rows = spark.range(2_000_000).select(F.when(F.col("id") % 9 == 0, "Air").otherwise("Sea").alias("shipping_mode"))
    coded = features.encode_categories(rows, {"shipping_mode": "code"})
    plan = coded._sc._jvm.PythonSQLUtils.explainString(coded._jdf.queryExecution(), "formatted")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(map(tuple, coded.distinct().collect())) == [("Air", 0), ("Sea", 1)]
