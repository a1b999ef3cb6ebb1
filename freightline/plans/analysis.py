"""Delay analysis: correlations, a held-out evaluation of a 100-tree forest and its ranking.

Rows are the analysis view (facts joined to location and product) with a known label.
Mode, market and category are coded by sorted rank with -1 for null; about 20% of rows,
chosen by a seeded hash of the order item, are held out.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.operators import features, metrics, model
from freightline.session import stage

log = logging.getLogger(__name__)

NUM_TREES = 100
SEED = 42
TEST_FRACTION = 0.2
MISSING_DAYS = -1
CORRELATED = ("days_scheduled", "shipping_mode_code", "market_code", "late_delivery_risk")

def labelled(view: DataFrame) -> DataFrame:
    return view.where(F.col("late_delivery_risk").isNotNull())


def split_rows(view: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Labelled analysis rows with ``split`` = 'train' or 'test', fixed by seed and item."""
    return labelled(view).withColumn("split", features.split_flag("order_item_id", seed, test_fraction))


def model_rows(view: DataFrame) -> DataFrame:
    """Labelled rows with codes (null as -1), label and the assembled feature vector.

    A missing scheduled-days value enters the trees as -1, below every real day count, in
    the same way a missing category enters as code -1. The rows are written once, for the fit and
    the scoring to read.
    """
    coded = features.encode_categories(split_rows(view))
    rows = model.assemble(
        coded.withColumn("label", F.col("late_delivery_risk").cast("int")).withColumn(
            "days_scheduled", F.coalesce(F.col("days_scheduled"), F.lit(MISSING_DAYS))
        )
    )
    return stage(rows.select("order_item_id", "split", "label", "features"), "delay-model-rows")


def fitted_forest(rows: DataFrame) -> RandomForestClassificationModel:
    """The unweighted 100-tree forest fitted on the 'train' part of ``model_rows``."""
    return model.train_forest(rows.where(F.col("split") == "train"), NUM_TREES, seed=SEED)


def held_out_predictions(forest: RandomForestClassificationModel, rows: DataFrame) -> DataFrame:
    """(order_item_id, label, prediction) for every held-out row of ``model_rows``."""
    test = rows.where(F.col("split") == "test")
    return model.score(forest, test).select("order_item_id", "label", "prediction")


def correlations(view: DataFrame) -> DataFrame:
    """Pearson matrix of scheduled days, mode code, market code and the late flag."""
    coded = features.encode_categories(view, {"shipping_mode": "shipping_mode_code", "market": "market_code"})
    return metrics.correlation_matrix(coded, CORRELATED)


def forest_summary(spark: SparkSession, forest: RandomForestClassificationModel) -> DataFrame:
    """One row per tree of a fitted forest: its number, node count and depth."""
    rows = [(i, tree.numNodes, tree.depth) for i, tree in enumerate(forest.trees)]
    return spark.createDataFrame(rows, "tree int, nodes int, depth int")


@dataclass
class DelayAnalysis:
    report: DataFrame
    correlations: DataFrame
    ranking: DataFrame
    preview: DataFrame

    def render(self) -> dict[str, list]:
        """Compute the analysis outputs shown next to the report: 16 correlations, four
        ranked features and five preview rows, each of fixed size."""
        figures = {
            "correlations": self.correlations.collect(),
            "ranking": self.ranking.orderBy("rank").collect(),
            "preview": self.preview.collect(),
        }
        for name, rows in figures.items():
            log.info("%s: %s", name, [tuple(r) for r in rows])
        return figures


def delay_analysis(spark: SparkSession, view: DataFrame) -> DelayAnalysis:
    rows = model_rows(view)
    forest = fitted_forest(rows)
    return DelayAnalysis(
        report=model.classification_report(held_out_predictions(forest, rows)),
        correlations=correlations(view),
        ranking=model.feature_ranking(forest, spark),
        preview=view.orderBy("order_item_id").limit(5),
    )
