"""Scoring every stored order item with a class-balanced forest, and the BI export.

Rows are every fact (left-joined to location and product). Missing mode, market and
category become 'Unknown', missing scheduled days the global mean; the text features are
coded by sorted rank. A 50-tree forest with balanced class weights is fitted on all rows
(a missing label counting as 0) and scores the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.operators import features, model
from freightline.operators.views import FACT_COLUMNS, scoring_view
from freightline.session import stage
from freightline.sources import export
from freightline.sources.warehouse import Warehouse

NUM_TREES = 50
SEED = 42


def scoring_features(view: DataFrame) -> DataFrame:
    """Scoring rows with filled text, fractional filled days and sorted-rank codes."""
    filled = features.fill_mean(features.fill_unknown(view), "days_scheduled")
    return features.encode_categories(filled)


def training_rows(view: DataFrame) -> DataFrame:
    """Scoring rows with label, class weight and feature vector, written once for fit and scoring."""
    rows = features.fill_label(scoring_features(view))
    return stage(model.assemble(features.with_class_weights(rows)), "scoring-rows")


def with_late_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("Prediction_Confidence", F.col("p_late")).withColumn(
        "Predicted_Late_Delivery", F.when(F.col("p_late") > 0.5, 1).otherwise(0)
    )


def score_all(view: DataFrame) -> DataFrame:
    """Every scoring row with Predicted_Late_Delivery and Prediction_Confidence = P(late)."""
    rows = training_rows(view)
    forest = model.train_forest(rows, NUM_TREES, weight="weight", seed=SEED)
    return with_late_probability(model.score(forest, rows))


def scored_facts(view: DataFrame) -> DataFrame:
    """Fact columns with imputed mode and days, the label as stored, and the two scores."""
    scored = score_all(view)
    return export.drop_helper_columns(scored).select(*FACT_COLUMNS, "Predicted_Late_Delivery", "Prediction_Confidence")


def scored_export(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write Fact_Shipments, the three dimensions and Param_Scenarios as headed CSV folders.

    The warehouse is read first; if a table is missing nothing is written. Returns the
    scored fact rows.
    """
    warehouse = Warehouse(spark, data_dir)
    facts = warehouse.read("fact_orders")
    locations = warehouse.read("dim_location")
    products = warehouse.read("dim_products")
    warehouse.read("dim_customers")
    scored = stage(scored_facts(scoring_view(facts, locations, products)), "scored-facts")
    export.export_star_csv(spark, warehouse, out_dir, facts=scored)
    export.write_scenarios(spark, out_dir)
    return scored
