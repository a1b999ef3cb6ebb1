"""A late-delivery scorer that outlives the job that fitted it.

The scorer is a forest together with what its features were made with: the code of every text value
and the mean of the scheduled days. So rows that were not there at the fit are coded as the forest
knows them. A text value that it has never seen counts as 'Unknown'.

``stored_scorer`` keeps scorers in the shared folder under a digest of the rows they were fitted on.
A scorer is fitted once for one state of the warehouse, and again only after the warehouse changes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.operators import features, model
from freightline.operators.ordering import last_per_key
from freightline.plans.scoring import NUM_TREES, SEED, with_late_probability
from freightline.session import new_run_dir, shared_dir, stage
from freightline.sources.tables import read_if_present

log = logging.getLogger(__name__)

# What a scorer reads of a row, besides the label at the fit.
INPUTS = (*features.CODED, "days_scheduled")
REGISTER_SCHEMA = "fitted_on string, path string"


@dataclass(frozen=True)
class LateScorer:
    """Scores rows with the columns ``INPUTS``; other columns are kept. The fit needs
    ``late_delivery_risk`` too."""

    forest: RandomForestClassificationModel
    codes: DataFrame
    mean_days: float

    @classmethod
    def fit(cls, view: DataFrame, num_trees: int = NUM_TREES, balanced: bool = True, seed: int = SEED) -> LateScorer:
        """Fit on all rows of a scoring view, a missing late flag counting as on time.

        ``balanced`` gives both labels the same total weight. A single label is an error.
        """
        return cls.fit_counted(stage(alike_rows(view), "alike-rows"), num_trees, balanced, seed)

    @classmethod
    def fit_counted(
        cls, alike: DataFrame, num_trees: int = NUM_TREES, balanced: bool = True, seed: int = SEED
    ) -> LateScorer:
        """The scorer that ``fit`` gives for a view, from the view's ``alike_rows``."""
        # Without any known days the feature says nothing, whatever stands for them.
        mean_days = features.global_mean(alike, "days_scheduled", "items") or 0.0
        codes = features.code_table(features.fill_unknown(alike), list(features.CODED))
        rows = _coded(alike, codes, mean_days)
        if balanced:
            rows = features.with_class_weights(rows, count="items")
        weight = "weight" if balanced else None
        forest = model.train_forest(model.assemble(rows), num_trees, weight=weight, seed=seed, count="items")
        return cls(forest, codes, mean_days)

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with Prediction_Confidence = P(late) and Predicted_Late_Delivery (0 or 1)."""
        inputs = rows.select(F.struct("*").alias("_row"), *INPUTS)
        scored = model.score(self.forest, model.assemble(_coded(inputs, self.codes, self.mean_days)))
        return with_late_probability(scored).select("_row.*", "Predicted_Late_Delivery", "Prediction_Confidence")

    def save(self, path: str) -> None:
        """Write the scorer to a new folder; the last part written is the one ``load`` reads first."""
        self.forest.save(f"{path}/forest")
        self.codes.write.parquet(f"{path}/codes")
        spark = self.codes.sparkSession
        spark.createDataFrame([(self.mean_days,)], "mean_days double").coalesce(1).write.parquet(f"{path}/numbers")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LateScorer:
        mean_days = spark.read.schema("mean_days double").parquet(f"{path}/numbers").first()["mean_days"]
        codes = spark.read.schema("feature string, value string, code int").parquet(f"{path}/codes")
        return cls(RandomForestClassificationModel.load(f"{path}/forest"), codes, mean_days)


def alike_rows(view: DataFrame, *also: str) -> DataFrame:
    """The distinct ``INPUTS`` and labels of a scoring view, and the columns ``also``, with the number of
    ``items`` that share them.

    A fit and its evaluation read these few rows several times, and the view's many only once.
    """
    return features.fill_label(view).groupBy(*also, *INPUTS, "label").agg(F.count(F.lit(1)).alias("items"))


def _coded(rows: DataFrame, codes: DataFrame, mean_days: float) -> DataFrame:
    filled = features.fill_mean(features.fill_unknown(rows), mean=mean_days)
    unknown = dict(codes.where(F.col("value") == features.UNKNOWN).select("feature", "code").collect())
    return features.with_codes(filled, codes, features.CODED, {column: unknown.get(column, -1) for column in features.CODED})


def _digest(view: DataFrame) -> str:
    """Names the rows that a fit sees, whatever their order."""
    row = F.xxhash64(*INPUTS, F.coalesce("late_delivery_risk", F.lit(0))).cast("decimal(38,0)")
    n, total = view.agg(F.count(F.lit(1)), F.sum(row)).first()
    return f"{n}:{total}"


def stored_scorer(view: DataFrame) -> LateScorer:
    """The scorer fitted on the rows of ``view``, read from the shared folder if it is there.

    The register gets a scorer's line after all of the scorer is written, so a fit that stops
    halfway leaves nothing that a later run would use.
    """
    spark = view.sparkSession
    register, fitted_on = f"{shared_dir(spark)}/late-scorers", _digest(view)
    known = read_if_present(spark.read.schema(REGISTER_SCHEMA), register)
    found = known.where(F.col("fitted_on") == fitted_on).agg(F.min("path")).first()[0] if known else None
    if found:
        return LateScorer.load(spark, found)
    scorer, path = LateScorer.fit(view), new_run_dir(spark, "late-scorer")
    scorer.save(path)
    spark.createDataFrame([(fitted_on, path)], REGISTER_SCHEMA).coalesce(1).write.mode("append").parquet(register)
    log.info("fitted a late-delivery scorer on %s", fitted_on)
    return scorer


def new_order_scores(scorer: LateScorer, lines: DataFrame, facts: DataFrame) -> DataFrame:
    """(order_item_id, Predicted_Late_Delivery, Prediction_Confidence) of items not yet stored.

    An item is scored from its latest line; the late flag on lines is not looked at.
    """
    new = lines.join(facts.select("order_item_id"), "order_item_id", "left_anti")
    latest = last_per_key(new, ["order_item_id"], [*features.CODED, "days_for_shipment_scheduled"])
    rows = latest.withColumnRenamed("days_for_shipment_scheduled", "days_scheduled")
    return scorer.score(rows).select("order_item_id", "Predicted_Late_Delivery", "Prediction_Confidence")


def quarterly_backtest(view: DataFrame) -> DataFrame:
    """How well a scorer fitted on all earlier quarters foretells each quarter of order dates.

    One row per quarter with items but the first: ``quarter``, ``fitted_items``, ``items``,
    ``late_items``, and the shares of late and of on-time items that were predicted as such. A share of
    no items is null, and both are null if the earlier items have a single label. There is one fit
    per quarter, so the time grows with the number of quarters, of which a year has four. The items are
    read once: fits and predictions run on counted ones.
    """
    dated = view.where("order_date IS NOT NULL").withColumn("quarter", F.trunc("order_date", "quarter"))
    dated = stage(alike_rows(dated, "quarter"), "backtest-rows")
    late = F.sum(F.when(F.col("label") == 1, F.col("items")).otherwise(0))
    counts = dated.groupBy("quarter").agg(F.sum("items").alias("items"), late.alias("late_items"))
    quarters = sorted(counts.collect())
    rows, fitted, fitted_late = [], 0, 0
    for quarter, items, late_items in quarters:
        recalls = None, None
        if 0 < fitted_late < fitted:
            scorer = LateScorer.fit_counted(dated.where(F.col("quarter") < quarter))
            by_label = [F.col("label") == label for label in (1, 0)]
            hits = F.when(F.col("Predicted_Late_Delivery") == F.col("label"), F.col("items")).otherwise(0)
            recalls = (
                scorer.score(dated.where(F.col("quarter") == quarter))
                .agg(*(F.sum(F.when(own, hits)) / F.sum(F.when(own, F.col("items"))) for own in by_label))
                .first()
            )
        if fitted:
            rows.append((quarter, fitted, items, late_items, *recalls))
        fitted, fitted_late = fitted + items, fitted_late + late_items
    schema = "quarter date, fitted_items bigint, items bigint, late_items bigint, recall_late double, recall_on_time double"
    return dated.sparkSession.createDataFrame(rows, schema)


def mode_risk(view: DataFrame, modes: DataFrame, num_trees: int = 100) -> DataFrame:
    """How often the items of each market and mode would be late under each mode of ``modes``.

    ``modes`` has the column ``Scenario_Mode``. An item sent by another mode takes the scheduled days
    most common for that mode; its market and category stay. Items that are alike in all of this
    get one score, so scoring costs what the distinct combinations cost and not what the items do.
    """
    counted = stage(alike_rows(view), "alike-rows")
    scorer = LateScorer.fit_counted(counted, num_trees, balanced=False)
    scenarios = modes.select(F.col("Scenario_Mode").alias("scenario_mode")).join(
        usual_days(counted, "items").withColumnRenamed("shipping_mode", "scenario_mode"), "scenario_mode", "left"
    )
    alike = (
        features.fill_unknown(counted)
        .groupBy("market", "shipping_mode", "category_name")
        .agg(F.sum("items").alias("items"), F.sum(F.col("label") * F.col("items")).alias("late"))
    )
    # Four scenarios for each combination of market, mode and category.
    listed = scenarios.agg(F.collect_list(F.struct("scenario_mode", "days_scheduled")).alias("scenarios"))
    asked = alike.select("*", listed.scalar().alias("scenarios")).select(
        "market", F.col("shipping_mode").alias("own_mode"), "category_name", "items", "late", F.inline("scenarios")
    )
    scored = scorer.score(asked.withColumn("shipping_mode", F.col("scenario_mode")))
    items = F.sum("items")
    return scored.groupBy("market", F.col("own_mode").alias("shipping_mode"), "scenario_mode").agg(
        items.alias("items"),
        (F.sum("late") / items).alias("late_rate"),
        (F.sum(F.col("items") * F.col("Prediction_Confidence")) / items).alias("late_probability"),
    )


def usual_days(view: DataFrame, count: str | None = None) -> DataFrame:
    """The most common scheduled days of each shipping mode, the smaller of two equally common.

    ``count`` names a column with how many rows each one stands for.
    """
    counts = view.where("shipping_mode IS NOT NULL AND days_scheduled IS NOT NULL").groupBy("shipping_mode", "days_scheduled")
    most = F.max_by("days_scheduled", F.struct("count", -F.col("days_scheduled")))
    return counts.agg(features.row_count(count).alias("count")).groupBy("shipping_mode").agg(most.alias("days_scheduled"))
