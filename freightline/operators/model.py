"""Random-forest models of late delivery and their evaluation, on Spark ML.

Fitting is a series of distributed jobs coordinated by the driver; only the fitted trees
(model parameters) live on the driver. Scoring is a narrow transformation with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.operators.features import FEATURES, row_count
from freightline.session import shared_dir

# Tree settings. Unlimited depth is not available in Spark (the limit is 30), so trees are
# grown to depth 10; each split considers sqrt(4) = 2 of the four features. A feature gets at
# least this many candidate splits, and more if its codes go higher, so every code stands apart.
MAX_DEPTH = 10
LEAST_BINS = 64
FEATURE_SUBSET = "sqrt"

# Rows that are alike are drawn for a tree in at most this many shares.
MOST_SHARES = 256
# Spark keeps about 1 KB a row for a forest of 100 trees.
ROWS_PER_TASK = 20_000


def assemble(df: DataFrame, features: Sequence[str] = FEATURES, output: str = "features") -> DataFrame:
    """Add the feature vector. Codes go in as plain numbers: column metadata is dropped so the
    trees treat them as ordered values, as the codes are meant."""
    plain = df.select(
        *[c for c in df.columns if c not in features],
        *[F.col(c).cast("double").alias(c, metadata={}) for c in features],
    )
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error").transform(plain)


def train_forest(
    df: DataFrame,
    num_trees: int,
    label: str = "label",
    weight: str | None = None,
    seed: int = 42,
    features: str = "features",
    count: str | None = None,
) -> RandomForestClassificationModel:
    """Fit a forest on assembled rows; fails clearly when only one label class occurs.

    The features are codes and days, so a large table holds many rows that are alike in features,
    label and weight. No split can part them. They are counted first, and the count is dealt out
    as weight over at most ``MOST_SHARES`` rows, which each tree draws one by one. So every row counts
    in full, while the rows kept in memory for each tree follow the distinct ones. They lie in an order
    of their own: equal rows give equal trees however they are stored. Rows that are counted already name
    the column with their numbers as ``count``.

    Each row's node id is cached between tree levels instead of sending the growing forest to every
    task on every level; that cache is checkpointed to the shared folder every ten levels.
    """
    shared_dir(df.sparkSession)
    alike = [features, label, "_weight"]
    rows = df.select(
        vector_to_array(features).alias(features),
        F.col(label).cast("double").alias(label),
        (F.col(weight) if weight else F.lit(1.0)).cast("double").alias("_weight"),
        *([count] if count else []),
    )
    counts = rows.groupBy(*alike).agg(row_count(count).alias("_rows")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classes = [r[0] for r in counts.select(label).distinct().limit(3).collect()]
        if len([c for c in classes if c is not None]) < 2:
            raise ValueError(f"cannot fit a late-delivery model: the label has a single class {classes}")
        shares = F.least("_rows", F.lit(MOST_SHARES))
        greatest, total = counts.agg(F.max(F.array_max(features)), F.sum(shares)).first()
        dealt = (
            counts.repartition(total // ROWS_PER_TASK + 1, *alike)
            .sortWithinPartitions(*alike)
            .select(
                array_to_vector(features).alias(features),
                label,
                (F.col("_weight") * F.col("_rows") / shares).alias("_weight"),
                F.explode(F.sequence(F.lit(1), shares)).alias("_share"),
            )
        )
        forest = RandomForestClassifier(
            featuresCol=features,
            labelCol=label,
            weightCol="_weight",
            numTrees=num_trees,
            maxDepth=MAX_DEPTH,
            maxBins=max(LEAST_BINS, int(greatest) + 2),
            featureSubsetStrategy=FEATURE_SUBSET,
            seed=seed,
            cacheNodeIds=True,
            checkpointInterval=10,
        )
        return forest.fit(dealt)
    finally:
        counts.unpersist()


def score(model: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` (0/1) and ``p_late`` = P(class 1), also when the prediction is 0."""
    scored = model.transform(df)
    return scored.withColumn("p_late", vector_to_array("probability")[1]).withColumn(
        "prediction", F.col("prediction").cast("int")
    )


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted means.

    One aggregation counts the confusion cells; the ratios are column arithmetic on that one
    row. An undefined ratio is 0. Classes are those present as a label or a prediction.
    """
    lab, pred = F.col(label), F.col(prediction)
    cells = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(lab == pred).alias("correct"),
        *[
            agg
            for c in (0, 1)
            for agg in (
                F.count_if((lab == c) & (pred == c)).alias(f"tp{c}"),
                F.count_if(pred == c).alias(f"pred{c}"),
                F.count_if(lab == c).alias(f"sup{c}"),
            )
        ],
    )

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), F.when(den != 0, den).cast("double")), F.lit(0.0))

    per_class = {}
    for c in (0, 1):
        p = ratio(F.col(f"tp{c}"), F.col(f"pred{c}"))
        r = ratio(F.col(f"tp{c}"), F.col(f"sup{c}"))
        f1 = F.coalesce(F.try_divide(2 * p * r, F.when(p + r != 0, p + r)), F.lit(0.0))
        present = (F.col(f"sup{c}") > 0) | (F.col(f"pred{c}") > 0)
        per_class[c] = (p, r, f1, F.col(f"sup{c}"), present)

    k = sum(F.when(per_class[c][4], 1).otherwise(0) for c in (0, 1))
    acc = ratio(F.col("correct"), F.col("n"))

    def macro(i):
        return F.coalesce(
            F.try_divide(sum(F.when(per_class[c][4], per_class[c][i]).otherwise(0.0) for c in (0, 1)), k.cast("double")),
            F.lit(0.0),
        )

    def weighted(i):
        return ratio(sum(per_class[c][i] * F.col(f"sup{c}") for c in (0, 1)), F.col("n"))

    def row(name, p, r, f1, support, keep=F.lit(True)):
        return F.struct(
            F.lit(name).alias("class"),
            p.alias("precision"),
            r.alias("recall"),
            f1.alias("f1"),
            support.cast("long").alias("support"),
            keep.alias("_keep"),
        )

    rows = [row(str(c), *per_class[c][:4], keep=per_class[c][4]) for c in (0, 1)]
    rows += [
        row("accuracy", acc, acc, acc, F.col("n")),
        row("macro avg", macro(0), macro(1), macro(2), F.col("n")),
        row("weighted avg", weighted(0), weighted(1), weighted(2), F.col("n")),
    ]
    return (
        cells.select(F.explode(F.array(*rows)).alias("r"))
        .where("r._keep")
        .select("r.class", "r.precision", "r.recall", "r.f1", "r.support")
    )


def feature_ranking(model: RandomForestClassificationModel, spark, features: Sequence[str] = FEATURES) -> DataFrame:
    """Impurity importances as rows, ranked from 1; ties keep the feature order."""
    importances = model.featureImportances.toArray().tolist()
    order = sorted(range(len(features)), key=lambda i: (-importances[i], i))
    rows = [(rank + 1, features[i], float(importances[i])) for rank, i in enumerate(order)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")
