"""Imputation, category coding, the train/test split and class weights for the delay models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightline.operators.numbering import number_in_order
from freightline.session import stage

UNKNOWN = "Unknown"

# Features in the order the models see them.
FEATURES = ("shipping_mode_code", "days_scheduled", "market_code", "category_code")
# Text columns that are coded, and the names of their codes.
CODED = {"shipping_mode": "shipping_mode_code", "market": "market_code", "category_name": "category_code"}


def fill_unknown(df: DataFrame, columns: Sequence[str] = ("shipping_mode", "market", "category_name")) -> DataFrame:
    """Replace nulls of the text columns with ``'Unknown'``; empty or blank text stays."""
    return df.fillna(UNKNOWN, subset=list(columns))


def row_count(count: str | None = None) -> Column:
    """Aggregate for the number of rows. ``count`` names a column with how many rows each one stands for."""
    return F.sum(count) if count else F.count(F.lit(1))


def global_mean(df: DataFrame, column: str, count: str | None = None) -> float | None:
    """Mean of the non-null values of ``column``: one aggregate, one number to the driver.

    ``count`` is as in ``row_count``.
    """
    mean = F.avg(column)
    if count:
        mean = F.sum(F.col(column) * F.col(count)) / F.sum(F.when(F.col(column).isNotNull(), F.col(count)))
    return df.agg(mean.alias("m")).first()["m"]


def fill_mean(df: DataFrame, column: str = "days_scheduled", mean: float | None = None) -> DataFrame:
    """``column`` as a double, nulls replaced by the global mean (kept fractional).

    Cast first: filling an integer column would truncate the mean.
    """
    if mean is None:
        mean = global_mean(df, column)
    filled = F.col(column).cast("double")
    if mean is not None:
        filled = F.coalesce(filled, F.lit(float(mean)))
    return df.withColumn(column, filled)


def fill_label(df: DataFrame, flag: str = "late_delivery_risk", label: str = "label") -> DataFrame:
    """Training label: the flag, with a missing flag counting as on time (0)."""
    return df.withColumn(label, F.coalesce(F.col(flag), F.lit(0)).cast("int"))


def code_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, value, code): each column's distinct non-null values with their 0-based ranks in
    binary (code point) order.

    The values of all columns are found in one pass, with a partial aggregation, and numbered
    together in a range-partitioned numbering, so no task sees more than its share of them. The table
    is written, because the planner then knows how small it is: joins to it need not shuffle the rows
    by a column with a handful of values.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns))
    values = df.select(*columns).distinct().select(F.inline(pairs)).where("value IS NOT NULL").distinct()
    numbered = number_in_order(values, ["feature", "value"], "place")
    first = F.min("place").over(Window.partitionBy("feature"))
    return stage(numbered.select("feature", "value", (F.col("place") - first).cast("int").alias("code")), "codes")


def with_codes(df: DataFrame, codes: DataFrame, columns: dict[str, str], absent: dict[str, int] | int = -1) -> DataFrame:
    """Add the codes of ``columns`` (column to name of its code) from a ``code_table``.

    A null, or a value that the table lacks, gets ``absent``, which may differ by column. Each join
    is a many-to-one equi-join that the planner broadcasts when the table is small, else shuffles.
    """
    for column, code_column in columns.items():
        own = codes.where(F.col("feature") == column).select(F.col("value").alias("_value"), F.col("code").alias(code_column))
        fallback = absent if isinstance(absent, int) else absent[column]
        df = df.join(own, F.col(column) == F.col("_value"), "left").drop("_value")
        df = df.withColumn(code_column, F.coalesce(F.col(code_column), F.lit(fallback)).cast("int"))
    return df


def encode_categories(
    df: DataFrame, columns: dict[str, str] | None = None, null_code: int = -1
) -> DataFrame:
    """Add integer codes for text columns, ranked by sorted value; a null value gets ``null_code``."""
    columns = columns or CODED
    return with_codes(df, code_table(df, list(columns)), columns, null_code)


def feature_array(columns: Sequence[str] = FEATURES) -> Column:
    """The model features as one ``array<double>`` in their fixed order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def split_flag(key: str = "order_item_id", seed: int = 42, test_fraction: float = 0.2) -> Column:
    """'test' or 'train', fixed by the seed and the row key alone.

    The first 32 bits of ``md5('<seed>:<key>')`` are compared with ``test_fraction * 2^32``.
    The choice does not depend on partitioning or on reruns, unlike ``randomSplit``.
    """
    bucket = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), 1, 8), 16, 10)
    threshold = int(test_fraction * 2**32)
    return F.when(bucket.cast("long") < F.lit(threshold), F.lit("test")).otherwise(F.lit("train"))


def class_weights(df: DataFrame, label: str = "label", count: str | None = None) -> DataFrame:
    """One row per label value: its row count and the balanced weight n / (k * rows).

    The grouped table has one row per class, so the window that totals it is tiny. ``count`` is as in
    ``row_count``.
    """
    counts = df.groupBy(label).agg(row_count(count).alias("rows"))
    everything = Window.partitionBy(F.lit(0))
    return counts.select(
        F.col(label).cast("int").alias("label"),
        "rows",
        (F.sum("rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("rows"))).alias("weight"),
    )


def with_class_weights(
    df: DataFrame, label: str = "label", weight: str = "weight", count: str | None = None
) -> DataFrame:
    """Attach each row's class weight; the weight table holds one row per class."""
    weights = class_weights(df, label, count).select(F.col("label").alias("_label"), F.col("weight").alias(weight))
    return df.join(F.broadcast(weights), F.col(label) == F.col("_label"), "left").drop("_label")
