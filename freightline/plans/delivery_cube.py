"""Stored sums from which every figure of the delivery dashboard follows.

The cube has one row per market, region and shipping mode, so its size depends on these and not on
the number of order items. It is computed once when the warehouse changes; after that a change of the
dashboard's filters adds up some of its rows and reads no order items.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightline.operators import metrics, views
from freightline.plans.dashboard import DeliveryReport

KEYS = ("market", "order_region", "shipping_mode")


def _sum(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def delivery_cube(view: DataFrame) -> DataFrame:
    """Counts and sums of a delivery view per market, region and mode; a null is a value of its own.

    ``first_item`` keeps the order in which markets and modes first appear. Each mean of the
    dashboard has its sum and, since values may be missing, its own count. ``rated_sales`` and
    ``late_sales`` are what the sales-weighted late rate divides.
    """
    sales, late = F.col("sales_amount"), F.col("late_delivery_risk")
    return view.groupBy(*KEYS).agg(
        F.min("order_item_id").alias("first_item"),
        F.count(F.lit(1)).alias("items"),
        F.count_if(late == 1).alias("late_items"),
        _sum(sales).alias("sales"),
        F.count(sales).alias("sales_items"),
        _sum(F.col("days_scheduled")).alias("scheduled_days"),
        F.count("days_scheduled").alias("scheduled_items"),
        _sum(F.col("days_real")).alias("real_days"),
        F.count("days_real").alias("real_items"),
        _sum(F.when(late.isNotNull(), sales)).alias("rated_sales"),
        _sum(sales * late).alias("late_sales"),
    )


def _ratio(total: str, count: str) -> Column:
    """A mean, or null over no values."""
    return F.try_divide(F.sum(total), F.sum(count))


def report(
    cube: DataFrame, markets: Iterable[str | None] | None = None, mode: str | None = views.ALL_MODES
) -> DeliveryReport:
    """The dashboard's figures for ``markets`` (default: the first three seen) and ``mode``."""
    ordered = cube.withColumnRenamed("first_item", "order_item_id")
    rows = views.filter_shipping_mode(views.select_markets(ordered, markets), mode)

    totals = rows.agg(
        _sum(F.col("items")).alias("total_orders"),
        _sum(F.col("late_items")).alias("late_orders"),
        _ratio("sales", "sales_items").alias("avg_sales"),
    )
    per_mode = (
        rows.where("shipping_mode IS NOT NULL")
        .groupBy("shipping_mode")
        .agg(
            _ratio("scheduled_days", "scheduled_items").alias("avg_days_scheduled"),
            _ratio("real_days", "real_items").alias("avg_days_real"),
        )
    )
    per_region = (
        rows.where("order_region IS NOT NULL")
        .groupBy("order_region")
        .agg(F.sum("late_items").alias("late_count"))
        .where("late_count > 0")
    )
    rollup = (
        rows.where("market IS NOT NULL AND order_region IS NOT NULL")
        .rollup("market", "order_region")
        .agg(
            F.when(F.sum("sales_items") > 0, F.sum("sales")).alias("sales"),
            F.try_divide(F.sum("late_sales"), F.sum("rated_sales")).alias("risk"),
            F.grouping_id().alias("_gid"),
        )
    )
    return DeliveryReport(
        kpis=metrics.with_rates(totals),
        mode_days=per_mode,
        mode_days_long=metrics.mode_days_long(per_mode),
        late_by_region=per_region,
        top_late_regions=metrics.top_late_regions(per_region),
        market_region_rollup=metrics.rollup_levels(rollup),
    )


def filter_options(cube: DataFrame) -> DataFrame:
    """(field, value, position) of the markets and modes to choose from, as they first appeared."""
    parts = []
    for field in ("market", "shipping_mode"):
        firsts = cube.groupBy(F.lit(field).alias("field"), F.col(field).alias("value")).agg(F.min("first_item").alias("first"))
        parts.append(firsts)
    place = F.row_number().over(Window.partitionBy("field").orderBy("first"))
    return parts[0].unionByName(parts[1]).select("field", "value", place.alias("position"))
