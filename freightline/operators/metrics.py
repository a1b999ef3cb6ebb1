"""Delivery KPIs and breakdowns over the (filtered) delivery view, and correlations.

Every metric is one aggregate with partial (map-side) aggregation, so the shuffle carries at
most one row per group and task, whatever the skew of markets or regions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightline.operators.views import filter_completed

ON_TIME_TARGET = 85.0


def _late(flag: str = "late_delivery_risk") -> Column:
    return F.count_if(F.col(flag) == 1)


def _on_time_rate(total: Column, late: Column) -> Column:
    """100 - 100 * late / total, and 0 for an empty selection."""
    return F.when(total > 0, F.lit(100.0) - F.lit(100.0) * late / total).otherwise(F.lit(0.0))


def kpi_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_orders"),
        _late().alias("late_orders"),
        F.avg("sales_amount").alias("avg_sales"),
    ]


def kpis(view: DataFrame, target: float = ON_TIME_TARGET) -> DataFrame:
    """One row: total and late items, on-time rate, its gap to ``target``, mean sales.

    A null flag counts as on time; the mean of no sales is null.
    """
    return with_rates(view.agg(*kpi_columns()), target)


def with_rates(totals: DataFrame, target: float = ON_TIME_TARGET) -> DataFrame:
    """A row of total items, late items and mean sales, with the on-time rate and its gap to ``target``."""
    rate = _on_time_rate(F.col("total_orders"), F.col("late_orders"))
    return totals.select(
        "total_orders",
        "late_orders",
        rate.alias("on_time_rate"),
        (rate - F.lit(target)).alias("vs_target"),
        "avg_sales",
    )


def kpi_grid(view: DataFrame) -> DataFrame:
    """KPIs for every market (null is a value) and for each mode within it plus ``'All'``.

    One rollup: the grouping sets (market, mode) and (market) are computed in a single
    aggregation, so the view is read once for the whole grid.
    """
    grouped = view.rollup("market", "shipping_mode").agg(*kpi_columns(), F.grouping_id().alias("_gid"))
    keep = (F.col("_gid") == 1) | ((F.col("_gid") == 0) & F.col("shipping_mode").isNotNull())
    return grouped.where(keep).select(
        "market",
        F.when(F.col("_gid") == 1, F.lit("All")).otherwise(F.col("shipping_mode")).alias("shipping_mode"),
        "total_orders",
        "late_orders",
        _on_time_rate(F.col("total_orders"), F.col("late_orders")).alias("on_time_rate"),
        "avg_sales",
    )


def mode_days(view: DataFrame) -> DataFrame:
    """Mean scheduled and real days per non-null shipping mode."""
    return (
        view.where(F.col("shipping_mode").isNotNull())
        .groupBy("shipping_mode")
        .agg(
            F.avg("days_scheduled").alias("avg_days_scheduled"),
            F.avg("days_real").alias("avg_days_real"),
        )
    )


def mode_days_long(per_mode: DataFrame) -> DataFrame:
    """``mode_days`` unpivoted to (shipping_mode, Metric, Days); null means stay as rows."""
    return per_mode.select(
        "shipping_mode",
        F.col("avg_days_scheduled").alias("days_scheduled"),
        F.col("avg_days_real").alias("days_real"),
    ).unpivot(["shipping_mode"], ["days_scheduled", "days_real"], "Metric", "Days")


def late_by_region(view: DataFrame) -> DataFrame:
    """Late items per non-null order region; regions with none are absent."""
    return (
        view.where((F.col("late_delivery_risk") == 1) & F.col("order_region").isNotNull())
        .groupBy("order_region")
        .agg(F.count(F.lit(1)).alias("late_count"))
    )


def top_late_regions(per_region: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` regions with most late items, ties by region name; ranked from 1."""
    order = [F.col("late_count").desc(), F.col("order_region").asc()]
    top = per_region.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "order_region",
        "late_count",
    )


def market_region_rollup(view: DataFrame) -> DataFrame:
    """Sales per market and per (market, region) with the sales-weighted late rate.

    risk = sum(sales * flag) / sum(sales) over rows where both are known; null when that
    divisor is 0. Rows with a null market or region are left out of both levels.
    """
    both = F.col("sales_amount").isNotNull() & F.col("late_delivery_risk").isNotNull()
    weighted = F.sum(F.when(both, F.col("sales_amount") * F.col("late_delivery_risk")))
    weight = F.sum(F.when(both, F.col("sales_amount")))
    grouped = (
        view.where(F.col("market").isNotNull() & F.col("order_region").isNotNull())
        .rollup("market", "order_region")
        .agg(
            F.sum("sales_amount").alias("sales"),
            F.try_divide(weighted, F.when(weight != 0, weight)).alias("risk"),
            F.grouping_id().alias("_gid"),
        )
    )
    return rollup_levels(grouped)


def rollup_levels(grouped: DataFrame) -> DataFrame:
    """The market and region rows of a rollup over both, whose ``grouping_id`` is ``_gid``."""
    return grouped.where(F.col("_gid") < 3).select(
        F.when(F.col("_gid") == 0, F.lit("region")).otherwise(F.lit("market")).alias("level"),
        "market",
        "order_region",
        "sales",
        "risk",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlations of ``columns`` as (col_a, col_b, corr) rows.

    One aggregation computes every pair; ``regr_*`` skip rows where either side is null.
    A constant side or fewer than two rows gives null rather than a division error.
    """
    stats, alias = [], {}
    for i, (a, b) in enumerate(combinations_with_replacement(columns, 2)):
        y, x = F.col(a).cast("double"), F.col(b).cast("double")
        corr = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
        alias[(a, b)] = alias[(b, a)] = f"_corr{i}"
        stats.append(corr.alias(f"_corr{i}"))
    pairs = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(alias[(a, b)]).alias("corr"))
        for a in columns
        for b in columns
    ]
    return df.agg(*stats).select(F.explode(F.array(*pairs)).alias("p")).select("p.col_a", "p.col_b", "p.corr")


def late_rate_by_category(facts: DataFrame, locations: DataFrame, products: DataFrame) -> DataFrame:
    """Items, late items and their share per category and department, of items whose location and
    product are known. A null category or department is a group; a missing flag is on time."""
    known = facts.join(locations.select("location_id"), "location_id").join(
        products.select("product_card_id", "category_name", "department_name"), "product_card_id"
    )
    late = F.count_if(F.col("late_delivery_risk") == 1)
    return known.groupBy("category_name", "department_name").agg(
        F.count(F.lit(1)).alias("items"), late.alias("late_items"), (late / F.count(F.lit(1))).alias("late_rate")
    )


def scenario_cost_by_mode(completed: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Items and sales per shipping mode, with sales times the mode's what-if cost factor and mean
    transit days divided by its speed factor; both are null for a mode without factors."""
    per_mode = completed.groupBy(F.coalesce("shipping_mode", F.lit("Unknown")).alias("shipping_mode")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("sales_amount").alias("sales"), F.avg("days_real").alias("days")
    )
    return per_mode.join(scenarios, F.col("shipping_mode") == F.col("Scenario_Mode"), "left").select(
        "shipping_mode",
        "items",
        "sales",
        (F.col("sales") * F.col("Cost_Factor")).alias("scenario_sales"),
        (F.col("days") / F.col("Speed_Factor")).alias("scenario_days"),
    )


def region_lateness_trend(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Late share of completed items per order region and month, and its change to the month before.

    ``change`` is null where the region has no items in the calendar month just before, so a gap is
    never bridged. Items without a region or an order date are left out; a missing flag is on time.
    """
    completed = filter_completed(facts).join(locations.select("location_id", "order_region"), "location_id")
    monthly = (
        completed.where("order_region IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("order_region", F.trunc("order_date", "month").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("items"), _late().alias("late_items"))
        .withColumn("late_share", F.col("late_items") / F.col("items"))
    )
    months = Window.partitionBy("order_region").orderBy("order_month")
    follows = F.lag("order_month").over(months) == F.add_months("order_month", -1)
    return monthly.withColumn("change", F.when(follows, F.col("late_share") - F.lag("late_share").over(months)))
