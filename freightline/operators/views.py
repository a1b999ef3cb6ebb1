"""The three joined views that the dashboard, the delay analysis and the scoring run on,
and the dashboard's row filters.

All joins are many-to-one from facts to a dimension keyed uniquely. None carries a broadcast
hint: the planner broadcasts a dimension whose size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-checks with measured
sizes; a larger dimension keeps a sort-merge join whose skewed fact partitions (hot
products, hot locations) adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightline.functions.columns import exact_in
from freightline.operators.numbering import number_in_order
from freightline.schemas import FACT_ORDERS

COMPLETED = "COMPLETE"
ALL_MODES = "All"

DELIVERY_COLUMNS = (
    "order_item_id",
    "order_id",
    "days_real",
    "days_scheduled",
    "late_delivery_risk",
    "sales_amount",
    "shipping_mode",
    "order_status",
    "market",
    "order_region",
)

ANALYSIS_COLUMNS = (
    "order_item_id",
    "days_scheduled",
    "shipping_mode",
    "benefit_per_order",
    "late_delivery_risk",
    "market",
    "order_region",
    "category_name",
)

FACT_COLUMNS = tuple(f.name for f in FACT_ORDERS.fields)


def filter_completed(facts: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Keep facts whose status equals ``status`` exactly; case and spaces count."""
    return facts.where(F.col("order_status") == F.lit(status))


def delivery_view(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Completed facts with their location's market and region; unknown locations drop out."""
    loc = locations.select("location_id", "market", "order_region")
    return filter_completed(facts).join(loc, "location_id", "inner").select(*DELIVERY_COLUMNS)


def analysis_view(facts: DataFrame, locations: DataFrame, products: DataFrame) -> DataFrame:
    """Facts of any status joined to location and product; orphans and null keys drop out."""
    loc = locations.select("location_id", "market", "order_region")
    prod = products.select("product_card_id", "category_name")
    return facts.join(loc, "location_id", "inner").join(prod, "product_card_id", "inner").select(*ANALYSIS_COLUMNS)


def scoring_view(facts: DataFrame, locations: DataFrame, products: DataFrame) -> DataFrame:
    """Every fact with market, region and category attached; no match gives nulls."""
    loc = locations.select("location_id", "market", "order_region")
    prod = products.select("product_card_id", "category_name")
    return (
        facts.join(loc, "location_id", "left")
        .join(prod, "product_card_id", "left")
        .select(*FACT_COLUMNS, "market", "order_region", "category_name")
    )


def filter_markets(view: DataFrame, markets: Iterable[str | None]) -> DataFrame:
    """Keep rows whose market is listed; a listed ``None`` keeps null markets; [] keeps nothing."""
    return view.where(exact_in("market", markets))


def filter_shipping_mode(view: DataFrame, mode: str | None = ALL_MODES) -> DataFrame:
    """Keep rows of one shipping mode; ``'All'`` (or no mode) adds no filter at all."""
    if mode is None or mode == ALL_MODES:
        return view
    return view.where(F.col("shipping_mode") == F.lit(mode))


def filter_late(view: DataFrame) -> DataFrame:
    """Keep rows flagged late; 0 and null are not late."""
    return view.where(F.col("late_delivery_risk") == 1)


def first_seen_values(view: DataFrame, column: str, order_column: str = "order_item_id") -> DataFrame:
    """Distinct values of ``column`` (null is one value) with the position of first appearance.

    One partial aggregation per value; the numbering then runs over the distinct values only.
    """
    firsts = view.groupBy(column).agg(F.min(order_column).alias("_first"))
    return number_in_order(firsts, ["_first"], "position").select(
        F.col("position").cast("int").alias("position"), F.col(column)
    )


def filter_options(view: DataFrame) -> DataFrame:
    """(field, value, position) of the markets and shipping modes in order of first appearance."""
    parts = [
        first_seen_values(view, field).select(F.lit(field).alias("field"), F.col(field).alias("value"), "position")
        for field in ("market", "shipping_mode")
    ]
    return parts[0].unionByName(parts[1])


def default_markets(view: DataFrame, count: int = 3) -> DataFrame:
    """The first ``count`` markets in order_item_id order: the dashboard's default selection."""
    firsts = view.groupBy("market").agg(F.min("order_item_id").alias("_first"))
    # The limit plans as a top-k (TakeOrderedAndProject), so the window numbers ``count`` rows.
    top = firsts.orderBy("_first").limit(count)
    return top.select(
        F.row_number().over(Window.orderBy("_first")).cast("int").alias("position"),
        "market",
    )


def select_markets(view: DataFrame, markets: Iterable[str | None] | None = None) -> DataFrame:
    """Filter by a market list, or by the default markets when ``markets`` is None.

    The default selection is applied as a semi-join on at most three rows, so it stays lazy
    and no value goes through the driver.
    """
    if markets is not None:
        return filter_markets(view, markets)
    chosen = default_markets(view).select(F.col("market").alias("_m"))
    return view.join(F.broadcast(chosen), F.col("market").eqNullSafe(F.col("_m")), "left_semi")
