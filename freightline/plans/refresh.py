"""Merging landed files into a published warehouse, month by month.

Only files that arrived whole are merged. A load costs what its own lines cost and what the order
months that they touch hold: other months are neither read whole nor written. New dimension rows are
added beside the stored ones. All tables and the log of merged landings appear at once, so a load
that stops can simply be run again.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.operators.landings import landing_completeness
from freightline.operators.ordering import line_order
from freightline.operators.star import (
    attach_location_ids,
    customer_dimension,
    new_locations,
    null_safe_anti,
    product_dimension,
    to_fact_rows,
)
from freightline.plans.etl import FACT_SOURCE_COLUMNS
from freightline.schemas import LANDING_KEY, RAW_DATETIME_FORMAT
from freightline.session import run_concurrently, stage
from freightline.sources.published import NO_MONTH, PublishedWarehouse, Snapshot, month_part
from freightline.sources.warehouse import LANDING_LOG

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Refresh:
    """``months`` tells what the merge did to each order month; ``held_back`` lists the landings that
    were not merged because their file did not arrive whole."""

    months: DataFrame
    held_back: DataFrame


def refresh(
    lines: DataFrame, manifest: DataFrame, warehouse: PublishedWarehouse, fmt: str = RAW_DATETIME_FORMAT
) -> Refresh:
    """Merge the landings that ``manifest`` finds complete and that the warehouse does not hold yet.

    Of a file's complete landings the first counts. An item takes the values of its last merged line
    and may change its month by that. Stored customers, products and locations stay as they are;
    new ones take the attributes of their first line, and location ids go on from the greatest.
    """
    since = warehouse.snapshot()
    checked = stage(landing_completeness(lines, manifest), "checked-landings")
    held_back = checked.where("status <> 'complete' AND loaded_at IS NOT NULL")
    for status, landings in held_back.groupBy("status").count().collect():
        log.warning("held back %d landings: %s", landings, status)
    complete = checked.where("status = 'complete' AND loaded_at IS NOT NULL")
    firsts = complete.groupBy("source_file").agg(F.min_by(F.struct("loaded_at", "landed_lines"), "loaded_at").alias("first"))
    pending = firsts.join(since.landing_log(), "source_file", "left_anti").select(
        "source_file", "first.loaded_at", F.col("first.landed_lines").alias("lines")
    )
    before = since.read("fact_orders")
    new_lines = stage(lines.join(pending, list(LANDING_KEY), "left_semi"), "pending-lines")

    def add_dimension(name: str):
        stored = since.read(name)
        if name == "dim_location":
            next_id = (stored.agg(F.max("location_id")).first()[0] or 0) + 1
            return warehouse.write_rows(name, new_locations(new_lines, stored, next_id))
        rows, key = (
            (customer_dimension(new_lines), "customer_id")
            if name == "dim_customers"
            else (product_dimension(new_lines), "product_card_id")
        )
        return warehouse.write_rows(name, null_safe_anti(rows, stored, [key]))

    added = run_concurrently(add_dimension, ["dim_customers", "dim_products", "dim_location"])
    locations = Snapshot(lines.sparkSession, since.load, [*since.parts, *added]).read("dim_location")

    needed = [c for c in new_lines.columns if c in FACT_SOURCE_COLUMNS and c != "order_item_id"]
    latest = new_lines.groupBy("order_item_id").agg(F.max_by(F.struct(*needed), line_order()).alias("line"))
    items = to_fact_rows(attach_location_ids(latest.select("order_item_id", "line.*"), locations), fmt)
    stored_in = before.select("order_item_id", month_part("order_date").alias("stored_month"))
    merged = stage(
        items.join(stored_in, "order_item_id", "left").withColumn("order_month", month_part("order_date")), "merged-items"
    )
    # Both the month that an item leaves and the one that it enters; there are as many as months.
    touched = merged.select(F.explode(F.array("order_month", "stored_month")).alias("month")).where("month IS NOT NULL")
    touched = sorted(row["month"] for row in touched.distinct().collect())
    now = since
    if touched:
        kept = since.read("fact_orders", touched).join(merged.select("order_item_id"), "order_item_id", "left_anti")
        added += warehouse.write_months(kept.unionByName(merged.select(*kept.columns)))
        added.append(warehouse.write_rows(LANDING_LOG, pending))
        now = warehouse.publish(since, added, replaced_months=touched)
    return Refresh(_by_month(before, now.read("fact_orders"), merged, touched), held_back)


def _by_month(before: DataFrame, after: DataFrame, merged: DataFrame, touched: list[str]) -> DataFrame:
    """One row per order month with items before or after the merge."""
    month = month_part("order_date").alias("month")
    n, stored = F.count(F.lit(1)), F.col("stored_month").isNotNull()
    figures = (
        before.groupBy(month).agg(n.alias("items_before"))
        .join(after.groupBy(month).agg(n.alias("items_after"), F.sum("sales_amount").alias("sales_after")), "month", "full")
        .join(
            merged.groupBy(F.col("order_month").alias("month")).agg(
                F.count_if(~stored).alias("inserted"), F.count_if(stored).alias("replaced")
            ),
            "month",
            "left",
        )
    )
    counts = {name: F.coalesce(name, F.lit(0)) for name in ("items_before", "items_after", "inserted", "replaced")}
    first_day = F.to_date(F.concat(F.when(F.col("month") != NO_MONTH, F.col("month")), F.lit("-01")))
    return figures.withColumns(counts).select(
        first_day.alias("order_month"), *counts, "sales_after", F.col("month").isin(touched).alias("touched")
    )
