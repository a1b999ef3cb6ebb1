"""Loading raw order lines into the star-schema warehouse.

``load_landing`` builds an empty warehouse from one landing; ``append_landing`` adds one
landing to a stored warehouse; ``upsert_landings`` merges every landed file, in landing
order, into a stored warehouse and writes the result as a new snapshot.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.operators.integrity import foreign_key_orphans, key_violations, repeated_keys
from freightline.operators.ordering import distinct_lines, first_landings, line_order
from freightline.operators.star import (
    attach_location_ids,
    customer_dimension,
    location_dimension,
    new_locations,
    null_safe_anti,
    product_dimension,
    to_fact_rows,
)
from freightline.schemas import FACT_ORDERS, FACT_RENAMES, GEOGRAPHY, LANDING_KEY, RAW_DATETIME_FORMAT
from freightline.sources.csv import read_order_lines_csv
from freightline.session import stage, write_concurrently
from freightline.sources.warehouse import LANDING_LOG, Warehouse

log = logging.getLogger(__name__)

# Raw line columns a fact row is built from: its own values, the geography that gives its
# location id, and the dates it parses.
FACT_SOURCE_COLUMNS = frozenset(
    [{v: k for k, v in FACT_RENAMES.items()}.get(f.name, f.name) for f in FACT_ORDERS.fields]
    + list(GEOGRAPHY)
    + ["order_date_dateorders", "shipping_date_dateorders"]
)


class KeyConflictError(ValueError):
    """A load would write a key that repeats inside it or is already stored."""


class ChangedLandingError(ValueError):
    """A landing that was already loaded has other lines now."""


def landing_lines(lines: DataFrame, source_file: str, loaded_at) -> DataFrame:
    """The distinct lines of one landing."""
    one = lines.where((F.col("source_file") == F.lit(source_file)) & (F.col("loaded_at") == F.lit(loaded_at)))
    return distinct_lines(one)


def first_landing(lines: DataFrame) -> tuple[str, object]:
    """(source_file, loaded_at) of the earliest landing: one aggregate, one row to the driver."""
    row = lines.agg(F.min(F.struct("loaded_at", "source_file")).alias("l")).first()["l"]
    if row is None:
        raise ValueError("there are no landed lines")
    return row["source_file"], row["loaded_at"]


def _raise_on(violations: DataFrame, what: str) -> None:
    sample = violations.limit(5).collect()
    if sample:
        shown = ", ".join(f"{r['table_name']}:{r['key_value']} ({r['reason']})" for r in sample)
        raise KeyConflictError(f"{what} rejected before any write; conflicting keys include {shown}")


def _orphan_report(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    return foreign_key_orphans(
        facts,
        {
            "customer_id": (warehouse.read("dim_customers"), "customer_id"),
            "product_card_id": (warehouse.read("dim_products"), "product_card_id"),
            "location_id": (warehouse.read("dim_location"), "location_id"),
        },
    )


def load_landing(lines: DataFrame, warehouse: Warehouse, fmt: str = RAW_DATETIME_FORMAT) -> DataFrame:
    """Load one landing's lines into ``warehouse``; returns the stored fact rows.

    Order of work: count the lines, create absent tables, build dimensions and facts, check
    every key (repeats in the load, keys already stored) before the first write, then write
    customers, products, locations and facts, and report facts without a dimension row.
    """
    return _load(distinct_lines(lines), warehouse, fmt)


def _load(lines: DataFrame, warehouse: Warehouse, fmt: str) -> DataFrame:
    """Load lines of which none may be left out: an item that repeats fails the load."""
    lines = stage(lines, "landing-lines")
    log.info("extracted %d order lines", lines.count())
    warehouse.create_tables()

    customers = customer_dimension(lines)
    products = product_dimension(lines)
    locations = location_dimension(lines)
    facts = to_fact_rows(attach_location_ids(lines, locations), fmt)

    violations = key_violations(
        facts,
        {
            "dim_customers": (warehouse.read("dim_customers"), "customer_id"),
            "dim_products": (warehouse.read("dim_products"), "product_card_id"),
            "fact_orders": (warehouse.read("fact_orders"), "order_item_id"),
        },
    )
    _raise_on(violations, "load")
    # Location ids restart at 1 for an empty warehouse only; refuse to mix numberings.
    if warehouse.read("dim_location").limit(1).count():
        raise KeyConflictError("load into an empty warehouse found stored locations; use append_landing")

    write_concurrently(
        warehouse.append,
        [("dim_customers", customers), ("dim_products", products), ("dim_location", locations)],
    )
    warehouse.append("fact_orders", facts)

    stored = warehouse.read("fact_orders")
    orphans = _orphan_report(warehouse, stored).count()
    if orphans:
        log.warning("%d fact references have no dimension row", orphans)
    return stored


def append_landing(
    lines: DataFrame, warehouse: Warehouse, on_conflict: str = "reject", fmt: str = RAW_DATETIME_FORMAT
) -> DataFrame:
    """Append one landing to a stored warehouse; returns (table_name, rows_added).

    Location ids reuse a stored id on a null-safe geography match; new ones continue after
    the stored maximum. ``on_conflict='reject'`` fails on any key already stored;
    ``'skip'`` leaves such rows out. A key repeated inside the landing always fails.
    """
    if on_conflict not in ("reject", "skip"):
        raise ValueError("on_conflict must be 'reject' or 'skip'")
    spark = lines.sparkSession
    lines = stage(distinct_lines(lines), "landing-lines")
    warehouse.create_tables()
    stored_customers = warehouse.read("dim_customers")
    stored_products = warehouse.read("dim_products")
    stored_locations = warehouse.read("dim_location")
    stored_facts = warehouse.read("fact_orders")

    next_id = (stored_locations.agg(F.max("location_id")).first()[0] or 0) + 1
    added_locations = new_locations(lines, stored_locations, next_id)
    all_locations = stored_locations.unionByName(added_locations)
    customers = customer_dimension(lines)
    products = product_dimension(lines)
    facts = to_fact_rows(attach_location_ids(lines, all_locations), fmt)

    _raise_on(
        repeated_keys(facts, "order_item_id").select(
            F.lit("fact_orders").alias("table_name"),
            F.col("order_item_id").alias("key_value"),
            F.lit("repeated").alias("reason"),
        ),
        "landing",
    )
    if on_conflict == "reject":
        stored_violations = key_violations(
            facts.select("order_item_id", "customer_id", "product_card_id"),
            {
                "dim_customers": (stored_customers, "customer_id"),
                "dim_products": (stored_products, "product_card_id"),
                "fact_orders": (stored_facts, "order_item_id"),
            },
        ).where(F.col("reason") == "stored")
        _raise_on(stored_violations, "landing")
    else:
        customers = null_safe_anti(customers, stored_customers, ["customer_id"])
        products = null_safe_anti(products, stored_products, ["product_card_id"])
        facts = facts.join(stored_facts.select("order_item_id"), "order_item_id", "left_anti")

    added = []
    for name, rows in (
        ("dim_customers", customers),
        ("dim_products", products),
        ("dim_location", added_locations),
        ("fact_orders", facts),
    ):
        # Count the landing's new rows, not the stored table: the rows are kept for the
        # write that follows, so they are computed once.
        rows = rows.persist()
        added.append((name, rows.count()))
        warehouse.append(name, rows)
        rows.unpersist()
    return spark.createDataFrame(added, "table_name string, rows_added bigint")


def _reject_grown(landings: DataFrame, applied: DataFrame) -> None:
    """Fail if a landing has more lines than when it was applied, as these would be lost."""
    before = applied.withColumnRenamed("lines", "applied_lines")
    grown = landings.join(before, list(LANDING_KEY)).where(F.col("lines") > F.col("applied_lines")).limit(5).collect()
    if grown:
        names = ", ".join(f"{row['source_file']} ({row['applied_lines']} to {row['lines']} lines)" for row in grown)
        raise ChangedLandingError(f"landings have gained lines since they were loaded: {names}")


def upsert_landings(
    lines: DataFrame, stored: Warehouse, target: Warehouse, fmt: str = RAW_DATETIME_FORMAT
) -> DataFrame:
    """Merge all landed files, in landing order, into the warehouse ``stored``; write ``target``.

    Landings apply in (loaded_at, source_file) order; a file that lands again, or a landing
    already recorded in ``stored``'s landing log, is skipped; if a recorded landing has gained
    lines since, the merge fails and names it. An item takes the values of its
    last applied line; other stored facts stay. New customers and products take their first
    line; new geographies get ids after the stored maximum in order of first appearance.

    The merge is a set of order-insensitive reductions (first line, last line, first-seen
    numbering), so all pending landings are applied in one pass with the same result as one
    landing at a time. The target is written dimensions first, then facts, then the landing
    log as the commit record; rerunning after a stop rebuilds the same target.
    """
    applied = stored.landing_log()
    landings = stage(lines.groupBy(*LANDING_KEY).agg(F.count_distinct("line_no").alias("lines")), "landings")
    _reject_grown(landings, applied)
    firsts = landings.join(first_landings(landings), list(LANDING_KEY), "left_semi")
    pending = firsts.join(applied.select("source_file"), "source_file", "left_anti")
    # Verbatim copies of a line need no removal here: every reduction below (first line,
    # latest line, first appearance) gives the same result with or without them, so the
    # lines are not shuffled whole just to drop copies. Each reduction scans only the
    # columns it needs.
    new_lines = lines.join(pending, list(LANDING_KEY), "left_semi")

    stored_customers = stored.read("dim_customers")
    stored_products = stored.read("dim_products")
    stored_locations = stored.read("dim_location")
    # order_item_id is the fact table's primary key, checked by every load before it writes,
    # so the stored facts need no deduplication: only the items being replaced are removed,
    # by an anti-join that can broadcast the (usually much smaller) set of new item ids
    # instead of shuffling the whole stored table.
    stored_facts = stored.read("fact_orders")

    customers = stored_customers.unionByName(
        null_safe_anti(customer_dimension(new_lines), stored_customers, ["customer_id"])
    )
    products = stored_products.unionByName(
        null_safe_anti(product_dimension(new_lines), stored_products, ["product_card_id"])
    )
    next_id = (stored_locations.agg(F.max("location_id")).first()[0] or 0) + 1
    locations = stored_locations.unionByName(new_locations(new_lines, stored_locations, next_id))

    # The three dimensions are independent: write them as concurrent jobs, then the facts.
    write_concurrently(
        target.overwrite,
        [("dim_customers", customers), ("dim_products", products), ("dim_location", locations)],
    )

    # The latest line of each item, carrying only what a fact row needs.
    needed = [c for c in new_lines.columns if c in FACT_SOURCE_COLUMNS and c != "order_item_id"]
    latest = new_lines.groupBy("order_item_id").agg(F.max_by(F.struct(*needed), line_order()).alias("l"))
    latest = latest.select("order_item_id", "l.*")
    # Location ids come from the dimension just written rather than from its numbering again.
    new_facts = to_fact_rows(attach_location_ids(latest, target.read("dim_location")), fmt)
    facts = stored_facts.join(new_facts.select("order_item_id"), "order_item_id", "left_anti").unionByName(new_facts)
    target.overwrite("fact_orders", facts)
    target.overwrite(LANDING_LOG, applied.unionByName(pending.select("source_file", "loaded_at", "lines")))
    return target.read("fact_orders")


def load_csv(spark, csv_path: str, warehouse: Warehouse, fmt: str = RAW_DATETIME_FORMAT) -> DataFrame:
    """Load a whole CSV export into the empty ``warehouse``; returns its fact rows.

    An item that repeats, be it on two equal lines, a missing column or two headers of one name fail
    before any write.
    """
    return _load(read_order_lines_csv(spark, csv_path), warehouse, fmt)


def csv_to_warehouse(spark, csv_path: str, stored: Warehouse, target: Warehouse, fmt: str = RAW_DATETIME_FORMAT) -> DataFrame:
    """The whole load: read landed CSV files of order lines, merge them into ``stored``, write
    ``target``. Returns the target's fact table."""
    lines = stage(read_order_lines_csv(spark, csv_path), "extracted-lines")
    log.info("extracted %d order lines", lines.count())
    stored.create_tables()
    return upsert_landings(lines, stored, target, fmt)


__all__ = [
    "ChangedLandingError",
    "KeyConflictError",
    "append_landing",
    "csv_to_warehouse",
    "first_landing",
    "landing_lines",
    "load_csv",
    "load_landing",
    "upsert_landings",
]
