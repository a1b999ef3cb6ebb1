"""Building the star schema from raw order lines: three dimensions, location ids and facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.functions.columns import parse_local_datetime
from freightline.operators.numbering import number_in_order
from freightline.operators.ordering import first_per_key, line_order
from freightline.schemas import (
    CUSTOMER_ATTRIBUTES,
    FACT_ORDERS,
    FACT_RENAMES,
    GEOGRAPHY,
    PRODUCT_ATTRIBUTES,
    RAW_DATETIME_FORMAT,
)
from freightline.session import stage


def customer_dimension(lines: DataFrame) -> DataFrame:
    """Each customer's attributes from its first line, renamed to the dimension's names."""
    first = first_per_key(lines, ["customer_id"], CUSTOMER_ATTRIBUTES)
    return first.select("customer_id", *[F.col(raw).alias(dim) for raw, dim in CUSTOMER_ATTRIBUTES.items()])


def product_dimension(lines: DataFrame) -> DataFrame:
    """Each product's name, category, department and price from its first line."""
    return first_per_key(lines, ["product_card_id"], PRODUCT_ATTRIBUTES)


def distinct_locations(lines: DataFrame) -> DataFrame:
    """Distinct delivery geographies; nulls compare equal and text compares exactly."""
    return lines.select(*GEOGRAPHY).distinct()


def _first_seen_geographies(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*GEOGRAPHY).agg(F.min(line_order()).alias("_first_seen"))


def null_safe_anti(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose keys ``right`` lacks; null equals null."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "left_anti")


def location_dimension(lines: DataFrame, start: int = 1) -> DataFrame:
    """Number distinct geographies ``start``, ``start``+1, ... in order of first appearance.

    The table is written, so that the planner knows its size when lines are joined to it.
    """
    numbered = number_in_order(_first_seen_geographies(lines), ["_first_seen"], "location_id", start)
    return stage(numbered.select("location_id", *GEOGRAPHY), "locations")


def new_locations(lines: DataFrame, stored: DataFrame, next_id: int) -> DataFrame:
    """Geographies on the lines that ``stored`` lacks, numbered from ``next_id`` by first appearance."""
    fresh = null_safe_anti(_first_seen_geographies(lines), stored, GEOGRAPHY)
    return number_in_order(fresh, ["_first_seen"], "location_id", next_id).select("location_id", *GEOGRAPHY)


def attach_location_ids(lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``location_id`` by a null-safe match on the four geography columns.

    No broadcast hint: the planner broadcasts the location table when its size estimate is
    under the broadcast threshold, and adaptive execution re-plans with the measured size;
    past it the join stays a shuffle join with skewed partitions split.
    """
    dim = locations.select(F.col("location_id"), *[F.col(k).alias(f"_l_{k}") for k in GEOGRAPHY])
    cond = None
    for k in GEOGRAPHY:
        term = F.col(k).eqNullSafe(F.col(f"_l_{k}"))
        cond = term if cond is None else cond & term
    return lines.join(dim, cond, "left").drop(*[f"_l_{k}" for k in GEOGRAPHY])


def to_fact_rows(lines_with_location: DataFrame, fmt: str = RAW_DATETIME_FORMAT) -> DataFrame:
    """Project lines carrying ``location_id`` to the 16 fact columns, renamed and with parsed dates."""
    src = {v: k for k, v in FACT_RENAMES.items()}
    cols = []
    for field in FACT_ORDERS.fields:
        name = field.name
        if name == "order_date":
            cols.append(parse_local_datetime("order_date_dateorders", fmt).alias(name))
        elif name == "shipping_date":
            cols.append(parse_local_datetime("shipping_date_dateorders", fmt).alias(name))
        else:
            cols.append(F.col(src.get(name, name)).cast(field.dataType).alias(name))
    return lines_with_location.select(*cols)


def fact_projection(lines: DataFrame, locations: DataFrame, fmt: str = RAW_DATETIME_FORMAT) -> DataFrame:
    """Fact rows for every line, repeats included; day counts and flags are copied, never derived."""
    return to_fact_rows(attach_location_ids(lines, locations), fmt)
