"""Key checks a load needs before it writes, and reports of broken references.

All checks are aggregations or semi/anti joins on keys: they shuffle one key column, not
whole rows, and pre-aggregate per task, so a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.operators.ordering import first_landings, last_per_key
from freightline.schemas import CUSTOMER_ATTRIBUTES, LANDING_KEY


def repeated_keys(load: DataFrame, key: str) -> DataFrame:
    """Non-null keys on two or more rows of ``load``, with how many rows carry them."""
    return (
        load.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def stored_keys(load: DataFrame, key: str, stored: DataFrame, stored_key: str | None = None) -> DataFrame:
    """Non-null keys of ``load`` already in ``stored``, with the number of load rows carrying them."""
    stored_key = stored_key or key
    existing = stored.select(F.col(stored_key).alias("_k")).where(F.col("_k").isNotNull())
    counts = load.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.join(existing, F.col(key) == F.col("_k"), "left_semi")


def key_violations(
    load: DataFrame,
    stored: Mapping[str, tuple[DataFrame, str]],
    repeat_table: str = "fact_orders",
    repeat_key: str = "order_item_id",
) -> DataFrame:
    """(table_name, key_value, reason, occurrences) for every key a load may not write.

    ``stored`` maps a table name to (its stored rows, its key column); the load's column of the
    same name is checked against it. Keys repeated inside the load are checked on
    ``repeat_key``.
    """
    parts = [
        repeated_keys(load, repeat_key).select(
            F.lit(repeat_table).alias("table_name"),
            F.col(repeat_key).cast("long").alias("key_value"),
            F.lit("repeated").alias("reason"),
            "occurrences",
        )
    ]
    for table, (rows, key) in stored.items():
        parts.append(
            stored_keys(load, key, rows).select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("long").alias("key_value"),
                F.lit("stored").alias("reason"),
                "occurrences",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def foreign_key_orphans(
    facts: DataFrame, references: Mapping[str, tuple[DataFrame, str]], row_key: str = "order_item_id"
) -> DataFrame:
    """(row_key, fk_column, fk_value) for each non-null foreign key absent from its dimension."""
    parts = []
    for column, (dim, dim_key) in references.items():
        keys = dim.select(F.col(dim_key).alias("_k"))
        parts.append(
            facts.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_k"), "left_anti")
            .select(row_key, F.lit(column).alias("fk_column"), F.col(column).cast("long").alias("fk_value"))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def attribute_conflicts(df: DataFrame, key: str, attributes: Sequence[str], dimension: str) -> DataFrame:
    """Non-null keys with more than one distinct attribute set (nulls equal, text exact)."""
    versions = (
        df.where(F.col(key).isNotNull())
        .select(key, *attributes)
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )
    return versions.select(F.lit(dimension).alias("dimension"), F.col(key).cast("long").alias("key_value"), "versions")


def customer_changes(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored customers whose latest landed attributes differ, with both sets side by side.

    Only a file's first landing counts. Text compares exactly, and null equals only null.
    """
    first = lines.join(first_landings(lines), list(LANDING_KEY), "left_semi")
    latest = last_per_key(first, ["customer_id"], list(CUSTOMER_ATTRIBUTES))
    names = [name for name in customers.columns if name != "customer_id"]
    stored = customers.select("customer_id", *(F.col(name).alias(f"stored_{name}") for name in names))
    landed = latest.select(
        "customer_id", *(F.col(raw).alias(f"latest_{name}") for raw, name in zip(CUSTOMER_ATTRIBUTES, names))
    )
    same = reduce(and_, (F.col(f"stored_{name}").eqNullSafe(F.col(f"latest_{name}")) for name in names))
    return stored.join(landed, "customer_id").where(~same)
