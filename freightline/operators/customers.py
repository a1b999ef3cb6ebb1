"""Customers over time: their attributes by period, their orders, and how many come back."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightline.operators.ordering import first_landings, last_per_key
from freightline.schemas import CUSTOMER_ATTRIBUTES, LANDING_KEY


def customer_history(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Every version of each customer's attributes, with ``valid_from`` and ``valid_to``.

    The stored row is the first version and valid since ever (null). After it, a customer's state at
    a landing time is that of its last line of that time; a state equal to the one before it
    starts no version, and one that returns later does. Only the first landing of a file counts.
    Lines without a customer are left out. The latest version has no end (null).

    The lines are reduced to one state per customer and landing time before they are put in order, so
    what meets in one place grows with the number of landings and not with a customer's lines.
    """
    names = list(CUSTOMER_ATTRIBUTES.values())
    landed = lines.where("customer_id IS NOT NULL").join(first_landings(lines), list(LANDING_KEY), "left_semi")
    states = last_per_key(landed, ["customer_id", "loaded_at"], CUSTOMER_ATTRIBUTES, ["source_file", "line_no"])
    states = states.select(
        "customer_id", *(F.col(raw).alias(name) for raw, name in CUSTOMER_ATTRIBUTES.items()), F.col("loaded_at").alias("valid_from")
    )
    stored = customers.select("customer_id", *names, F.lit(None).cast("timestamp").alias("valid_from"))

    in_time = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))
    before = states.unionByName(stored).withColumn("before", F.lag(F.struct(*names)).over(in_time))
    unchanged = reduce(and_, (F.col(name).eqNullSafe(F.col("before")[name]) for name in names))
    versions = before.where(F.col("before").isNull() | ~unchanged).drop("before")
    return versions.withColumn("valid_to", F.lead("valid_from").over(in_time))


def repeat_customers(facts: DataFrame) -> DataFrame:
    """Orders, first and last order date and total sales per customer on the stored items.

    An order counts once however many items it has. Rows without a customer are left out.
    """
    return (
        facts.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("sales_amount").alias("total_sales"),
        )
    )


def retention(facts: DataFrame) -> DataFrame:
    """Per month of first order, the share of its customers who order in each later month.

    Every month from the cohort's own to the latest on the table has a row, also if nobody ordered.
    """
    month = F.trunc("order_date", "month").alias("order_month")
    active = facts.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("customer_id", month).distinct()
    joined = active.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    counts = active.join(joined, "customer_id").groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("active"))

    latest = active.agg(F.max("order_month").alias("latest"))
    months = F.sequence("cohort_month", latest.scalar(), F.expr("INTERVAL 1 MONTH"))
    cohorts = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    calendar = cohorts.select("*", F.explode(months).alias("order_month"))
    active_customers = F.coalesce("active", F.lit(0))
    return calendar.join(counts, ["cohort_month", "order_month"], "left").select(
        "cohort_month",
        "order_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        active_customers.alias("active_customers"),
        (active_customers / F.col("cohort_size")).alias("retention"),
    )
