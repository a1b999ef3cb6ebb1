"""Checks and reports per landing of raw order-line files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.functions.columns import parse_local_datetime, utc_date
from freightline.operators.ordering import distinct_lines
from freightline.schemas import LANDING_KEY, LINE_KEY, ORDER_STATUSES, RAW_DATETIME_FORMAT


def file_load_log(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per landing with its line counts and the checks a load needs.

    Every figure is an aggregate per landing over the lines (or over distinct (landing, item)
    pairs), so the shuffles carry pre-aggregated rows; the per-landing results are one row per
    landing and are joined on the landing key.
    """
    landing = list(LANDING_KEY)
    raw_counts = lines.groupBy(*landing).agg(F.count(F.lit(1)).alias("lines"))

    distinct = distinct_lines(lines)
    odd = F.col("order_status").isNull() | ~F.col("order_status").isin(list(ORDER_STATUSES))
    null_date = F.col("order_date_dateorders").isNull() | F.col("shipping_date_dateorders").isNull()
    line_counts = distinct.groupBy(*landing).agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(null_date).alias("null_dates"),
        F.count_if(odd).alias("odd_status"),
    )

    per_item = distinct.groupBy(*landing, "order_item_id").agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_item.groupBy(*landing).agg(F.count_if(F.col("_n") > 1).alias("repeated_items"))
    # A semi-join keeps each (landing, item) pair once however often the key is stored, so
    # the stored keys need no deduplication first.
    stored = (
        per_item.join(facts.select("order_item_id"), "order_item_id", "left_semi")
        .groupBy(*landing)
        .agg(F.count(F.lit(1)).alias("stored_items"))
    )
    items = repeated.join(stored, landing, "left").select(
        *landing, "repeated_items", F.coalesce(F.col("stored_items"), F.lit(0)).cast("long").alias("stored_items")
    )

    firsts = raw_counts.groupBy("source_file").agg(F.min("loaded_at").alias("_first"))
    return (
        raw_counts.join(line_counts, landing)
        .join(items, landing)
        .join(firsts, "source_file")
        .select(
            *landing,
            "lines",
            "distinct_lines",
            "repeated_items",
            "null_dates",
            "odd_status",
            "stored_items",
            (F.col("loaded_at") == F.col("_first")).alias("first_landing"),
        )
    )


def late_arrivals(lines: DataFrame, max_lag_days: int = 7, fmt: str = RAW_DATETIME_FORMAT) -> DataFrame:
    """Distinct lines whose landing (UTC calendar date) is more than ``max_lag_days`` after the
    calendar date of their order."""
    dated = lines.where(F.col("order_date_dateorders").isNotNull()).select(
        *LINE_KEY, "order_item_id", parse_local_datetime("order_date_dateorders", fmt).alias("order_date")
    )
    lag = F.datediff(utc_date("loaded_at"), F.to_date("order_date"))
    late = dated.withColumn("lag_days", lag.cast("int")).where(F.col("lag_days") > max_lag_days)
    # Copies of a line are equal, so they can go after the filter, with far fewer rows to shuffle.
    return distinct_lines(late).select("source_file", "line_no", "loaded_at", "order_item_id", "order_date", "lag_days")


def parse_line_dates(lines: DataFrame, fmt: str = RAW_DATETIME_FORMAT) -> DataFrame:
    """Order and shipping dates of each distinct line as ``timestamp_ntz``; bad text fails."""
    distinct = distinct_lines(lines.select(*LINE_KEY, "order_date_dateorders", "shipping_date_dateorders"))
    return distinct.select(
        *LINE_KEY,
        parse_local_datetime("order_date_dateorders", fmt).alias("order_date"),
        parse_local_datetime("shipping_date_dateorders", fmt).alias("shipping_date"),
    )


def landing_freshness(lines: DataFrame, fmt: str = RAW_DATETIME_FORMAT) -> DataFrame:
    """Smallest, exact median and largest lag in days between order date and landing, per landing.

    Lines without an order date don't count; a landing of only such lines has three nulls.
    """
    distinct = distinct_lines(lines.select(*LINE_KEY, "order_date_dateorders"))
    order_date = F.to_date(parse_local_datetime("order_date_dateorders", fmt))
    lags = distinct.select(*LANDING_KEY, F.datediff(utc_date("loaded_at"), order_date).alias("lag"))
    return lags.groupBy(*LANDING_KEY).agg(
        F.min("lag").alias("min_lag_days"),
        F.percentile("lag", F.lit(0.5)).alias("median_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )


def landing_completeness(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per landing, whether its file arrived whole by the sender's line count and checksum.

    The checksum adds up the CRC-32 of ``line_no,order_item_id`` over the lines, so it finds lines that
    were swapped for others. ``status`` is 'complete', 'truncated' (fewer lines than sent), 'surplus'
    (more), 'altered' (as many, but others), 'unlisted' (the sender says nothing of the file) or
    'missing' (a listed file that has not landed; it has one row, without a landing time). Lines
    stored twice count once.
    """
    line = F.concat_ws(",", F.col("line_no").cast("string"), F.col("order_item_id").cast("string"))
    landed = (
        distinct_lines(lines.select(*LINE_KEY, "order_item_id"))
        .groupBy(*LANDING_KEY)
        .agg(F.count(F.lit(1)).alias("landed_lines"), F.sum(F.crc32(line.cast("binary"))).alias("landed_checksum"))
    )
    both = landed.join(manifest, "source_file", "full").select(
        "source_file",
        "loaded_at",
        F.coalesce("landed_lines", F.lit(0)).alias("landed_lines"),
        F.coalesce("landed_checksum", F.lit(0)).alias("landed_checksum"),
        "expected_lines",
        "checksum",
    )
    n, expected = F.col("landed_lines"), F.col("expected_lines")
    status = (
        F.when(F.col("checksum").isNull(), "unlisted")
        .when((n == expected) & (F.col("landed_checksum") == F.col("checksum")), "complete")
        .when(F.col("loaded_at").isNull(), "missing")
        .when(n < expected, "truncated")
        .when(n > expected, "surplus")
        .otherwise("altered")
    )
    return both.withColumn("status", status).drop("checksum")
