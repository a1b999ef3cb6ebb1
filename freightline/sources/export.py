"""CSV export of warehouse and scored tables for a BI tool, and small load-time helpers."""

from __future__ import annotations

import logging
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Helper columns joined or coded for scoring that the exported fact table must not carry.
HELPER_COLUMNS = ("market", "order_region", "category_name", "shipping_mode_code", "market_code", "category_code")

# What-if factors per shipping mode for the BI tool: (mode, cost factor, speed factor).
SCENARIOS = (
    ("Standard Class", 1.0, 1.0),
    ("Second Class", 1.2, 1.1),
    ("First Class", 1.5, 1.3),
    ("Same Day", 2.0, 1.5),
)

# Export folder names of the warehouse tables.
EXPORT_NAMES = {
    "dim_customers": "Dim_Customers",
    "dim_products": "Dim_Products",
    "dim_location": "Dim_Location",
}
FACT_EXPORT = "Fact_Shipments"
SCENARIO_EXPORT = "Param_Scenarios"

# CSV layout: header row, '"' quoting with doubled inner quotes, nulls as empty fields,
# empty strings as "", zone-less timestamps as yyyy-MM-dd HH:mm:ss, UTF-8 text, and
# leading or trailing spaces kept (Spark's writer trims them by default).
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}


def logged_row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows, which is also written to the log."""
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    rows = counted.first()["rows"]
    log.info("extracted %d order lines", rows)
    return counted


def drop_helper_columns(df: DataFrame) -> DataFrame:
    """Drop the joined and coded helper columns; names that are absent are ignored."""
    return df.drop(*HELPER_COLUMNS)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as a headed CSV folder, replacing an earlier export at that place."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)


def read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Read a headed CSV folder written by ``write_csv`` (all columns as text)."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(folder)


def export_star_csv(spark: SparkSession, warehouse: Warehouse, out_dir: str, facts: DataFrame | None = None) -> DataFrame:
    """Write Dim_Customers, Dim_Products, Dim_Location and Fact_Shipments under ``out_dir``.

    ``facts`` defaults to the stored fact table. Returns (table_name, rows, columns) per table.
    """
    tables = {name: warehouse.read(table) for table, name in EXPORT_NAMES.items()}
    tables[FACT_EXPORT] = facts if facts is not None else warehouse.read("fact_orders")
    written = []
    for name, rows in tables.items():
        write_csv(rows, f"{out_dir}/{name}")
        written.append((name, rows.count(), len(rows.columns)))
    return spark.createDataFrame(written, "table_name string, rows bigint, columns int")


def scenario_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(SCENARIOS), "Scenario_Mode string, Cost_Factor double, Speed_Factor double")


def write_scenarios(spark: SparkSession, out_dir: str) -> DataFrame:
    """Write Param_Scenarios under ``out_dir`` and return its rows."""
    rows = scenario_rows(spark)
    write_csv(rows, f"{out_dir}/{SCENARIO_EXPORT}")
    return rows


def export_scenarios(spark: SparkSession, warehouse: Warehouse, out_dir: str) -> DataFrame:
    """Write the scenario factors, only after all four warehouse tables were read."""
    for table in ("dim_customers", "dim_products", "dim_location", "fact_orders"):
        log.info("read %s: %d rows", table, warehouse.read(table).count())
    return write_scenarios(spark, out_dir)
