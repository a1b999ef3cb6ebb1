"""Parquet tables of a data folder or warehouse, read with their declared schemas.

A folder holds one table per ``<name>.parquet`` entry, either a single file or a folder of
part files as Spark writes it. Reading binds the declared schema, so a scan never infers
types and only the columns a query uses are read (column pruning reaches the file reader).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from freightline.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines")


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_manifest")


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fact_orders")


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dim_customers")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dim_products")


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dim_location")


def read_if_present(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The Parquet files at ``path``, or None if there is no such path; other errors are raised."""
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
