"""A star-schema warehouse whose readers see all tables of one load, or all of the load before.

A table is made of parts, each a folder of Parquet files that never changes once it is written. A
load writes new parts beside the old ones and then publishes a list of the parts that now make up
every table. The list is one small file and is written last, so it is there or it is not: a
load that stops before it changes nothing that a reader sees, and readers that have begun keep
reading the parts they began with.

Facts have one part per order month. A load that touches some months writes only these anew.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.schemas import STAR_TABLES
from freightline.session import new_folder
from freightline.sources.tables import read_if_present
from freightline.sources.warehouse import LANDING_LOG, LANDING_LOG_SCHEMA, Warehouse

PART_LIST_SCHEMA = "table_name string, part string, path string, load int"
# The month of facts without an order date.
NO_MONTH = "none"


class Part(NamedTuple):
    table_name: str
    part: str
    path: str


def month_part(order_date: Column | str) -> Column:
    """The part that facts with this order date belong to, such as '2025-03'."""
    return F.coalesce(F.date_format(F.to_date(order_date), "yyyy-MM"), F.lit(NO_MONTH))


@dataclass(frozen=True)
class Snapshot:
    """All tables as one load published them. Later loads do not change what it reads."""

    spark: SparkSession
    load: int
    parts: list[Part]

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """The table, or only some parts of it. A table without parts is empty."""
        wanted = None if parts is None else set(parts)
        paths = [p.path for p in self.parts if p.table_name == name and (wanted is None or p.part in wanted)]
        schema = STAR_TABLES.get(name, LANDING_LOG_SCHEMA)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def landing_log(self) -> DataFrame:
        """The landings that are in the warehouse."""
        return self.read(LANDING_LOG)


class PublishedWarehouse:
    """The warehouse at ``root``, with any number of readers. Of two loads that began from the same
    snapshot the second one fails when it publishes, so none is lost."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._lists = f"{self.root}/published"

    def snapshot(self) -> Snapshot:
        """The tables as last published. Their list has a few parts per table and one per month."""
        lists = read_if_present(self.spark.read.schema(PART_LIST_SCHEMA).option("basePath", self._lists), self._lists)
        load = lists.agg(F.max("load")).first()[0] if lists is not None else None
        if load is None:
            return Snapshot(self.spark, 0, [])
        listed = lists.where(F.col("load") == load).select(*Part._fields).collect()
        return Snapshot(self.spark, load, [Part(*row) for row in listed])

    def write_rows(self, name: str, rows: DataFrame) -> Part:
        """Write more rows of a table as a part of their own, which no reader sees yet."""
        path = new_folder(self.root, name)
        schema = STAR_TABLES.get(name)
        if schema is not None:
            rows = rows.select(*(F.col(f.name).cast(f.dataType) for f in schema.fields))
        rows.write.parquet(path)
        return Part(name, path.rpartition("/")[2], path)

    def write_months(self, facts: DataFrame) -> list[Part]:
        """Write facts as one part per order month, which no reader sees yet."""
        path = new_folder(self.root, "fact_orders")
        columns = [F.col(f.name).cast(f.dataType) for f in STAR_TABLES["fact_orders"].fields]
        by_month = facts.select(*columns, month_part("order_date").alias("order_month"))
        # Rebalanced, so that a large month is written by several tasks and small ones by one each.
        by_month.hint("rebalance", "order_month").write.partitionBy("order_month").parquet(path)
        written = read_if_present(self.spark.read.schema("order_month string").option("basePath", path), path)
        months = [row[0] for row in written.distinct().collect()]
        return [Part("fact_orders", month, f"{path}/order_month={month}") for month in months]

    def publish(self, since: Snapshot, added: Iterable[Part], replaced_months: Iterable[str] = ()) -> Snapshot:
        """Let readers see the parts of ``since`` and those ``added``, without the facts that ``since``
        has for ``replaced_months``. Fails if another load has published after ``since``."""
        gone = {("fact_orders", month) for month in replaced_months}
        parts = [part for part in since.parts if part[:2] not in gone] + list(added)
        listed = self.spark.createDataFrame(parts, "table_name string, part string, path string")
        listed.coalesce(1).write.mode("errorifexists").parquet(f"{self._lists}/load={since.load + 1}")
        return Snapshot(self.spark, since.load + 1, parts)

    def adopt(self, stored: Warehouse) -> Snapshot:
        """Publish the tables of ``stored`` as the first load. Dimensions stay where they are; facts
        are written by month."""
        dimensions = [Part(name, "stored", stored.path(name)) for name in STAR_TABLES if name != "fact_orders"]
        for part in dimensions:
            stored.read(part.table_name)  # a missing table is an error that names it
        return self.publish(Snapshot(self.spark, 0, []), [*dimensions, *self.write_months(stored.read("fact_orders"))])
