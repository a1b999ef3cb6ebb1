"""A star-schema warehouse stored as Parquet tables below one root folder.

Each table lives at ``<root>/<name>.parquet``. Parquet offers no multi-table transaction, so
loads check every key before the first write and write dimensions before facts; a single
writer per warehouse is assumed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.schemas import STAR_TABLES, TABLE_SCHEMAS
from freightline.session import write_concurrently
from freightline.sources.tables import read_if_present, read_table, table_path

log = logging.getLogger(__name__)

# Log of applied landings, written last by an incremental load as its commit record.
LANDING_LOG = "_applied_landings"
LANDING_LOG_SCHEMA = "source_file string, loaded_at timestamp, lines bigint"


class MissingWarehouseError(RuntimeError):
    """The warehouse folder or one of its tables does not exist."""


class Warehouse:
    """Tables below ``root``. With ``base``, its tables are read too and left as they are: what is
    written goes below ``root`` and reads give both together."""

    def __init__(self, spark: SparkSession, root: str, base: Warehouse | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def _schema(self, name: str):
        return TABLE_SCHEMAS.get(name) or (LANDING_LOG_SCHEMA if name == LANDING_LOG else None)

    def _has_own(self, name: str) -> bool:
        """Whether the table's folder exists; with a declared schema only the path is listed."""
        schema = self._schema(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return read_if_present(reader, self.path(name)) is not None

    def exists(self, name: str) -> bool:
        return self._has_own(name) or (self.base is not None and self.base.exists(name))

    def read(self, name: str) -> DataFrame:
        """Read a stored table in full; a missing warehouse or table is an error naming it."""
        base = self.base.read(name) if self.base is not None and self.base.exists(name) else None
        if not self._has_own(name):
            if base is None:
                raise MissingWarehouseError(f"warehouse table {name!r} not found at {self.path(name)}")
            return base
        own = read_table(self.spark, self.root, name)
        return own if base is None else base.unionByName(own)

    def create_tables(self) -> list[str]:
        """Create each star table that is absent, empty and typed; existing tables are untouched.

        Returns the names created; running it again creates nothing.
        """
        missing = [(name, schema) for name, schema in STAR_TABLES.items() if not self.exists(name)]
        write_concurrently(
            lambda name, schema: self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(self.path(name)),
            missing,
        )
        return [name for name, _ in missing]

    def append(self, name: str, rows: DataFrame) -> None:
        rows.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[name].fields]).write.mode(
            "append"
        ).parquet(self.path(name))

    def overwrite(self, name: str, rows: DataFrame) -> None:
        schema = TABLE_SCHEMAS.get(name)
        if schema is not None:
            rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        rows.write.mode("overwrite").parquet(self.path(name))

    def landing_log(self) -> DataFrame:
        if self.exists(LANDING_LOG):
            return self.spark.read.schema(LANDING_LOG_SCHEMA).parquet(self.path(LANDING_LOG))
        return self.spark.createDataFrame([], LANDING_LOG_SCHEMA)

    def schema_rows(self) -> DataFrame:
        """(table_name, position, column_name, data_type) of the four star tables as stored."""
        rows = []
        for name in STAR_TABLES:
            for pos, field in enumerate(self.read(name).schema.fields, start=1):
                rows.append((name, pos, field.name, field.dataType.simpleString()))
        return self.spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")
