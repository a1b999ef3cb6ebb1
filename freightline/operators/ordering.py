"""First- and last-line reductions over raw order lines.

Raw lines have a file order: the landing (``loaded_at``, then ``source_file``), then
``line_no``. "First" and "latest" are taken with ``min_by`` / ``max_by`` over a struct of
that order inside an aggregate. That keeps the reduction associative: every map task
pre-aggregates its rows (so a key that holds a third of all rows is reduced to one row per
task before the shuffle), and no key's lines are ever gathered into one task. The struct
buffer is not fixed-width, so Spark plans a sort-based aggregate, which spills to disk
rather than running out of memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.schemas import LINE_KEY, LINE_ORDER


def line_order(columns: Sequence[str] = LINE_ORDER):
    return F.struct(*[F.col(c) for c in columns])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Collapse lines stored twice verbatim (same file, line number and landing) into one."""
    return lines.dropDuplicates(list(LINE_KEY))


def _pick(df: DataFrame, keys: Sequence[str], values: Iterable[str], order, chooser) -> DataFrame:
    values = list(values)
    picked = chooser(F.struct(*[F.col(v) for v in values]), order).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def first_per_key(
    df: DataFrame, keys: Sequence[str], values: Iterable[str], order_columns: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """One row per key with ``values`` taken together from its earliest row.

    A null key is one group. Values come from one row, so a null there survives even when a
    later row has the value filled.
    """
    return _pick(df, keys, values, line_order(order_columns), F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], values: Iterable[str], order_columns: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """One row per key with ``values`` taken together from its latest row."""
    return _pick(df, keys, values, line_order(order_columns), F.max_by)


def first_landings(lines: DataFrame) -> DataFrame:
    """``(source_file, loaded_at)`` of the first landing of every file.

    One row per landed file, so this is small next to the lines; a later landing of the same
    file is a re-delivery.
    """
    return lines.groupBy("source_file").agg(F.min("loaded_at").alias("loaded_at"))


def latest_lines(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The whole latest line of every ``order_item_id``, by landing then line number.

    Most items have one line, so reducing them before the shuffle would sort whole lines for nothing,
    and in tasks as large as the files' parts. The lines are dealt out by item first and sorted once.
    """
    columns = list(columns or lines.columns)
    values = [c for c in columns if c != "order_item_id"]
    latest = last_per_key(lines.repartition("order_item_id"), ["order_item_id"], values)
    return latest.select(*columns)
