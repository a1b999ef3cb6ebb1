"""Dense surrogate keys in a global order.

``row_number()`` over an unpartitioned window moves every row into one task. Here the rows are
range-partitioned on the order, numbered inside each partition, and shifted by the sizes of the
partitions before it; only one count per partition crosses the network as a broadcast, and that
table is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightline.session import shared_dir


def number_in_order(
    df: DataFrame,
    order_columns: Sequence[str],
    id_column: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_column`` = start, start+1, ... following ``order_columns`` (which must be unique).

    The input is usually an aggregate over much larger data (first appearances of values), so it
    is checkpointed before the range bounds are sampled from it. The range partitioning is
    checkpointed too, because the bounds are not repeatable between jobs and both the counts and
    the numbering must see the same partitions.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) for c in order_columns]
    rows = df.checkpoint(eager=True)
    ranged = rows.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)

    local = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_size"))
        .withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
        .select("_part", "_offset")
    )
    start_col = F.lit(start)
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(id_column, (start_col + F.col("_offset") + F.col("_pos") - 1).cast("long"))
        .drop("_part", "_pos", "_offset")
    )
