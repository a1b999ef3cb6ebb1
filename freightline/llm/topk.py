"""Exact top-k search by inner product.

Queries and candidates are dealt into blocks by their keys. Every pair of a query block and a
candidate block is a tile: one matrix product and a partial selection of each query's best.
The short lists of a query then merge as a tree, a bounded number of lists at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_TILE = 1024
CANDIDATES_PER_TILE = 8192
# Lists of one query that meet in a merge step.
LISTS_PER_MERGE = 64


def usable(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def top_matches(
    queries: DataFrame, candidates: DataFrame, k: int, key: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """Each query's ``k`` candidates of highest inner product, as ``(query_id, rank, key, score)``.

    Vectors are arrays of whole numbers; absent components of shorter ones count as zero.
    Scores are exact, ties go to the smaller key and ``rank`` starts at 1. A query is never
    matched with a candidate of its own key. Rows with a null key or vector take no part, and
    rows that repeat a key count once (the one whose vector sorts first). A query without
    other candidates gives no row. Other columns are ignored.
    """
    sides = []
    for side, size in ((queries, QUERIES_PER_TILE), (candidates, CANDIDATES_PER_TILE)):
        side = side.select(F.col(key).alias("key"), F.col(vector).cast("array<bigint>").alias("vector"))
        side = side.where("key IS NOT NULL AND vector IS NOT NULL")
        sides.append((side, max(1, -(-side.count() // size))))
    (queries, query_blocks), (candidates, shards) = sides

    def dealt(blocks: int) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    key_type = candidates.schema["key"].dataType.simpleString()
    best = (
        queries.select("key", "vector", dealt(query_blocks).alias("block"), every(shards).alias("shard"))
        .groupBy("block", "shard")
        .cogroup(
            candidates.select(
                "key", "vector", every(query_blocks).alias("block"), dealt(shards).alias("shard")
            ).groupBy("block", "shard")
        )
        .applyInArrow(
            lambda some, others: _tile(some, others, k),
            f"query_id {key_type}, shard int, key {key_type}, score bigint",
        )
        .withColumnRenamed("key", key)
    )
    order = [F.desc("score"), F.asc(key)]
    while shards > 1:
        shards = -(-shards // LISTS_PER_MERGE)
        best = best.withColumn("shard", F.col("shard") % shards)
        place = F.row_number().over(Window.partitionBy("query_id", "shard").orderBy(*order))
        best = best.withColumn("rank", place).where(F.col("rank") <= k).drop("rank")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return best.select("query_id", place.alias("rank"), key, "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys in rising order and their vectors as rows, one row per key."""
    keys = table["key"].to_numpy()
    lists = table["vector"].combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    rows = np.zeros((len(keys), int(lengths.max(initial=0))), np.int64)
    components = lists.flatten().fill_null(0).to_numpy(zero_copy_only=False)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = components
    order = np.lexsort((*rows.T[::-1], keys))
    keys, rows = keys[order], rows[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], rows[first]


def _tile(some: pa.Table, others: pa.Table, k: int) -> pa.Table:
    """The best candidates of one shard for each query of one block."""
    found: list[tuple] = []
    if len(some) and len(others):
        (queries, a), (keys, b) = _matrix(some), _matrix(others)
        width = min(a.shape[1], b.shape[1])
        a, b = a[:, :width], b[:, :width]
        # Doubles hold whole numbers below 2^53 exactly, and their product runs much faster.
        bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
        kind = np.float64 if bound < 2**53 else np.int64
        scores = (a.astype(kind) @ b.T.astype(kind)).astype(np.int64)
        for query, row in zip(queries, scores):
            own = np.searchsorted(keys, query)
            if own < len(keys) and keys[own] == query:
                row, others_keys = np.delete(row, own), np.delete(keys, own)
            else:
                others_keys = keys
            if len(row) > k:
                least = np.partition(row, len(row) - k)[len(row) - k]
                at = np.flatnonzero(row >= least)
            else:
                at = np.arange(len(row))
            at = at[np.argsort(-row[at], kind="stable")][:k]  # keys rise, so ties keep the smaller
            found += zip([query] * len(at), others_keys[at], row[at])
    query_ids, matches, values = zip(*found) if found else ((), (), ())
    shard = others["shard"][0].as_py() if len(others) else 0
    key_type = some.schema.field("key").type
    return pa.table(
        {
            "query_id": pa.array(query_ids, key_type),
            "shard": pa.array([shard] * len(found), pa.int32()),
            "key": pa.array(matches, key_type),
            "score": pa.array(values, pa.int64()),
        }
    )
