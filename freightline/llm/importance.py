"""Drawing documents so that their wording becomes like that of a target set of texts.

Texts are compared by hashed counts of their runs of one to three words, as in Xie et al., "Data
Selection for Language Models via Importance Resampling" (2023). A run is worth more the more
frequent its bucket is in the target than in the corpus; a document weighs what its runs are worth
together. Random noise on the weights, fixed by seed and key, makes taking the greatest a draw
without replacement in proportion to the weights.

The runs of a text are found by one regular expression whose matches may overlap, so no list of
words is made. The texts are scanned once: their buckets are written, counted, and weighed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.operators.numbering import number_in_order
from freightline.session import stage

BUCKETS = 10_000
# Weights and scores are whole numbers of thousandths.
SCALE = 1000

# What lies between words: ASCII characters other than letters and digits. A-Z count as a-z.
_CLEANED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# A word at a boundary and up to two that follow it, in a text with single spaces between words
# and around them. A match begins at each word, as matches may overlap.
_RUNS = regex.compile(rb" ([^ ]++)( [^ ]++)?+( [^ ]++)?+(?= )")


def _checksums(text: bytes) -> Iterator[int]:
    """The CRC-32 of each run of one to three words in a cleaned text."""
    for match in _RUNS.finditer(text, overlapped=True):
        one, two, three = match.groups()
        checksum = crc32(one)
        yield checksum
        if two:
            checksum = crc32(two, checksum)  # continues the shorter run's
            yield checksum
            if three:
                yield crc32(three, checksum)


def run_buckets(text: str) -> np.ndarray:
    """The buckets of the text's runs of one to three words, repeats included."""
    cleaned = b" %b " % b" ".join(text.encode().translate(_CLEANED).split())
    return (np.fromiter(_checksums(cleaned), np.uint32) % BUCKETS).astype("<u2")


def _bucketed(docs: DataFrame) -> DataFrame:
    """``(key, n_features, buckets)`` per text; two bytes of ``buckets`` name a run's bucket."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):  # the buckets of some texts at a time
                part = batch.slice(at, 500)
                found = [run_buckets(text.as_py()) for text in part["text"]]
                columns = [part["key"], pa.array(map(len, found), pa.int64()), pa.array((f.tobytes() for f in found), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n_features", "buckets"])

    key_type = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(scan, f"key {key_type}, n_features bigint, buckets binary")


def _bucket_counts(bucketed: DataFrame) -> np.ndarray:
    """How many runs lie in each bucket. One number a bucket comes to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch["buckets"]:
                counts += np.bincount(np.frombuffer(buckets.as_buffer(), "<u2"), minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    summed = bucketed.select("buckets").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in summed.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a run in each bucket is worth: the log of how much more frequent it is in the target.

    Each bucket counts once more than it occurs, so an empty one is worth something definite.
    """
    n_corpus, n_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array(
        [
            math.floor(SCALE * math.log((t + 1) * n_corpus / ((s + 1) * n_target)))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def _weighed(bucketed: DataFrame, gains: np.ndarray) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains[np.frombuffer(b.as_buffer(), "<u2")].sum()) for b in batch["buckets"]]
            columns = [batch["key"], batch["n_features"], pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_features", "weight"])

    return bucketed.mapInArrow(weigh, f"key {bucketed.schema['key'].dataType.simpleString()}, n_features bigint, weight bigint")


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-SCALE * F.log(-F.log(drawn)))


def importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Each document's ``weight`` and ``score``, and its ``rank`` if it is among those drawn.

    ``percent`` of the documents with ``least_words`` words or more are drawn, rounded down: those
    of the highest scores, and of equal ones those with the smaller key, ranked from 1. Returns
    ``(key, n_features, weight, score, rank)``, where ``n_features`` counts the text's runs of one to
    three words. Words are made of ASCII letters and digits and of all characters beyond ASCII.
    A null or empty text has no runs and weighs 0. A document with a null key has no score and is
    never drawn. Every input row gives one row, repeated keys included. ``target`` has the same
    text column; other columns are ignored. An empty target makes frequent wording weigh less.
    """
    docs, target = (
        table.select(key_column.alias("key"), F.coalesce(text, F.lit("")).alias("text"))
        for table, key_column in ((docs, F.col(key)), (target, F.lit(0)))
    )
    bucketed = stage(_bucketed(docs), "run-buckets")
    gains = bucket_gains(_bucket_counts(bucketed), _bucket_counts(_bucketed(target)))
    # A text of n words has n runs of one word, n - 1 of two and n - 2 of three.
    long_enough = (F.col("n_features") >= max(1, 3 * least_words - 3)) & F.col("key").isNotNull()
    scored = _weighed(bucketed, gains).select(
        "*", (F.col("weight") + _noise(seed)).alias("score"), (~long_enough).cast("int").alias("out")
    )
    scored = stage(scored.withColumn("behind", -F.col("score")), "importance-scores")
    n_drawn = scored.where("out = 0").count() * percent // 100
    placed = number_in_order(scored, ["out", "behind", "key"], "rank")
    return placed.select(
        F.col("key").alias(key),
        "n_features",
        "weight",
        "score",
        F.when(F.col("rank") <= n_drawn, F.col("rank")).alias("rank"),
    )


def resampled(docs: DataFrame, target: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents that ``importance`` draws, with their columns unchanged; takes its options."""
    drawn = importance(docs, target, key=key, **options).where("rank IS NOT NULL").select(key)
    return docs.join(drawn, key, "left_semi").select(docs.columns)
