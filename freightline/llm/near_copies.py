"""Near-copies among texts: MinHash candidates, confirmed on the full sets of word runs.

A text is the set of its runs of five words. Two permutations make its whole signature: the first
scatters the runs over a circle of 2^32 places and the second ranks the places. Each further
coordinate uses the same ranks with the circle turned by one place. Texts that agree on all
coordinates of a band share a bucket.

Texts with equal sets are one text from the start. In a bucket every text is first compared with
the first one only, so texts that are all alike cost what the bucket holds and not the square of it.
Where this leaves several components in a bucket, all texts of different components are compared.
So no two texts that share a bucket are left apart untested. Every comparison counts common runs in
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.llm.components import components
from freightline.llm.shingles import WordHasher, shingle_set
from freightline.session import stage

# At a similarity of 0.75, texts share none of 32 bands of four once in 200,000 pairs.
BANDS, ROWS = 32, 4
RUN_WORDS = 5
SIMILARITY_PERCENT = 75
# Texts of a bucket that are compared with each other, or with as many others, in one task.
BUCKET_PART = 1024

_TURNS = np.arange(BANDS * ROWS, dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least rank over the set's places, for each turn of the circle."""
    least = np.full(len(_TURNS), 2**32 - 1, np.uint32)
    places = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(places), 1024):
        # Each of these steps is a permutation of the 32-bit numbers.
        ranks = places[at : at + 1024, None] + _TURNS
        ranks *= np.uint32(0x85EBCA6B)
        ranks ^= ranks >> np.uint32(13)
        ranks *= np.uint32(0xC2B2AE35)
        ranks ^= ranks >> np.uint32(16)
        np.minimum(least, ranks.min(axis=0), out=least)
    return least


def _sketches(docs: DataFrame, key_type: str) -> DataFrame:
    """Per text: size and digest of its set, and band values."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(hasher.words(text.as_py() or ""), RUN_WORDS)
                if not len(shingles):
                    rows.append((0, None, []))
                    continue
                bands = [
                    xxhash.xxh3_64_intdigest(band.tobytes(), seed=number) - 2**63
                    for number, band in enumerate(signature(shingles).reshape(BANDS, ROWS))
                ]
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), bands))
            types = pa.int64(), pa.binary(), pa.list_(pa.int64())
            columns = [pa.array(column, type_) for column, type_ in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([batch["key"], *columns], ["key", "n_shingles", "set_id", "bands"])

    return docs.mapInArrow(sketch, f"key {key_type}, n_shingles bigint, set_id binary, bands array<bigint>")


def _similar(common, size, other_size):
    """Whether sets with so many common runs are near-copies; takes numbers or arrays."""
    return 100 * common >= SIMILARITY_PERCENT * (size + other_size - common)


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are similar enough, by their full sets."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        shingles = lru_cache(maxsize=64)(lambda text: shingle_set(hasher.words(text), RUN_WORDS))
        for batch in batches:
            similar = []
            for one, other in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist()):
                one, other = shingles(one), shingles(other)
                common = len(np.intersect1d(one, other, assume_unique=True))
                similar.append(_similar(common, len(one), len(other)))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    texts = (docs.select(F.col("key").alias(side), F.col("text").alias(f"text_{side}")) for side in "ba")
    for side, text in zip("ba", texts):
        pairs = pairs.join(text, side)
    return pairs.mapInArrow(confirm, pairs.select("a", "b").schema)


def _links_between(sets: list[np.ndarray], component: np.ndarray, n_left: int) -> Iterator[tuple[int, int]]:
    """Links that join components, from comparing texts of different components.

    The first ``n_left`` texts are compared with all others behind them, or, if there are more
    texts than these, with the texts after the first ``n_left`` only.
    """
    component, sizes = component.copy(), np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    begins = ends - sizes
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    present = np.zeros(len(numbers), bool)
    for at in range(n_left):
        start = at + 1 if n_left == len(sets) else n_left
        if (component[start:] == component[at]).all():
            continue
        own = numbers[begins[at] : ends[at]]
        present[own] = True
        common = np.add.reduceat(present[numbers[begins[start] :]], begins[start:] - begins[start], dtype=np.int64)
        present[own] = False
        for other in start + np.flatnonzero(_similar(common, sizes[at], sizes[start:])):
            if component[other] != component[at]:
                yield at, other
                component[component == component[other]] = component[at]


def _links_within_buckets(members: DataFrame, docs: DataFrame, key_type: str) -> DataFrame:
    """Links between texts that share a bucket but not a component, each pair compared once.

    The texts outside a bucket's largest component and those in it are dealt into parts. Each part
    of the former meets itself and every other part.
    """
    by_component = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    split = (
        by_component.groupBy("bucket")
        .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n"))
        # Two texts have been compared already.
        .where("n > n_main AND n > 2")
    )
    outside, fits = F.col("component") != F.col("main"), F.col("n") <= BUCKET_PART
    parts_outside = F.when(fits, 1).otherwise(F.ceil((F.col("n") - F.col("n_main")) / BUCKET_PART)).cast("int")
    parts_main = F.when(fits, 0).otherwise(F.ceil(F.col("n_main") / BUCKET_PART)).cast("int")
    own = F.when(outside | fits, F.pmod(F.xxhash64("key"), "parts_outside")).otherwise(
        F.col("parts_outside") + F.pmod(F.xxhash64("key"), F.greatest("parts_main", F.lit(1)))
    )
    met = F.col("parts_outside") + F.when(outside, F.col("parts_main")).otherwise(0)
    dealt = (
        members.join(split, "bucket")
        .select("*", parts_outside.alias("parts_outside"), parts_main.alias("parts_main"), outside.alias("outside"))
        .select("bucket", "key", "component", "outside", own.cast("int").alias("own"), F.explode(F.sequence(F.lit(0), met - 1)).alias("other"))
        .withColumns({"left": F.least("own", "other"), "right": F.greatest("own", "other")})
        .drop("other")
        .join(docs.where(F.col("text").rlike(r"\S")), "key")
    )

    def compare(table: pa.Table) -> pa.Table:
        # Texts of the largest component come last: they need no comparison with each other.
        table = table.sort_by([("own", "ascending"), ("outside", "descending")])
        own, hasher = table["own"].to_numpy(), WordHasher()
        sets = [shingle_set(hasher.words(text.as_py()), RUN_WORDS) for text in table["text"]]
        links = list(_links_between(sets, table["component"].to_numpy(), int((own == own[0]).sum())))
        return pa.table({side: table["key"].take(pa.array([link[i] for link in links], pa.int64())) for i, side in enumerate("ab")})

    return dealt.groupBy("bucket", "left", "right").applyInArrow(compare, f"a {key_type}, b {key_type}")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's group of near-copies, as ``(key, n_shingles, component_id, kept)``.

    Words lie between ASCII white space and A-Z count as a-z. Documents are linked if at least
    75 % of the runs of five words in either text are in both; fewer than five words are one
    run, and a text without words is linked with nothing. ``component_id`` is the smallest key
    reachable over links and ``kept`` marks the document that bears it. Every input row gives one
    row. Rows that repeat a key are one document, whose texts are all compared; rows with a null
    key are linked with nothing and kept. Keys are whole numbers; other columns are ignored.
    """
    key_type = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sketches = stage(_sketches(docs, key_type), "near-copy-sketches")
    # All texts of one set have the same bands.
    texts = stage(
        sketches.where("key IS NOT NULL AND n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("key").alias("key"), F.first("bands").alias("bands")),
        "near-copy-texts",
    )
    buckets = texts.select("key", F.explode("bands").alias("bucket"))
    first = buckets.groupBy("bucket").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    shared = stage(buckets.join(first.drop("last"), "bucket"), "near-copy-buckets")
    links = stage(_confirmed(shared.select(F.col("first").alias("a"), F.col("key").alias("b")).where("a <> b"), docs), "near-copy-links")

    found = components(links, "a", "b")
    members = shared.join(found.withColumnRenamed("node", "key"), "key", "left").select(
        "bucket", "key", F.coalesce("component", "key").alias("component")
    )
    more = _links_within_buckets(stage(members, "near-copy-members"), docs, key_type)
    found = components(links.union(more), "a", "b")

    component = F.coalesce("component", "first_key")
    of_set = texts.select("set_id", F.col("key").alias("first_key")).join(
        found.withColumnRenamed("node", "first_key"), "first_key", "left"
    )
    return (
        sketches.join(of_set.select("set_id", component.alias("component_id")), "set_id", "left")
        .withColumn("component_id", F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key")))
        .select(
            F.col("key").alias(key),
            "n_shingles",
            "component_id",
            F.coalesce(F.col("key") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that another document of their group stands for."""
    copies = near_copies(docs, key, text).where("NOT kept").select(key).distinct()
    return docs.join(copies, key, "left_anti").select(docs.columns)
