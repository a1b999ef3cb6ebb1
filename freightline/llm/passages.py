"""Passages that repeat across documents, exactly or with changes, by collinear chaining.

Runs of eight words are hashed, and the least of every sixteen neighbouring hashes is a seed: two
texts that share 23 words in a row share a seed. Each seed is matched with the first document
that has it, so a passage in many documents costs as many matches as it has copies. The matches
of two documents are chained in the order that both have them, against a cost for gaps, and each
chain is aligned word by word, across changes and beyond its ends, to find how far the passage
reaches.

The seeds of a passage may each stand in earlier documents that lack the rest of it. So where a
text is full of matched seeds but no passage covers them, its runs of as many words as a passage
needs are matched as wholes, again with the first document that has them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightline.llm.shingles import WordHasher, runs
from freightline.session import stage

SEED_WORDS = 8
NEIGHBOURING_SEEDS = 16
# What a matched seed adds to a chain, and what each word between two of them takes away.
SEED_GAIN, GAP_COST = 16.0, 0.5
# Matches further apart than this, on the average of both texts, belong to different passages.
MOST_GAP = 64
# What an unequal word takes away in an alignment, where an equal one adds 1.
MISMATCH_COST = 4


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's seeds and the places of their first words."""
    hashes = runs(words, SEED_WORDS)
    width = min(NEIGHBOURING_SEEDS, len(hashes))
    if not width:
        return hashes, np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return hashes[places], places


def marks(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A byte for the seed before and one for the seed after each, by their hash and distance."""
    steps = np.diff(places).astype(np.uint8)
    before, after = np.zeros(len(hashes), np.uint8), np.zeros(len(hashes), np.uint8)
    before[1:] = (hashes[:-1] >> np.uint64(8)).astype(np.uint8) ^ steps
    after[:-1] = (hashes[1:] >> np.uint64(8)).astype(np.uint8) ^ steps
    return before.view(np.int8), after.view(np.int8)


class GreatestBelow:
    """A Fenwick tree that finds the greatest value among all places below a given one."""

    def __init__(self, n_places: int):
        self.greatest = [(float("-inf"), -1)] * (n_places + 1)

    def add(self, place: int, value: float, name: int) -> None:
        place += 1
        while place < len(self.greatest):
            self.greatest[place] = max(self.greatest[place], (value, name))
            place += place & -place

    def below(self, place: int) -> tuple[float, int]:
        """The greatest value and its name; minus infinity and -1 if there is none."""
        found = self.greatest[0]
        while place:
            found = max(found, self.greatest[place])
            place &= place - 1
        return found


def chains(a: list[int], b: list[int]) -> list[list[int]]:
    """Chains of matches (place ``a[i]`` in one text, ``b[i]`` in the other), as lists of indices.

    Places rise in both texts along a chain. Each match follows the one that brings it most: what
    that one's chain has gained, less the cost of the gap. A chain brings at most what a gap
    of ``MOST_GAP`` costs, so a long chain reaches no further than a short one.
    """
    ranks = {place: rank for rank, place in enumerate(sorted(set(b)))}
    tree = GreatestBelow(len(ranks))
    total, before = [0.0] * len(a), [-1] * len(a)
    for i in sorted(range(len(a)), key=lambda i: (a[i], -b[i])):
        # Half the sum of both places, so that a difference is the mean gap.
        cost = GAP_COST * (a[i] + b[i]) / 2
        value, j = tree.below(ranks[b[i]])
        brought = max(0.0, value - cost)
        if brought:
            before[i] = j
            total[i] = total[j] - GAP_COST * (a[i] - a[j] + b[i] - b[j]) / 2
        total[i] += SEED_GAIN
        tree.add(ranks[b[i]], min(brought + SEED_GAIN, GAP_COST * MOST_GAP) + cost, i)
    found, used = [], set()
    for i in sorted(range(len(a)), key=lambda i: -total[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def first_of_repeated(a: list[int], b: list[int]) -> list[int]:
    """For each place ``b`` that is matched more than once, the match with the least ``a``."""
    counts, least = Counter(b), {}
    for i in sorted(range(len(a)), key=a.__getitem__, reverse=True):
        least[b[i]] = i
    return [i for place, i in least.items() if counts[place] > 1]


def apart(matches: list[int], a: list[int], b: list[int], distance: int) -> list[int]:
    """``matches`` without those in the midst of others that repeat the same place ``b``.

    Of matches that follow each other within ``distance`` words, the first and the last stay.
    """
    order = sorted(matches, key=lambda i: (b[i], a[i]))
    follows = [b[i] == b[j] and a[j] - a[i] < distance for i, j in zip(order, order[1:])]
    return [i for i, before, after in zip(order, [False, *follows], [*follows, False]) if not (before and after)]


def aligned(x: np.ndarray, y: np.ndarray, a: list[int], b: list[int]) -> list[tuple[int, int, int, int, int]]:
    """The passages of a chain: beginning and end in both texts, and how many words are equal.

    Between two matches the alignment follows the offset of the first and then that of the
    second, changing where most words are equal. If too few are, one passage ends and another
    begins. Beyond its ends a passage goes as far as equal words outweigh others.
    """
    found, first, equal = [], 0, 0
    for at in range(len(a)):
        between = 0
        if at + 1 < len(a):
            longer, n = (pick(a[at + 1] - a[at], b[at + 1] - b[at]) for pick in (max, min))
            ahead = np.r_[0, np.cumsum(x[a[at] : a[at] + n] == y[b[at] : b[at] + n])]
            back = np.cumsum((x[a[at + 1] - n : a[at + 1]] == y[b[at + 1] - n : b[at + 1]])[::-1])
            between = int((ahead + np.r_[0, back][::-1]).max())
            if MISMATCH_COST * (longer - between) <= between + SEED_WORDS:
                equal += between
                continue
        left = _reach((x[: a[first]][::-1], y[: b[first]][::-1]))
        right = _reach((x[a[at] :], y[b[at] :]))
        equal += left[1] + right[1]
        found.append((a[first] - left[0], a[at] + right[0], b[first] - left[0], b[at] + right[0], equal))
        first, equal = at + 1, 0
    return found


def _reach(texts: tuple[np.ndarray, np.ndarray]) -> tuple[int, int]:
    """How far two texts stay alike from their beginnings, and how many words are equal."""
    n = min(map(len, texts))
    equal = texts[0][:n] == texts[1][:n]
    gain = np.cumsum(np.where(equal, 1, -MISMATCH_COST))
    reach = int(gain.argmax()) + 1 if n and gain.max() > 0 else 0
    return reach, int(equal[:reach].sum())


def stretches(places: np.ndarray, least_words: int) -> list[tuple[int, int]]:
    """Where a text may hold a passage whose seeds are all at ``places`` (rising): begins and ends.

    In a passage no two neighbouring seeds are further apart than ``NEIGHBOURING_SEEDS``, and the
    first and the last are nearer than that to its ends.
    """
    edges = np.flatnonzero(np.diff(places) > NEIGHBOURING_SEEDS) + 1
    found = []
    for part in np.split(places, edges):
        begin = max(0, int(part[0]) - NEIGHBOURING_SEEDS + 1)
        end = int(part[-1]) + SEED_WORDS + NEIGHBOURING_SEEDS - 1
        if len(part) > 1 and end - begin >= least_words:
            found.append((begin, end))
    return found


def repeated_passages(
    docs: DataFrame,
    least_words: int = 50,
    least_equal: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Passages of a document that an earlier one has too, one row each.

    Returns ``key``, ``start`` and ``n_words`` (the passage in words, from 0), ``source_id``,
    ``source_start`` and ``source_words`` (the same in the document of the smaller key) and
    ``equal_words``. A passage has at least ``least_words`` words in both documents, and
    ``least_equal`` of the longer side are equal. Words lie between ASCII white space and A-Z count
    as a-z. Keys are whole numbers. Rows that repeat a key are one document; null keys and null or
    short texts have no passages. Other columns are ignored.

    A run of ``least_words`` words that an earlier document has lies in a passage of the result, given
    that ``least_words`` is 39 or more and that the text does not repeat itself again and again within
    that length. Passages with changes are found by their seeds.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key IS NOT NULL AND text IS NOT NULL")
    chained = stage(_chained(docs, least_words), "passage-chains")
    by_seeds = stage(_aligned(chained.where("NOT single"), docs, least_words, least_equal), "seed-passages")
    ranges = stage(_open_ranges(chained.where("source IS NULL"), by_seeds, least_words), "open-runs")
    in_open_run = F.exists(
        "ranges",
        lambda r: (r[2] == 1) & (r[0] <= F.col("a")[0]) & (r[1] > F.col("a")[0] + SEED_WORDS - least_words),
    )
    singles = chained.where("single").join(ranges, "key").where(in_open_run).select("key", "source", "a", "b")
    more = stage(singles.union(_equal_runs(ranges, docs, least_words)), "further-matches")
    return (
        by_seeds.union(_aligned(more, docs, least_words, least_equal))
        .distinct()
        .select(
            F.col("key").alias(key),
            "start",
            "n_words",
            F.col("source").alias("source_id"),
            "source_start",
            "source_words",
            "equal_words",
        )
    )


def _chained(docs: DataFrame, least_words: int) -> DataFrame:
    """The chains of each document, ``(key, source, single, a, b)`` with the places of their matches.

    ``single`` marks a match that is alone with its source, though the source has the seed before or
    after it as well: that one was matched with another source.
    A further row without a source gives the begins and ends of the document's ``stretches``.
    """
    key_type = docs.schema["key"].dataType.simpleString()

    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for whole in batches:
            # Few texts at a time, which bounds the seeds in memory.
            for batch in (whole.slice(at, 500) for at in range(0, len(whole), 500)):
                found = [seeds(hasher.words(text.as_py())) for text in batch["text"]]
                columns = zip(*((hashes, places, *marks(hashes, places)) for hashes, places in found))
                hashes, places, before, after = map(np.concatenate, columns)
                keys = batch["key"].take(pa.array(np.repeat(np.arange(len(found)), [len(h) for h, _ in found])))
                columns = [keys, *map(pa.array, (hashes.view(np.int64), places.astype(np.int32), before, after))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "seed", "at", "before", "after"])

    schema = f"key {key_type}, seed bigint, at int, before tinyint, after tinyint"
    found = stage(docs.mapInArrow(find_seeds, schema), "passage-seeds")
    first = (
        found.groupBy("seed")
        .agg(F.min(F.struct("key", "at", "before", "after")).alias("first"), F.max("key").alias("last"))
        .where("first.key < last")
        .selectExpr(
            "seed",
            "first.key AS source",
            "first.at AS source_at",
            "first.before AS source_before",
            "first.after AS source_after",
        )
    )
    # Written, so that the join deals out the seeds anew and can split one that is everywhere.
    matches = (
        found.join(stage(first, "first-seeds"), "seed")
        # A seed that its first document repeats is matched there too, but leads to no passage.
        .where("key <> source OR at <> source_at")
        .selectExpr("key", "at", "source", "source_at", "before = source_before OR after = source_after AS goes_on")
    )

    def chain(table: pa.Table) -> pa.Table:
        # Rows that repeat a key and its text repeat the matches.
        key = table["key"][0].as_py()
        matched = sorted(set(zip(*(table[c].to_pylist() for c in ("source", "at", "source_at", "goes_on")))))
        places = np.unique(table["at"])
        rows = []
        for source, of_source in groupby(matched, key=itemgetter(0)):
            if source == key:
                continue
            _, a, b, goes_on = zip(*of_source)
            # Two seeds lie in any passage long enough to count, if not both of this source. In a
            # run of one word they are equal and meet a single place of the source, so the
            # first of them stands for the run.
            found = chains(a, b)
            alone = [[i] for i in apart([c[0] for c in found if len(c) == 1 and goes_on[c[0]]], a, b, least_words)]
            long_enough = [c for c in found if len(c) > 1] + [[i] for i in first_of_repeated(a, b)]
            for single, of_kind in ((False, long_enough), (True, alone)):
                rows += ((source, single, [a[i] for i in c], [b[i] for i in c]) for c in of_kind)
        if whole := stretches(places, least_words):
            rows.append((None, None, *map(list, zip(*whole))))
        sources, single, a, b = zip(*rows) if rows else ((), (), (), ())
        columns = {
            "key": table["key"].combine_chunks()[:1].take(pa.array([0] * len(rows), pa.int64())),
            "source": pa.array(sources, table["source"].type),
            "single": pa.array(single, pa.bool_()),
            "a": pa.array(a, pa.list_(pa.int32())),
            "b": pa.array(b, pa.list_(pa.int32())),
        }
        return pa.table(columns)

    schema = f"key {key_type}, source {key_type}, single boolean, a array<int>, b array<int>"
    return matches.groupBy("key").applyInArrow(chain, schema)


def _aligned(chained: DataFrame, docs: DataFrame, least_words: int, least_equal: float) -> DataFrame:
    """The passages that chains of matches lead to."""
    key_type = docs.schema["key"].dataType.simpleString()
    both = chained.join(docs, "key").join(
        docs.select(F.col("key").alias("source"), F.col("text").alias("source_text")), "source"
    )
    numbers = ["start", "n_words", "source_start", "source_words", "equal_words"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = lru_cache(maxsize=64)(WordHasher().words)
        for batch in batches:
            rows, taken = [], []
            columns = (batch[c].to_pylist() for c in ("text", "source_text", "a", "b"))
            for at, (text, source_text, a, b) in enumerate(zip(*columns)):
                x, y = words(text), words(source_text)
                if a[-1] > len(x) or b[-1] > len(y):
                    continue  # another text of a repeated key
                for start, end, source_start, source_end, equal in aligned(x, y, a, b):
                    sizes = end - start, source_end - source_start
                    if min(sizes) >= least_words and equal >= least_equal * max(sizes):
                        taken.append(at)
                        rows.append((start, sizes[0], source_start, sizes[1], equal))
            keys = [batch[c].take(pa.array(taken, pa.int64())) for c in ("key", "source")]
            values = [pa.array([row[i] for row in rows], pa.int64()) for i in range(len(numbers))]
            yield pa.RecordBatch.from_arrays([*keys, *values], ["key", "source", *numbers])

    schema = f"key {key_type}, source {key_type}, " + ", ".join(f"{name} bigint" for name in numbers)
    return both.mapInArrow(align, schema).distinct()


def open_runs(begins: list[int], ends: list[int], passages: list, least_words: int) -> list[tuple[int, int, bool]]:
    """Where runs of ``least_words`` words begin that lie in the stretches but in no passage.

    Gives ranges of places, and whether a source is sought for these runs. Runs in a passage with
    changes have one already, but another document may have just these runs, so they are still
    there to be found.
    """
    state = np.zeros(max(ends), np.int8)
    for begin, end in zip(begins, ends):
        state[begin : end - least_words + 1] = 2
    for passage in passages or ():
        covered = state[passage["start"] : max(0, passage["end"] - least_words + 1)]
        np.minimum(covered, 0 if passage["exact"] else 1, out=covered)
    edges = np.flatnonzero(np.diff(state, prepend=0, append=0)).tolist()
    return [(begin, end, bool(state[begin] == 2)) for begin, end in zip(edges, edges[1:]) if state[begin]]


def _open_ranges(whole: DataFrame, passages: DataFrame, least_words: int) -> DataFrame:
    """The ``open_runs`` of each document that has any, as ``(key, ranges)``."""
    key_type = passages.schema["key"].dataType.simpleString()
    known = passages.groupBy("key").agg(
        F.collect_set(
            F.struct("start", F.expr("start + n_words AS end"), F.expr("equal_words = n_words AS exact"))
        ).alias("passages")
    )

    def find_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("a", "b", "passages"))
            found = [open_runs(*row, least_words) for row in zip(*columns)]
            ranges = pa.array([[list(map(int, r)) for r in of_text] for of_text in found], pa.list_(pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([batch["key"], ranges], ["key", "ranges"]).filter(pa.array(map(bool, found), pa.bool_()))

    return whole.join(known, "key", "left").mapInArrow(find_open, f"key {key_type}, ranges array<array<int>>")


def _equal_runs(ranges: DataFrame, docs: DataFrame, least_words: int) -> DataFrame:
    """Matches of the open runs of each document with the first that has them, given like chains.

    Runs that follow each other in both documents give one match, and so do those that overlap their
    own repetition, as in a text of one word.
    """
    key_type = docs.schema["key"].dataType.simpleString()

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at, ranges in enumerate(batch["ranges"].to_pylist()):
                hashes = runs(hasher.words(batch["text"][at].as_py()), least_words)
                for begin, end, sought in ranges:
                    part = hashes[begin:end]
                    keys = batch["key"].take(pa.array([at] * len(part), pa.int64()))
                    places = pa.array(np.arange(begin, begin + len(part), dtype=np.int32))
                    columns = [keys, pa.array(part.view(np.int64)), places, pa.array([bool(sought)] * len(part), pa.bool_())]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "run", "at", "sought"])

    found = stage(
        ranges.join(docs, "key").mapInArrow(hash_runs, f"key {key_type}, run bigint, at int, sought boolean"), "run-hashes"
    )
    first = (
        found.groupBy("run")
        .agg(F.min(F.struct("key", "at")).alias("first"), F.max(F.when(F.col("sought"), F.col("key"))).alias("last"))
        .where("first.key < last")
        .select("run", F.col("first.key").alias("source"), F.col("first.at").alias("source_at"))
    )
    repeats = Window.partitionBy("key", "source", "source_at").orderBy("at")
    in_a_row = Window.partitionBy("key", "source", F.expr("at - source_at")).orderBy("at")
    return (
        found.where("sought")
        .join(stage(first, "first-runs"), "run")
        .where("source < key")
        .repartition("key", "source")  # serves both windows
        .withColumn("previous", F.lag("at").over(repeats))
        .where(f"previous IS NULL OR at - previous >= {least_words}")
        .withColumn("previous", F.lag("at").over(in_a_row))
        .where("previous IS NULL OR at - previous > 1")
        .select("key", "source", F.array("at").alias("a"), F.array("source_at").alias("b"))
    )
