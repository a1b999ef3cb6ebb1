"""Toxicity of texts from their nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over the terms that tell toxic examples
from others. A term is a word or the beginning of one, so that forms of a word not seen before
count too, and its repetition in a text gives further terms. The examples lie in an inverted index whose postings are cut into blocks of examples.
Each block keeps the greatest weight that a term has in it, which bounds the similarity of all
its examples at once: blocks are visited by falling bound until none can hold a nearer example, so
the search is exact. The neighbours vote, weighted by similarity, and the score is the share of
toxic examples among those that got a like vote from their own neighbours. The neighbours
themselves are the evidence.

The examples and terms are bounded by parameters, so the index fits in each task. Which share of
texts holds a term is counted over all texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightline.session import stage

MOST_EXAMPLES = 10_000
MOST_TERMS = 4_000
# A telling term is more frequent in toxic examples, and its log-likelihood ratio
# with the label is one that chance gives once in some hundred thousand terms.
LEAST_RATIO, LEAST_ASSOCIATION = 1, 20.0
BEGINNINGS = range(3, 8)
# Occurrences in a text from which a term gives a further term.
REPETITIONS = (1, 2, 4)
NEIGHBOURS = 25
BLOCK = 1024
# Examples whose own votes calibrate the scores.
CALIBRATED_ON = 2_000
# Words whose terms a task remembers; it starts afresh beyond that.
KNOWN_WORDS = 1_000_000

_letters = re.compile(r"[^\W\d_]+")


def terms_of(token: str) -> list[str]:
    """The terms in a stretch of text without white space; beginnings end in a hyphen."""
    terms = []
    for word in _letters.findall(token.lower()):
        terms.append(word)
        terms += (word[:n] + "-" for n in BEGINNINGS if n < len(word))
    return terms


def terms_of_text(text: str) -> list[str]:
    """The terms in a text, each once; a number after a term means at least as many occurrences."""
    counts: Counter[str] = Counter()
    for token, n in Counter(text.split()).items():
        for term in terms_of(token):
            counts[term] += n
    return [f"{term} {least}" for term, n in counts.items() for least in REPETITIONS if n >= least]


class BlockMaxIndex:
    """Unit vectors of labelled examples, searched exactly for the greatest cosines."""

    def __init__(self, examples: list[tuple[dict[int, float], int, int]], n_terms: int):
        """``examples`` are (weights by term, label, id); all of them have a term."""
        self.labels = np.array([label for _, label, _ in examples], np.float64)
        self.ids = [id_ for _, _, id_ in examples]
        n_blocks = -(-len(examples) // BLOCK)
        self.most = np.zeros((n_terms, n_blocks))
        postings: dict[tuple[int, int], tuple[list[int], list[float]]] = {}
        for at, (weights, _, _) in enumerate(examples):
            block = at // BLOCK
            for term, weight in weights.items():
                self.most[term, block] = max(self.most[term, block], weight)
                places, values = postings.setdefault((term, block), ([], []))
                places.append(at % BLOCK)
                values.append(weight)
        self.postings = {key: (np.array(p), np.array(v)) for key, (p, v) in postings.items()}

    def nearest(self, weights: dict[int, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples; ties go to the earlier one."""
        terms = list(weights)
        bounds = np.array([weights[t] for t in terms]) @ self.most[terms]
        places, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            # The margin covers rounding, so that equal examples are never cut off.
            if bounds[block] <= 0 or len(cosines) == k and bounds[block] < cosines[-1] - 1e-9:
                break
            sums = np.zeros(BLOCK)
            for term in terms:
                if posting := self.postings.get((term, int(block))):
                    sums[posting[0]] += posting[1] * weights[term]
            found = np.flatnonzero(sums)
            places, cosines = np.r_[places, block * BLOCK + found], np.r_[cosines, sums[found]]
            best = np.lexsort((places, -cosines.round(9)))[:k]
            places, cosines = places[best], cosines[best]
        return places, cosines


def _association(all_toxic: int, all_other: int) -> Column:
    """Log-likelihood ratio of a term's presence and the label, from the texts that have it."""
    toxic, other, total = F.col("toxic"), F.col("other"), all_toxic + all_other
    present, absent = toxic + other, total - toxic - other

    def cell(n: Column, row: Column, column: int) -> Column:
        return F.when(n > 0, n * F.log(n * total / (row * column))).otherwise(0.0)

    return 2 * (
        cell(toxic, present, all_toxic)
        + cell(other, present, all_other)
        + cell(all_toxic - toxic, absent, all_toxic)
        + cell(all_other - other, absent, all_other)
    )


def telling_terms(examples: DataFrame, most: int = MOST_TERMS) -> list[str]:
    """The terms most associated with toxic examples, from rows ``(text, label)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, other = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                (toxic if label else other).update(terms_of_text(text))
        terms = list(toxic | other)
        counts = ([n[term] for term in terms] for n in (toxic, other))
        columns = [pa.array(terms, pa.string()), *(pa.array(n, pa.int64()) for n in counts)]
        yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "other"])

    totals = {row["label"]: row["count"] for row in examples.groupBy("label").count().collect()}
    all_toxic, all_other = totals.get(1, 0), totals.get(0, 0)
    if not all_toxic or not all_other:
        return []
    terms = (
        examples.mapInArrow(count, "term string, toxic bigint, other bigint")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where(F.col("toxic") * all_other >= LEAST_RATIO * F.col("other") * all_toxic)
        .withColumn("association", _association(all_toxic, all_other))
        .where(F.col("association") >= LEAST_ASSOCIATION)
        .orderBy(F.desc("association"), "term")
        .limit(most)
    )
    return [row["term"] for row in terms.collect()]


def with_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``docs`` with ``text`` replaced by ``terms``, the numbers of those terms it has."""
    steps: dict[str, list[tuple[int, int]]] = {}
    for number, term in enumerate(terms):
        name, least = term.split(" ")
        steps.setdefault(name, []).append((int(least), number))
    others = [field for field in docs.schema.fields if field.name != "text"]
    schema = T.StructType([*others, T.StructField("terms", T.ArrayType(T.IntegerType()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                tokens = text.split()
                for token in set(tokens).difference(known):
                    known[token] = tuple(t for t in terms_of(token) if t in steps)
                counts = Counter(chain.from_iterable(map(known.__getitem__, tokens)))
                found.append(sorted(at for t, n in counts.items() for least, at in steps[t] if n >= least))
                if len(known) > KNOWN_WORDS:
                    known.clear()
            columns = [batch[field.name] for field in others]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(pa.int32()))], schema.names)

    return docs.mapInArrow(find, schema)


class Voter:
    """Scores texts by their terms: votes of the nearest examples, calibrated on the examples."""

    def __init__(self, examples: list[tuple[list[int], int, int]], rarity: np.ndarray):
        """``examples`` are (terms, label, id); ``rarity`` is the weight of each term."""
        self.rarity = rarity
        share = (sum(label for _, label, _ in examples) + 0.5) / (len(examples) + 1)
        bare = [label for terms, label, _ in examples if not terms]
        self.without_terms = (sum(bare) + share) / (len(bare) + 1)
        # Examples with like terms lie in one block, which keeps the bounds of the blocks close.
        rest = [(self._unit(terms), label, id_) for terms, label, id_ in sorted(examples) if terms]
        self.index = BlockMaxIndex(rest, len(rarity))
        asked = range(0, len(rest), max(1, len(rest) // CALIBRATED_ON))
        votes = [self._vote(rest[at][0], without=at) for at in asked]
        self.votes, self.shares = rising_shares(votes, [rest[at][1] for at in asked])

    def _unit(self, terms: list[int]) -> dict[int, float]:
        length = math.sqrt(sum(self.rarity[term] ** 2 for term in terms))
        return {term: self.rarity[term] / length for term in terms}

    def _nearest(self, unit: dict[int, float], without: int) -> tuple[np.ndarray, np.ndarray]:
        places, cosines = self.index.nearest(unit, NEIGHBOURS + (without >= 0))
        others = places != without
        return places[others][:NEIGHBOURS], cosines[others][:NEIGHBOURS]

    def _vote(self, unit: dict[int, float], without: int = -1) -> float:
        places, cosines = self._nearest(unit, without)
        return float(cosines @ self.index.labels[places] / cosines.sum()) if len(places) else 0.0

    def score(self, terms: list[int]) -> tuple[float, list]:
        """The score of a text and the ids of its three nearest examples."""
        if not terms:
            return self.without_terms, []
        unit = self._unit(terms)
        places, _ = self._nearest(unit, without=-1)
        score = np.interp(self._vote(unit), self.votes, self.shares) if len(self.votes) else self.without_terms
        return float(score), [self.index.ids[place] for place in places[:3]]


def rising_shares(votes: list[float], labels: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Mean votes and shares of toxic examples in groups of like votes, shares never falling.

    Neighbouring groups whose shares fall are merged, which is isotonic regression.
    """
    order = np.argsort(votes, kind="stable")
    groups: list[tuple[float, float, int]] = []  # sums of votes and labels, and the size
    for part in np.array_split(order, max(1, min(40, len(order) // 5))):
        if len(part):
            groups.append((sum(votes[i] for i in part), sum(labels[i] for i in part), len(part)))
        while len(groups) > 1 and groups[-2][1] / groups[-2][2] >= groups[-1][1] / groups[-1][2]:
            last = groups.pop()
            groups[-1] = tuple(map(sum, zip(groups[-1], last)))
    return np.array([v / n for v, _, n in groups]), np.array([(t + 0.1) / (n + 0.2) for _, t, n in groups])


def score(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    most_examples: int = MOST_EXAMPLES,
) -> DataFrame:
    """Each text's ``score`` between 0 and 1 and its ``evidence``, as ``(key, score, evidence)``.

    ``labels`` gives the labels (0 or 1) to learn from by ``key``; nulls are left out, and of
    several for a key one is taken. Up to ``most_examples`` of these documents, chosen by a hash of
    their keys, serve as examples; of equal texts the one with the smallest key. ``evidence`` has the keys of the nearest
    three. A text without any telling term, such as a null or empty one, has no neighbours
    and gets the share of toxic examples among those without such terms. Every input row gives one
    row, and only the text decides its score.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    sample = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(most_examples)
    )
    examples = stage(
        texts.join(F.broadcast(sample), "key")
        .groupBy("text")
        .agg(F.min(F.struct("key", "label")).alias("first"))
        .select("first.*", "text"),
        "toxicity-examples",
    )
    terms = telling_terms(examples)
    found = stage(with_terms(texts, terms), "toxicity-terms")

    n_texts = found.count()
    holding = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    rarity = np.array([math.log((2 + n_texts) / (1 + holding.get(term, 0))) for term in range(len(terms))])
    labelled = with_terms(examples, terms).orderBy("key").collect()
    voter = docs.sparkSession.sparkContext.broadcast(
        Voter([(row["terms"], row["label"], row["key"]) for row in labelled], rarity)
    )

    key_type = docs.schema[key].dataType
    schema = T.StructType(
        [
            T.StructField(key, key_type),
            T.StructField("score", T.DoubleType()),
            T.StructField("evidence", T.ArrayType(key_type)),
        ]
    )

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_terms = lru_cache(maxsize=100_000)(voter.value.score)
        for batch in batches:
            scores, evidence = zip(*(score_terms(tuple(terms)) for terms in batch["terms"].to_pylist()))
            columns = [batch["key"], pa.array(scores), pa.array(evidence, pa.list_(batch["key"].type))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return found.mapInArrow(vote, schema)
