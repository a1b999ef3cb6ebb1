"""Exact ranked search for many queries at once, with a sketch of each document as its bound.

Documents are ranked by a sum over the query's terms: the term's rarity times its impact in the
document, which grows with its occurrences there and falls with the document's length. A sketch
folds the impacts of all terms of a document into a fixed number of cells, each of which keeps
the greatest of those hashed to it. A query looks up the cells of its terms, which gives at least
the document's score, and one matrix product does so for many documents and queries. Documents are
then scored exactly in the order of these bounds, until no bound reaches the last score kept.

Every task searches the texts it reads and keeps a short list per query; the lists merge at the
end. So texts are not shuffled, and what is shuffled does not grow with the length of texts.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

CELLS = 4096
# Queries that are searched for together: bounds what a task holds besides its texts.
QUERIES_PER_SEARCH = 1024
# Documents, or distinct terms in them, that are bounded and scored together.
PART_DOCUMENTS, PART_TERMS = 1024, 500_000
# Cells of words that a task remembers; it starts afresh beyond that.
KNOWN_WORDS = 1_000_000

# Impacts and rarities are whole numbers, so scores do not depend on the order of sums.
IMPACT_SCALE, RARITY_SCALE = 1_000_000_000, 1000
# How fast further occurrences of a term add less (of 100), and how much of that goes by length.
SATURATION, LENGTH_PERCENT = 20, 50

# What lies between terms: ASCII characters other than letters and digits. A-Z count as a-z.
_CLEANED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(_CLEANED).split()


def rarity(n_documents: int, n_holding: int) -> int:
    return math.floor(RARITY_SCALE * math.log((2 * n_documents + 2) / (2 * n_holding + 1)))


def length_factor(n_terms: int, n_documents: int, all_terms: int) -> int:
    """100 for a document of mean length, and more for longer ones."""
    return 100 - LENGTH_PERCENT + LENGTH_PERCENT * n_terms * n_documents // all_terms


def impact(occurrences, factor):
    """Takes whole numbers or arrays of them."""
    return IMPACT_SCALE * occurrences // (1000 * occurrences + SATURATION * factor)


def _statistics(docs: DataFrame, vocabulary: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, terms in all of them, and documents that hold each queried term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding: Counter[bytes] = Counter()
        n_documents = n_terms = 0
        for batch in batches:
            for text in batch["text"]:
                terms = terms_of(text.as_py())
                n_documents, n_terms = n_documents + bool(terms), n_terms + len(terms)
                holding.update(vocabulary.intersection(terms))
        rows = [(None, n_documents, n_terms), *((term, n, 0) for term, n in holding.items())]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["term", "documents", "terms"])

    counted = docs.select("text").mapInArrow(count, "term binary, documents bigint, terms bigint")
    totals = counted.groupBy("term").agg(F.sum("documents"), F.sum("terms")).collect()  # a row per queried term
    holding = {term and bytes(term): (n, all_terms) for term, n, all_terms in totals}
    n_documents, n_terms = holding.pop(None, (0, 0))
    return n_documents, n_terms, {term: n for term, (n, _) in holding.items()}


class _Searcher:
    """The best documents for each query among those of one task."""

    def __init__(self, queries: list[dict[bytes, int]], n_documents: int, all_terms: int, k: int):
        """``queries`` give the rarity of each of their terms."""
        self.queries, self.n_documents, self.all_terms, self.k = queries, n_documents, all_terms, k
        self.lookups = np.zeros((CELLS, len(queries)), np.float32)
        for at, query in enumerate(queries):
            for term, weight in query.items():
                self.lookups[crc32(term) % CELLS, at] += weight
        self.cells: dict[bytes, int] = {}
        self.best: list[list[tuple]] = [[] for _ in queries]  # (-score, key), best first

    def sketches(self, documents: list[Counter[bytes]], factors: list[int]) -> np.ndarray:
        """For each document the greatest impact among the terms of each cell."""
        cells, sketches = self.cells, np.zeros((len(documents), CELLS), np.float32)
        for sketch, terms, factor in zip(sketches, documents, factors):
            for term in set(terms).difference(cells):
                cells[term] = crc32(term) % CELLS
            at = np.fromiter(map(cells.__getitem__, terms), np.int64, len(terms))
            np.maximum.at(sketch, at, impact(np.fromiter(terms.values(), np.int64, len(terms)), factor).astype(np.float32))
        if len(cells) > KNOWN_WORDS:
            cells.clear()
        return sketches

    def add(self, keys: list, documents: list[Counter[bytes]]) -> None:
        factors = [length_factor(terms.total(), self.n_documents, self.all_terms) for terms in documents]
        # The margin covers the rounding of the product.
        bounds = (self.sketches(documents, factors) @ self.lookups) * np.float32(1.0001)
        for query, of_query, best in zip(self.queries, bounds.T, self.best):
            scores = [-score for score, _ in best]
            heapq.heapify(scores)
            least = scores[0] if len(scores) == self.k else 1
            at = np.flatnonzero(of_query >= least)
            for document in at[np.argsort(-of_query[at], kind="stable")].tolist():
                if of_query[document] < least:
                    break
                terms, factor = documents[document], factors[document]
                score = sum(query[term] * impact(terms[term], factor) for term in query.keys() & terms.keys())
                if score >= least:
                    best.append((-score, keys[document]))
                    (heapq.heappush if len(scores) < self.k else heapq.heappushpop)(scores, score)
                    least = scores[0] if len(scores) == self.k else 1
            best.sort()
            del best[self.k :]


def _search(docs: DataFrame, queries: dict, k: int, query_type: DataType) -> DataFrame:
    """``(query, key, score)``: each query's ``k`` best documents of every task."""
    names = list(queries)
    n_documents, all_terms, holding = _statistics(docs, set().union(*queries.values()))
    weights = [{term: rarity(n_documents, holding[term]) for term in terms if term in holding} for terms in queries.values()]
    shared = docs.sparkSession.sparkContext.broadcast((names, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = shared.value
        searcher = _Searcher(weights, n_documents, all_terms, k)
        keys, documents, n_terms = [], [], 0
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                if terms := Counter(terms_of(text.as_py())):
                    keys.append(key)
                    documents.append(terms)
                    n_terms += len(terms)
                if len(keys) >= PART_DOCUMENTS or n_terms >= PART_TERMS:
                    searcher.add(keys, documents)
                    keys, documents, n_terms = [], [], 0
        if keys:
            searcher.add(keys, documents)
        if any(searcher.best):
            rows = [(name, key, -score) for name, best in zip(names, searcher.best) for score, key in best]
            kinds = to_arrow_type(query_type), batch["key"].type, pa.int64()
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "key", "score"])

    return docs.mapInArrow(search, _found_schema(docs, query_type))


def _found_schema(docs: DataFrame, query_type: DataType) -> StructType:
    return StructType().add("query", query_type).add("key", docs.schema["key"].dataType).add("score", "long")


def ranked(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    key: str = "doc_id",
    query_key: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Each query's ``k`` best documents, as ``(query_key, rank, key, score)``.

    Terms are made of ASCII letters and digits and of all characters beyond ASCII. Only documents
    that share a term with the query are listed; ``rank`` starts at 1 and equal scores go to the
    smaller key. Null and empty texts have no terms. Rows with a null key take no part. Rows that
    repeat a document's key are ranked each by itself, and rows that repeat a query's key are one
    query with the terms of all. Other columns are ignored. A text column of the same name holds the
    documents and the queries; of the latter any number may be given, and some of them are searched
    for at a time.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key IS NOT NULL AND text IS NOT NULL")
    queries = queries.select(F.col(query_key).alias("query"), F.col(text).alias("text")).where("query IS NOT NULL AND text IS NOT NULL")
    query_type = queries.schema["query"].dataType
    searches = -(-queries.count() // QUERIES_PER_SEARCH)
    found = docs.sparkSession.createDataFrame([], _found_schema(docs, query_type))
    for search in range(searches):
        terms: dict = {}
        for query, query_text in queries.where(F.pmod(F.xxhash64("query"), F.lit(searches)) == search).collect():
            terms.setdefault(query, set()).update(terms_of(query_text))
        if any(terms.values()):
            found = found.union(_search(docs, terms, k, query_type))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    return found.select(F.col("query").alias(query_key), place.alias("rank"), F.col("key").alias(key), "score").where(F.col("rank") <= k)
