"""Ranked search and importance resampling against plain versions that look at every document."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from freightline.llm import importance, jobs, lexical_search
from tests.llm.texts import ODD_TEXTS, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text)


def ranked_plainly(docs, queries, k):
    terms = [(key, Counter(TERM.findall(lowered(text or "")))) for key, text in docs if key is not None]
    n_documents, all_terms = sum(bool(t) for _, t in terms), sum(t.total() for _, t in terms)
    holding = Counter(term for _, own in terms for term in own)
    for query, text in queries:
        scored = []
        for key, own in terms:
            if own:
                m = 50 + 50 * own.total() * n_documents // all_terms
                score = sum(
                    math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[t] + 1)))
                    * (10**9 * own[t] // (1000 * own[t] + 20 * m))
                    for t in set(TERM.findall(lowered(text or "")))
                    if t in own
                )
                scored += [(-score, key)] * (score > 0)
        yield from ((query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k], 1))


def queries_frame(spark, rows):
    return spark.createDataFrame([(key, text, 0) for key, text in rows], "item_id bigint, text string, doc_id int")


@pytest.mark.parametrize("cells, documents_at_once", [(lexical_search.CELLS, 1024), (16, 7)])
def test_search_ranks_as_scoring_every_document_does(spark, monkeypatch, cells, documents_at_once):
    monkeypatch.setattr(lexical_search, "CELLS", cells)  # few cells: bounds far above the scores
    monkeypatch.setattr(lexical_search, "PART_DOCUMENTS", documents_at_once)
    texts = [" ".join(prose(n % 40, 30).split()[: 5 + n % 23]) for n in range(300)]
    rows = [*ODD_TEXTS, *enumerate(texts, 100), (500, "ÉTÉ été Ete ete_x"), (501, "été")]
    queries = [(1, prose(3, 30)), (2, "ÉTÉ ete X x"), (3, None), (4, "..."), (5, "neverseen"), (6, prose(5, 12).upper())]
    found = lexical_search.ranked(documents(spark, rows), queries_frame(spark, queries), k=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(ranked_plainly(rows, queries, 10))


def test_queries_are_searched_for_in_several_turns(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_PER_SEARCH", 2)
    rows = [(n, prose(n, 20)) for n in range(30)]
    queries = [(n, prose(n, 8)) for n in range(7)]
    found = lexical_search.ranked(documents(spark, rows), queries_frame(spark, [*queries, queries[0], (None, "a")]), k=3)
    assert sorted(map(tuple, found.collect())) == sorted(ranked_plainly(rows, queries, 3))


def test_search_job_on_the_given_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    want = ranked_plainly(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), 50)
    assert sorted(map(tuple, jobs.ranked_documents(spark, folder).collect())) == sorted(want)


def drawn_plainly(docs, target, percent=5, least_words=20):
    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text or ""))
        runs = [" ".join(words[at : at + n]) for n in (1, 2, 3) for at in range(len(words) - n + 1)]
        return len(words), Counter(zlib.crc32(run.encode()) % 10_000 for run in runs)

    own = [(key, *buckets(text)) for key, text in docs]
    s, t = sum((b for _, _, b in own), Counter()), sum((buckets(text)[1] for text in target), Counter())
    rows = []
    for key, n_words, runs in own:
        weight = sum(
            n * math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
            for b, n in runs.items()
        )
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        score = None if key is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([key, runs.total(), weight, score, None, n_words])
    able = sorted((row for row in rows if row[5] >= least_words and row[0] is not None), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return [tuple(row[:5]) for row in rows]


def by_key(rows):
    return sorted(map(tuple, rows), key=repr)


def test_draw_equals_a_plain_one(spark):
    rows = [*ODD_TEXTS, *((n, prose(n % 70, 15 + n % 11)) for n in range(100, 300)), (300, "Ünï ünï A_b a-b")]
    target = [prose(3, 40), None, "", "a b"]
    docs = documents(spark, rows)
    found = importance.importance(docs, queries_frame(spark, enumerate(target)), percent=20)
    assert by_key(found.collect()) == by_key(drawn_plainly(rows, target, 20))
    assert found.where("rank is not null").count() > 10
    kept = importance.resampled(docs, queries_frame(spark, enumerate(target)), percent=20)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {row.doc_id for row in found.where("rank is not null").collect()}


def test_draw_job_on_the_given_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    want = drawn_plainly(docs.select("doc_id", "text").collect(), [row.text for row in items.collect()])
    found = jobs.importance_draw(spark, folder)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert by_key(found.collect()) == by_key(want)


def test_empty_tables(spark):
    some, none = documents(spark, [(1, "a b c")]), documents(spark, ODD_TEXTS).where("false")
    items = queries_frame(spark, [(1, "a")])
    assert lexical_search.ranked(none, items).count() == 0
    assert lexical_search.ranked(some, items.where("false")).count() == 0
    assert importance.importance(none, items).count() == 0
    assert importance.importance(some, items.where("false")).count() == 1
