"""Quality, secrets, toxicity and vector search on small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from freightline.llm import quality, secrets, topk, toxicity
from tests.llm.texts import ODD_TEXTS, documents, prose


def test_quality_measures_and_verdicts(spark):
    good = [(100 + n, f"the {prose(n, 40)} and of {prose(n + 50, 40)} to in.") for n in range(30)]
    bad = [(200 + n, " ".join(word + "%%$$" for word in prose(n, 90).split())) for n in range(10)]
    repeated = (300, "w1 w2 w3 w4 x w1 w2 w3 w4\nsame line\nsame line")
    judged = quality.judged(documents(spark, [*ODD_TEXTS, *good, *bad, repeated])).select("doc.doc_id", "*")
    rows = {row.doc_id: row for row in judged.collect()}
    assert all(rows[key].kept for key, _ in good) and not any(rows[key].kept for key, _ in bad)
    assert (rows[300].n_words, rows[300].n_repeat_words, rows[300].n_dup_lines) == (13, 8, 1)
    assert rows[200].n_symbols == 4 * 90 and rows[200].base_failed is False
    assert all(rows[key].base_failed for key, _ in ODD_TEXTS[:8])
    assert rows[7].n_repeat_words == rows[7].n_words == 10_000
    assert quality.keep_good(documents(spark, ODD_TEXTS).where("false")).count() == 0


def test_secrets_are_found_and_masked(spark):
    # None of these credentials is real; they are made up for the test.
    key = "AKIA" + "Q7" * 8
    rows = [
        (10, f'é {key} and PassWord: "hunter22" but token=abc'),
        (11, "0123456789abcdef" * 2 + " and 0123"),
        (12, "secret = " + "0a1b2c3d" * 4),
        *ODD_TEXTS,
    ]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in
             secrets.found_secrets(documents(spark, rows)).select("doc.doc_id", "spans").collect()}
    assert found[10] == [("access", 2, 22), ("assign", 27, 46)]
    assert found[11] == [("hex", 0, 32)]
    assert found[12] == [("assign", 0, 41), ("hex", 9, 41)]
    assert not any(found[key] for key, _ in ODD_TEXTS)
    masked = {r.doc_id: r.text for r in secrets.redacted(documents(spark, rows)).collect()}
    assert masked[10] == 'é [secret] and [secret]" but token=abc'
    assert masked[12] == "[secret]" and masked[1] is None and masked[8] == ODD_TEXTS[7][1]


def test_random_strings_stand_out(spark):
    source = np.random.default_rng(4)
    alphabet = list(secrets.ALPHABETS[5][1])
    # Random strings made up for the test, and identifiers of the same length.
    random = ["".join(source.choice(alphabet, 40)) for _ in range(60)]
    plain = [f"order_line_items_by_region_and_month_{n:03d}" for n in range(60)]
    docs = documents(spark, [(n, f"see {value} there") for n, value in enumerate([*random, *plain])])
    found = {r.doc_id: len(r.spans) for r in secrets.found_secrets(docs).select("doc.doc_id", "spans").collect()}
    assert sum(found[n] for n in range(60)) >= 50 and sum(found[n] for n in range(60, 120)) == 0


def test_toxicity_on_held_out_texts(spark):
    # "grumbok" and "snarvel" are made-up insults.
    texts = [
        (n, prose(n, 40) + (" grumbok you snarvel" if n % 4 == 0 else "") + prose(n + 1000, 10)) for n in range(400)
    ]
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(200)] + [(5, None)], "doc_id bigint, toxic int")
    docs = documents(spark, [*texts, *((1000 + (key or 0), text) for key, text in ODD_TEXTS)])
    scores = {row.doc_id: row.score for row in toxicity.score(docs, labels).collect()}
    assert all((scores[n] >= 0.7) == (n % 4 == 0) for n in range(200, 400))
    assert all(0 <= score <= 1 for score in scores.values()) and scores[1002] < 0.7
    assert toxicity.score(docs, labels.where("false")).count() == docs.count()
    assert toxicity.score(docs.where("false"), labels).count() == 0


def test_block_max_search_is_exact():
    source = np.random.default_rng(2)
    units = []
    for _ in range(3000):
        terms = source.choice(50, 4, replace=False).tolist()
        weights = source.random(4) + 0.1
        units.append(dict(zip(terms, weights / np.linalg.norm(weights))))
    index = toxicity.BlockMaxIndex([(unit, 0, at) for at, unit in enumerate(units)], 50)
    for query in units[:20]:
        cosines = np.array([sum(w * unit.get(t, 0) for t, w in query.items()) for unit in units])
        assert np.allclose(index.nearest(query, 25)[1], np.sort(cosines)[::-1][:25])


def test_top_matches_with_ties_repeats_and_gaps(spark):
    rows = [(1, [1, 2]), (2, [3, 4]), (3, [3, 4]), (4, [3, 4]), (4, [3, 4]), (5, [9]), (6, None), (None, [1, 1])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").withColumn("score", F.lit("x"))
    found = topk.top_matches(vectors.where("vec_id IN (1, 4)"), vectors, k=3)
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 2, 11), (1, 2, 3, 11), (1, 3, 4, 11), (4, 1, 5, 27), (4, 2, 2, 25), (4, 3, 3, 25),
    ]
    assert topk.top_matches(vectors.where("false"), vectors, k=3).count() == 0
    usable = spark.createDataFrame([([1.0],), ([float("nan")],), ([None],), (None,), ([float("inf")],)], "v array<float>")
    assert [row[0] for row in usable.select(topk.usable("v")).collect()] == [True, False, False, False, False]
