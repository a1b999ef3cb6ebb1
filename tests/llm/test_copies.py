"""Near-copies, repeated passages and repeated lines, against brute force on small texts."""

from __future__ import annotations

import random

from freightline.llm import lines, near_copies, passages
from freightline.llm.components import components
from freightline.session import stage
from tests.llm.texts import ODD_TEXTS, documents, prose


def changed(text: str, places: range) -> str:
    words = text.split()
    for place in places:
        words[place] = f"new{place}"
    return " ".join(words)


def test_near_copies_share_the_smallest_id(spark):
    base = prose(5, 200)
    rows = [
        *ODD_TEXTS,
        (40, base),
        (41, base.upper()),  # the same words once A-Z count as a-z
        (42, changed(base, range(0, 60, 20))),
        (43, changed(base, range(0, 200, 6))),
        (44, prose(6, 200)),
        (39, changed(base, range(100, 102))),
    ]
    found = {row.doc_id: row for row in near_copies.near_copies(documents(spark, rows)).collect()}
    assert {key: found[key].component_id for key in (39, 40, 41, 42, 43, 44)} == {
        39: 39, 40: 39, 41: 39, 42: 39, 43: 43, 44: 44,
    }
    assert [found[key].n_shingles for key in (1, 2, 3, 4, 7, 40)] == [0, 0, 0, 1, 1, 196]
    assert all(row.kept == (key is None or key == row.component_id) for key, row in found.items())
    kept = near_copies.without_near_copies(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    assert kept.count() == len(rows) - 3


def test_near_copies_are_found_among_versions_that_look_more_alike(spark, monkeypatch):
    # Each text of the pair has 60 versions that fall just short of being near-copies, while the
    # signatures of the pair agree less than its similarity lets expect.
    one = prose(103, 200)
    other = changed(one, range(20, 180, 32))
    places = random.Random(8)
    versions = []
    for n in range(120):
        words = (one, other)[n % 2].split()
        for part in range(6):
            words[5 + 32 * part + places.randrange(24)] = f"version{n}"
        versions.append(" ".join(words))
    docs = documents(spark, [*enumerate(versions), (1000, one), (1001, other)])
    for most_in_a_part in (near_copies.BUCKET_PART, 7):
        monkeypatch.setattr(near_copies, "BUCKET_PART", most_in_a_part)
        found = {row.doc_id: row.component_id for row in near_copies.near_copies(docs).collect()}
        assert found[1000] == found[1001]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(1, 60)] + [(100, 101)], "a int, b int")
    found = dict(components(links, "a", "b").collect())
    assert found == {**{n: 1 for n in range(2, 61)}, 101: 100}


def test_repeated_passages_are_found_where_they_lie(spark):
    passage = prose(9, 60)
    rows = [
        *ODD_TEXTS,
        (50, f"{prose(10, 90)} {passage} {prose(11, 40)}"),
        (51, f"{prose(12, 20)} {passage}"),
        (52, f"{changed(passage, range(30, 32))} {prose(13, 30)}"),
        (53, " ".join(passage.split()[:30]) + " " + prose(14, 90)),  # too short to count
    ]
    found = passages.repeated_passages(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.start, r.n_words, r.source_id, r.source_start, r.equal_words) for r in found) == [
        (51, 20, 60, 50, 90, 60),
        (52, 0, 60, 50, 90, 58),
    ]


def test_a_second_passage_of_the_same_source_is_found(spark):
    long, short = prose(16, 200), prose(17, 60)
    rows = [(54, f"{long} {prose(18, 100)} {short}"), (55, f"{long} {prose(19, 100)} {short}")]
    found = passages.repeated_passages(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.start, r.n_words, r.source_id, r.source_start) for r in found) == [
        (55, 0, 200, 54, 0),
        (55, 300, 60, 54, 300),
    ]


def test_a_passage_is_found_though_its_parts_stand_in_earlier_texts(spark):
    rows = []
    for n in range(20):
        passage = prose(200 + n, 60).split()
        parts = [passage[:30], passage[30:]] if n % 2 else [passage[:42], passage[18:]]
        texts = [*map(" ".join, parts), *[f"{prose(400 + n, 30)} {' '.join(passage)} {prose(500 + n, n)}"] * 2]
        rows += ((100 * place + n, f"{text} {prose(600 + 100 * place + n, 50)}") for place, text in enumerate(texts))
    found = passages.repeated_passages(documents(spark, rows)).collect()
    ends = {(r.doc_id, r.source_id) for r in found if r.start <= 30 and r.start + r.n_words >= 90}
    assert ends >= {(300 + n, 200 + n) for n in range(20)}


def test_every_equal_run_lies_in_a_passage(spark):
    # Texts cut together from few sentences, so that seeds lead to many places.
    source = random.Random(3)
    for sizes in ((3, 40), (20, 60)):
        parts = [prose(700 + n, source.randint(*sizes)).split() for n in range(12)]
        texts = [sum(source.choices(parts, k=source.randint(1, 7)), prose(800 + n, 5).split()) for n in range(120)]
        found = passages.repeated_passages(documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)]))
        lie = {}
        for row in found.collect():
            lie.setdefault(row.doc_id, []).append((row.start, row.start + row.n_words))
        seen = set()
        for n, text in enumerate(texts):
            runs = [tuple(text[at : at + 50]) for at in range(len(text) - 49)]
            lost = [at for at, run in enumerate(runs) if run in seen and not any(a <= at and at + 50 <= b for a, b in lie.get(n, ()))]
            assert not lost, (n, lost)
            seen.update(runs)


def test_chains_gain_as_much_as_by_brute_force():
    source = random.Random(5)
    for _ in range(200):
        n = source.randint(1, 30)
        a, b = ([source.randrange(200) for _ in range(n)] for _ in "ab")
        carried = {}
        for i in sorted(range(n), key=lambda i: (a[i], -b[i])):
            most = passages.GAP_COST * passages.MOST_GAP
            before = [j for j in carried if a[j] < a[i] and b[j] < b[i]]
            gains = {j: min(carried[j], most) - passages.GAP_COST * (a[i] - a[j] + b[i] - b[j]) / 2 for j in before}
            carried[i] = passages.SEED_GAIN + max([0.0, *gains.values()])
        found = passages.chains(a, b)
        assert sorted(i for chain in found for i in chain) == list(range(n))
        for chain in found:
            for j, i in zip(chain, chain[1:]):
                cost = passages.GAP_COST * (a[i] - a[j] + b[i] - b[j]) / 2
                assert a[j] < a[i] and b[j] < b[i]
                assert passages.SEED_GAIN + min(carried[j], most) - cost == carried[i] > passages.SEED_GAIN


def test_repeated_lines_by_brute_force(spark):
    line = "ten plain words that stand in one line of text"
    rows = [
        *ODD_TEXTS,
        (60, f"{line}\n\nanother line\n{line}"),
        (61, f"new here\nof text line one in stand that words plain ten\n{line} today"),
        (62, f"{line} today and tomorrow\nanother\nline another"),
    ]
    docs = documents(spark, rows)
    found = {row.doc_id: (row.n_lines, row.repeated) for row in lines.repeated_lines(docs).collect()}
    assert {key: found[key] for key in (60, 61, 62)} == {60: (3, [3]), 61: (3, [1, 2]), 62: (3, [2])}
    left = {row.doc_id: row.text for row in lines.without_repeated_lines(docs).collect()}
    assert left[60] == f"{line}\n\nanother line" and left[61] == "new here"
    assert left[1] is None and left[2] == "" and left[None] == "no key here"


def test_lines_said_often_are_stored_once(spark, monkeypatch):
    stored = {}

    def counting_stage(df, purpose):
        written = stage(df, purpose)
        stored[purpose] = written.count()
        return written

    monkeypatch.setattr(lines, "stage", counting_stage)
    docs = documents(spark, [(key, "the same line in every text\nand another one") for key in range(20)])
    assert sum(len(row.repeated) for row in lines.repeated_lines(docs).collect()) == 38
    assert max(stored.values()) == 2


def test_empty_tables(spark):
    none = documents(spark, ODD_TEXTS).where("false")
    assert near_copies.near_copies(none).count() == 0
    assert passages.repeated_passages(none).count() == 0
    assert lines.repeated_lines(none).count() == 0
