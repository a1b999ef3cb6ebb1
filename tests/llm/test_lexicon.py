"""The word transducer, and encoding with it against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from freightline.llm import jobs, lexicon_bpe
from freightline.llm.transducer import Transducer, build
from tests.llm.texts import ODD_TEXTS, documents, prose, tokenizer_file

VOCABULARY = tokenizer_file("byte_bpe_50k.json")


def test_transducer_gives_the_ids_of_its_words_only():
    source = random.Random(4)
    words = {bytes(source.choices(b"abc", k=source.randint(0, 7))) for _ in range(400)}
    entries = [(word, tuple(source.choices(range(3), k=source.randint(0, 4)))) for word in sorted(words)]
    found = Transducer(build(entries) + b"\n").find([word for word, _ in entries])
    assert found == [np.array(ids, "<u4").tobytes() for _, ids in entries]
    others = [word + b"c" for word in words if word + b"c" not in words] + [b"d", "é".encode()]
    assert set(Transducer(build(entries)).find(others)) == {None}


def test_transducer_shares_beginnings_and_ends():
    one_end = build([(b + b"ending", (n,)) for n, b in enumerate([b"a", b"b", b"c"])])
    assert len(one_end) < 1.5 * len(build([(b"aending", (0,))]))
    assert Transducer(build([])).find([b"", b"a"]) == [None, None]


@pytest.mark.parametrize("most_words", [lexicon_bpe.MOST_WORDS, 5, 0])
def test_ids_equal_those_of_the_tokenizers_library(spark, most_words):
    special = "two  <|endoftext|> ends<|endoftext|><|endoftext|>\n here"
    rows = [*ODD_TEXTS, (20, prose(1, 300)), (21, prose(1, 300)), (22, special), (23, "\x00\x85  a\r\n")]
    docs = documents(spark, rows)
    lexicon = lexicon_bpe.compile_lexicon(docs, VOCABULARY, most_words=most_words)
    encoded = lexicon_bpe.encode(docs, VOCABULARY, lexicon)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = sorted((key or 0, tokenizer.encode(text or "", add_special_tokens=False).ids) for key, text in rows)
    assert sorted((row.doc_id or 0, row.ids) for row in encoded.collect()) == want
    texts = sorted((row.doc_id or 0, row.decoded) for row in lexicon_bpe.decode(encoded, VOCABULARY).collect())
    assert texts == sorted((key or 0, text or "") for key, text in rows)


def test_cut_ids_and_empty_tables(spark):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    ids = tokenizer.encode("東", add_special_tokens=False).ids[:1]
    cut = spark.createDataFrame([(1, ids), (2, None)], "doc_id bigint, ids array<int>")
    decoded = {row.doc_id: row.decoded for row in lexicon_bpe.decode(cut, VOCABULARY).collect()}
    assert decoded == {1: tokenizer.decode(ids, skip_special_tokens=False), 2: ""}
    none = documents(spark, ODD_TEXTS).where("false")
    assert lexicon_bpe.encode(none, VOCABULARY, lexicon_bpe.compile_lexicon(none, VOCABULARY)).count() == 0


def test_round_trip_job_digests_ids_and_texts(spark, data_root):
    import hashlib

    tokenizer = Tokenizer.from_file(VOCABULARY)
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    got = {row.doc_id: tuple(row)[1:] for row in jobs.lexicon_round_trip(spark, f"{data_root}/sf0.001").collect()}
    assert len(got) == len(docs)
    for key, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        listed = ",".join(map(str, ids)).encode()
        assert got[key] == (len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
