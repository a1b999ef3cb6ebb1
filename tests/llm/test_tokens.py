"""Encoding, packing and counting tokens, against the tokenizer libraries and by round trips."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from freightline.llm import bpe, packing, token_files
from tests.llm.texts import ODD_TEXTS, documents, prose, tokenizer_file

RANKS = "byte_bpe_50k.tiktoken"


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    rows = [*ODD_TEXTS, (20, prose(1, 300)), (21, prose(1, 300))]
    ranks = tokenizer_file(RANKS)
    encoded = bpe.encode(documents(spark, rows), ranks)
    encoding = bpe.load_encoding(ranks)
    got = Counter((row.doc_id, tuple(ids_of(row.ids))) for row in encoded.collect())
    assert got == Counter((key, tuple(encoding.encode_ordinary(text or ""))) for key, text in rows)
    decoded = Counter((row.doc_id, bytes(row.decoded)) for row in bpe.decode(encoded, ranks).collect())
    assert decoded == Counter((key, (text or "").encode()) for key, text in rows)


def test_empty_tables_give_empty_results(spark):
    ranks, none = tokenizer_file(RANKS), documents(spark, ODD_TEXTS).where("false")
    assert bpe.decode(bpe.encode(none, ranks), ranks).count() == 0
    assert packing.pack(none, ranks).count() == 0


def test_packed_pieces_hold_every_token_once_without_padding(spark):
    rows = [*ODD_TEXTS[:8], *((100 + n, prose(n, 7 * n)) for n in range(120))]
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(documents(spark, rows), tokenizer_file(RANKS), capacity=256).toPandas()
    for key, text in rows:
        own = pieces[pieces.doc_id == key].sort_values("start")
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [i for packed in own.ids for i in ids_of(packed)] == ids
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
        assert set(own.doc_tokens) == {len(ids)}
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        filled = int(sequence.length.sum())
        assert filled <= 256 and filled & (filled - 1) == 0


def test_closest_fill_is_the_best_subset_sum():
    stock = Counter({7: 2, 5: 3, 3: 1})
    sums = {7 * a + 5 * b + 3 * c for a in range(3) for b in range(4) for c in range(2)}
    for room in range(1, 33):
        taken = packing.closest_fill(stock, [7, 5, 3], room)
        assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= room)
        assert all(n <= stock[length] for length, n in taken.items())


def test_documents_run_on_across_blocks_and_files(spark, scratch):
    # Two files of one stream: documents of 3, 0 and 5 tokens, the last across both, and a rest.
    files = [7, 7, 7, 9, 9, 7, 7], [7, 7, 7, 9, 7]
    for number, ids in enumerate(files):
        with open(f"{scratch}/part-{number}.bin", "wb") as out:
            out.write(np.array(ids, "<u2").tobytes())
    for block_ids in (2, 3, 100):
        found = token_files.document_tokens(spark, scratch, separator_id=9, block_ids=block_ids)
        rows = sorted((row.start, row.n_tokens, row.ended) for row in found.collect())
        assert rows == [(0, 3, True), (4, 0, True), (5, 5, True), (11, 1, False)]


def test_the_scan_over_blocks_carries_no_documents(spark, scratch):
    with open(f"{scratch}/part-0.bin", "wb") as out:
        out.write(np.array([7, 9, 7, 9], "<u2").tobytes())
    found = token_files.document_tokens(spark, scratch, separator_id=9)
    nodes, scanned = [found._jdf.queryExecution().optimizedPlan()], []
    while nodes:
        node = nodes.pop()
        children = [node.children().apply(at) for at in range(node.children().size())]
        scanned += [child.output().mkString(" ") for child in children if node.nodeName() == "Window"]
        nodes += children
    assert scanned and not any("begins#" in columns or "ends#" in columns for columns in scanned)


def test_token_files_are_read_in_parts(spark, scratch):
    # Made-up ids. The first file begins with the bytes of a byte order mark; each file is longer than
    # what Spark may read into one row here.
    draw = np.random.default_rng(5)
    files = [np.array([0xBBEF, 0x0ABF, *draw.integers(0, 40, 900)]), draw.integers(0, 3000, 700), draw.integers(0, 2, 800)]
    settings = {"spark.sql.sources.binaryFile.maxLength": "1000", "spark.sql.files.maxPartitionBytes": "301"}
    old = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for id_bytes in (2, 4):
            folder = f"{scratch}/{id_bytes}"
            os.mkdir(folder)
            for number, ids in enumerate(files):
                ids.astype(f"<u{id_bytes}").tofile(f"{folder}/part-{number}.bin")
            stream = np.concatenate(files)
            for separator in (0, 1, 10, 17):
                ends = np.flatnonzero(stream == separator).tolist()
                begins = [0, *(end + 1 for end in ends)]
                expected = [(b, e - b, True) for b, e in zip(begins, ends)]
                expected += [(b, len(stream) - b, False) for b in begins[-1:] if b < len(stream)]
                found = token_files.document_tokens(spark, folder, separator, id_bytes, block_ids=50)
                assert sorted((r.start, r.n_tokens, r.ended) for r in found.collect()) == expected
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
