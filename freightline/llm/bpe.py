"""Byte-level BPE encoding and decoding of whole text columns.

Encoding is one pass over the texts and two shuffles. Each block of texts is exploded into its
distinct words and, per text, the positions those words take. The distinct words of all blocks
meet by hash, so that each is encoded once in the whole job; their ids return to the blocks,
where the texts are put together again by position. A word appears once per block however
often the texts repeat it, so no word, and no text that many rows share, makes a heavy key.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.llm.words import spelled, words_of

# Where a text is split before its parts are encoded separately: contractions, words, numbers
# and other signs with at most one space before them, and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Characters of text in a block. It bounds a task's memory, as a block is put together whole.
BLOCK_CHARS = 16_000_000

# A row is either some words of a block and their numbers in it (``words``, later ``ids`` and
# the count of these per word) or the texts of a block (``keys``, the count of words per text,
# and in ``numbers`` the word at each position).
_PART = (
    "block bigint, word_group int, words binary, ids binary, "
    "keys array<{key}>, counts binary, numbers binary"
)


@lru_cache(maxsize=2)
def load_ranks(rank_file: str) -> dict[bytes, int]:
    """The vocabulary in a rank file: one base64 token and its id per line."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, without special tokens."""
    return tiktoken.Encoding(
        "byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(rank_file), special_tokens={}
    )


class TextEncoder:
    """Encodes texts within one task, each distinct word once while it is remembered."""

    def __init__(self, rank_file: str, most_words: int = 1_000_000):
        """``most_words`` bounds the words remembered at once, at some 250 bytes each."""
        self.most_words = most_words
        self.encode_text = load_encoding(rank_file).encode_ordinary
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The text's ids as packed little-endian unsigned 32-bit integers."""
        known, words = self.known, words_of(text)
        for word in set(words).difference(known):
            known[word] = np.array(self.encode_text(spelled(word)), "<u4").tobytes()
        ids = b"".join(map(known.__getitem__, words))
        if len(known) > self.most_words:
            known.clear()
        return ids


@lru_cache(maxsize=2)
def text_encoder(rank_file: str) -> TextEncoder:
    """The worker process's encoder, shared by the tasks that it runs one after another."""
    return TextEncoder(rank_file)


def encode(
    docs: DataFrame,
    rank_file: str,
    key: str = "doc_id",
    text: str = "text",
    word_groups: int | None = None,
) -> DataFrame:
    """Token ids of every whole text, as rows ``(key, ids)``.

    ``ids`` holds the ids as packed little-endian unsigned 32-bit integers, which
    ``numpy.frombuffer(ids, "<u4")`` reads. A null or empty text has no ids. Every input row
    gives one row, repeated and null keys included; other columns are ignored.

    ``rank_file`` must be readable under the same path on every machine. ``word_groups`` is
    the number of groups that the distinct words are dealt into (one per shuffle partition).
    """
    spark = docs.sparkSession
    groups = word_groups or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_type = docs.schema[key].dataType.simpleString()
    part, encoded = _PART.format(key=key_type), f"`{key}` {key_type}, ids binary"

    def reassemble(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _reassemble(parts, key)

    return (
        docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
        .mapInArrow(lambda batches: _explode(batches, groups), part)
        .repartition("word_group")
        .mapInArrow(lambda batches: _encode_words(batches, rank_file), part)
        .groupBy("block")
        .applyInArrow(reassemble, encoded)
    )


def decode(encoded: DataFrame, rank_file: str, key: str = "doc_id") -> DataFrame:
    """The bytes that packed token ids stand for, as rows ``(key, decoded)``.

    The table of token bytes has one entry per id of the vocabulary, so each task holds it and
    joins it by id. Null ids decode to no bytes; an id outside the vocabulary is an error.
    """
    columns = encoded.select(key, F.coalesce("ids", F.lit(b"")).alias("ids"))
    schema = f"`{key}` {encoded.schema[key].dataType.simpleString()}, decoded binary"

    def join_token_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {rank: token for token, rank in load_ranks(rank_file).items()}
        for batch in batches:
            texts = [
                b"".join(map(token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                for ids in batch["ids"].to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(texts, pa.binary())], [key, "decoded"])

    return columns.mapInArrow(join_token_bytes, schema)


def _pack(numbers) -> bytes:
    """Compressed 32-bit numbers. Small ones lie apart, and of the others all lowest bytes first,
    because the compressor codes each stretch of bytes by its own frequencies."""
    numbers = np.asarray(numbers, "<u4")
    small = numbers < 256
    large = numbers[~small]
    sizes = np.array([len(numbers), len(large)], "<u4")
    parts = sizes, np.packbits(small), large.view(np.uint8).reshape(-1, 4).T, numbers[small].astype(np.uint8)
    return zstandard.compress(b"".join(part.tobytes() for part in parts), 9)


def _unpack(data: bytes) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(data), np.uint8)
    size, n_large = data[:8].view("<u4").tolist()
    flags, rest = np.split(data[8:], [-(-size // 8)])
    small = np.unpackbits(flags, count=size).astype(bool)
    numbers = np.empty(size, "<u4")
    numbers[~small] = np.ascontiguousarray(rest[: 4 * n_large].reshape(4, -1).T).view("<u4").ravel()
    numbers[small] = rest[4 * n_large :]
    return numbers


def _explode(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as their distinct words and the positions these take."""
    block = TaskContext.get().partitionId() << 32
    numbers: dict[str, int] = {}
    keys, n_words, positions, chars = [], [], [], 0
    schema = None

    def block_rows() -> pa.RecordBatch:
        words, numbers_at = list(numbers), np.concatenate(positions)
        by_count = np.argsort(-np.bincount(numbers_at), kind="stable")
        renumbered = np.empty(len(words), np.int64)  # frequent words get small numbers
        renumbered[by_count] = np.arange(len(words))
        dealt: defaultdict[int, list[int]] = defaultdict(list)
        for number, at in enumerate(by_count.tolist()):
            dealt[zlib.crc32(words[at].encode()) % groups].append(number)
        rows = [
            {
                "block": block,
                "word_group": group,
                "words": zstandard.compress(
                    json.dumps([words[by_count[n]] for n in members], ensure_ascii=False).encode()
                ),
                "numbers": _pack(np.diff(members, prepend=0)),
            }
            for group, members in dealt.items()
        ]
        texts = {
            "block": block,
            "word_group": block % groups,
            "keys": keys,
            "counts": _pack(n_words),
            "numbers": _pack(renumbered[numbers_at]),
        }
        return pa.RecordBatch.from_pylist([*rows, texts], schema)

    for batch in batches:
        schema = schema or pa.schema(
            [
                ("block", pa.int64()),
                ("word_group", pa.int32()),
                ("words", pa.binary()),
                ("ids", pa.binary()),
                ("keys", pa.list_(batch.schema.field("key").type)),
                ("counts", pa.binary()),
                ("numbers", pa.binary()),
            ]
        )
        for key, text in zip(batch["key"].to_pylist(), batch["text"]):
            words = words_of(text.as_py())
            positions.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32))
            keys.append(key)
            n_words.append(len(words))
            chars += len(text.as_py())
            if chars >= BLOCK_CHARS:
                yield block_rows()
                block += 1
                numbers.clear()
                keys, n_words, positions, chars = [], [], [], 0
    if keys:
        yield block_rows()


def _encode_words(batches: Iterator[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    """Replace words by their ids; a word that several blocks share is encoded once."""
    encode_text = load_encoding(rank_file).encode_ordinary
    known: dict[str, list[int]] = {}
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            if row["words"] is not None:
                words = json.loads(zstandard.decompress(row["words"]))
                for word in words:
                    if word not in known:
                        known[word] = encode_text(spelled(word))
                ids = [known[word] for word in words]
                row["words"], row["counts"] = None, _pack([len(i) for i in ids])
                row["ids"] = _pack([i for word_ids in ids for i in word_ids])
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _reassemble(parts: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The texts of one block, from the ids of its words and the positions of these."""
    word_ids: dict[int, bytes] = {}
    texts = None
    for batch in parts:
        for row, keys in zip(batch.drop_columns("keys").to_pylist(), batch["keys"]):
            counts, numbers = _unpack(row["counts"]), _unpack(row["numbers"])
            if row["ids"] is None:
                texts = keys.values, counts, numbers
                continue
            ids = _unpack(row["ids"]).tobytes()
            ends = (np.cumsum(counts, dtype=np.int64) * 4).tolist()
            for number, start, end in zip(np.cumsum(numbers).tolist(), [0, *ends], ends):
                word_ids[number] = ids[start:end]
    keys, n_words, numbers = texts
    ends = np.cumsum(n_words, dtype=np.int64)
    step = 1000
    for at in range(0, len(keys), step):
        encoded = [
            b"".join(map(word_ids.__getitem__, numbers[end - n : end].tolist()))
            for end, n in zip(ends[at : at + step].tolist(), n_words[at : at + step].tolist())
        ]
        yield pa.RecordBatch.from_arrays([keys[at : at + step], pa.array(encoded, pa.binary())], [key, "ids"])
