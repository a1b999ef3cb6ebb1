"""Byte-level BPE encoding and decoding with a lexicon of the corpus's frequent words.

Three passes, and no text is shuffled. The words of all texts are counted. The frequent ones are
encoded and compiled into a transducer, one small file in the shared folder. Then every task
maps that file into memory and finds most of its words there; the rest are merged on the spot by
the vocabulary's rules. So the lexicon's size changes how long encoding takes and never its result.
"""

from __future__ import annotations

import json
import mmap
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.llm.bpe import SPLIT_PATTERN
from freightline.llm.transducer import Transducer, build
from freightline.llm.words import spelled, words_of
from freightline.session import new_run_dir, stage

# Words in the lexicon, and the longest that enter it, in characters.
MOST_WORDS = 1 << 17
LONGEST_WORD = 40
# Distinct words that a task holds at once while counting; it starts afresh beyond that.
KNOWN_WORDS = 300_000
# Characters of text that are encoded together.
PART_CHARS = 2_000_000


class Vocabulary:
    """A byte-level BPE vocabulary as the tokenizers library stores it in a JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        byte_of = _bytes_by_character()
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items()}
        merged = [ranks[bytes(map(byte_of.__getitem__, one + other))] for one, other in model["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError(f"{path}: the ids do not follow the order of the merges")
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.special = {token: np.array([i], "<u4").tobytes() for token, i in special.items()}
        self.merge = tiktoken.Encoding("lexicon", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.token_bytes = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in special.items()}


def _bytes_by_character() -> dict[str, int]:
    """Which byte each character of a stored token stands for: printable Latin-1 characters for
    themselves, and those from U+0100 on for the other bytes in their order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + n): byte for n, byte in enumerate(others)}


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word of up to ``LONGEST_WORD`` characters stands in the texts, as ``(word, n)``.

    A word has the space before it, if there is one. Words that occur once are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            words = [word for word in counts if len(word) <= LONGEST_WORD]
            columns = [pa.array(map(spelled, words), pa.string()), pa.array(map(counts.__getitem__, words), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text.as_py()))
                if len(counts) > KNOWN_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    texts = docs.select(F.col(text).alias("text")).where("text <> ''")
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")


def compile_lexicon(docs: DataFrame, vocabulary_file: str, text: str = "text", most_words: int = MOST_WORDS) -> str:
    """Compile the most frequent words of the texts and return the transducer's file.

    The least count for a word to enter is the smallest power of two that keeps to ``most_words``.
    So one task compiles a bounded number of words, however large the corpus is.
    """
    counts = stage(word_counts(docs, text), "lexicon-words")
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).alias("power")).count().collect())  # 63 at most
    power, words = max(sizes, default=0) + 1, 0
    while power > 1 and words + sizes.get(power - 1, 0) <= most_words:
        power -= 1
        words += sizes.get(power, 0)

    def compile_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge = load_vocabulary(vocabulary_file).merge
        entries = ((word, tuple(merge(word))) for batch in batches for word in batch["word"].to_pylist())
        compiled = build((word.encode(), ids) for word, ids in entries)
        yield pa.RecordBatch.from_arrays([pa.array([compiled], pa.binary())], ["lexicon"])

    spark = docs.sparkSession
    # The empty word makes a lexicon of a corpus without words, too.
    frequent = counts.where(F.col("n") >= 1 << power).select("word").union(spark.range(1).select(F.lit("")))
    frequent = frequent.repartition(1).sortWithinPartitions("word")
    path = new_run_dir(spark, "lexicon")
    # A text file is the bytes of its rows, so this one is the transducer and a line feed.
    frequent.mapInArrow(compile_words, "lexicon binary").select(F.col("lexicon").cast("string")).write.text(path)
    return spark.read.format("binaryFile").load(path).select("path").first()["path"]


def _mapped(name: str) -> Transducer:
    with open(SparkFiles.get(name), "rb") as file:
        return Transducer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))


class _Encoder:
    """Encodes texts within one worker process, with the lexicon ``name`` that Spark has sent it."""

    def __init__(self, name: str, vocabulary_file: str):
        self.vocabulary, self.lexicon = load_vocabulary(vocabulary_file), _mapped(name)
        # Its name in a text is kept as a part of its own.
        names = "|".join(map(re.escape, self.vocabulary.special))
        self._split = re.compile(f"({names})").split if names else lambda text: [text]
        self.known: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> list[str]:
        """Note the ids of words: those in the lexicon, and what the others merge to. Returns the others."""
        merged = []
        new = list(words.difference(self.known))
        texts = list(map(spelled, new))
        for word, text, ids in zip(new, texts, self.lexicon.find([text.encode() for text in texts])):
            if ids is None:
                merged.append(word)
                ids = array("I", self.vocabulary.merge(text)).tobytes()
            self.known[word] = ids
        return merged

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as packed little-endian unsigned 32-bit integers."""
        special = self.vocabulary.special
        # A special token is no part of a word: the texts on either side are encoded by themselves.
        parts = [[part if part in special else words_of(part) for part in self._split(text)] for text in texts]
        merged = self.learn({word for own in parts for part in own if isinstance(part, list) for word in part})
        ids = self.known.__getitem__
        encoded = [
            b"".join(b"".join(map(ids, part)) if isinstance(part, list) else special[part] for part in own)
            for own in parts
        ]
        for word in merged:  # rare words seldom return, and only the lexicon's are of a bounded number
            del self.known[word]
        return encoded


@lru_cache(maxsize=1)
def _encoder(name: str, vocabulary_file: str) -> _Encoder:
    return _Encoder(name, vocabulary_file)


def encode(docs: DataFrame, vocabulary_file: str, lexicon: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, as rows ``(key, ids)`` with ``ids`` an array of integers.

    ``lexicon`` is a file from ``compile_lexicon`` with the same vocabulary. The name of a special
    token in a text gives that token. A null or empty text has no ids. Every input row gives one
    row, repeated and null keys included; other columns are ignored. ``vocabulary_file`` must be
    readable under the same path on every machine.
    """
    spark: SparkSession = docs.sparkSession
    spark.sparkContext.addFile(lexicon)
    name = lexicon.rpartition("/")[2]

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name, vocabulary_file)
        for batch in batches:
            texts, start, chars = batch["text"].to_pylist(), 0, 0
            for end, one in enumerate(texts, 1):
                chars += len(one)
                if chars >= PART_CHARS or end == len(texts):
                    ids = encoder.encode(texts[start:end])
                    offsets = np.cumsum([0, *(len(i) // 4 for i in ids)])
                    values = np.frombuffer(b"".join(ids), "<i4")
                    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
                    yield pa.RecordBatch.from_arrays([batch["key"].slice(start, end - start), lists], [key, "ids"])
                    start, chars = end, 0

    key_type = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    return texts.mapInArrow(encode_texts, f"`{key}` {key_type}, ids array<int>")


def decode(encoded: DataFrame, vocabulary_file: str, key: str = "doc_id") -> DataFrame:
    """The texts that token ids stand for, as rows ``(key, decoded)``, special tokens included.

    Bytes that are no UTF-8, which ids of a cut text can give, become U+FFFD. Null ids give an
    empty text; an id outside the vocabulary is an error.
    """
    schema = f"`{key}` {encoded.schema[key].dataType.simpleString()}, decoded string"

    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = load_vocabulary(vocabulary_file).token_bytes
        for batch in batches:
            texts = (
                b"".join(map(token_bytes.__getitem__, ids.values.to_numpy().tolist())).decode(errors="replace")
                for ids in batch["ids"]
            )
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(texts, pa.string())], [key, "decoded"])

    return encoded.select(key, F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(decode_ids, schema)
