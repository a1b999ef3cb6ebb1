"""Packing of tokenized documents into training sequences of fixed capacity.

A document longer than a sequence fills whole sequences with its head; what is left of it, and
every shorter document, is one piece. Pieces are combined by minimum bin slack: the longest
piece left opens a sequence, and a subset-sum search over the lengths still in stock picks the
pieces that fill the rest of it most closely. The search keeps the reachable sums as the bits of
one integer, so a step is a shift and an OR, and it is backtracked into how many pieces of each
length to take. As it works on the stock of lengths, one answer serves as many sequences as the
stock has such combinations.

Only the pieces that no exact combination is left for are cut further. Each task packs its own
rows, so nothing is shuffled and no group of equal documents meets in one place.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.llm.bpe import text_encoder

# Tokens that a task holds before it packs them: bounds its memory at four bytes each.
STOCK_TOKENS = 16_000_000

def closest_fill(stock: Counter[int], lengths: list[int], room: int) -> Counter[int]:
    """How many pieces of each length in ``stock`` fill ``room`` most closely, without excess.

    ``lengths`` names the lengths in stock, longest first.
    """
    sums, steps = 1, []
    for length in lengths[bisect_left(lengths, -room, key=neg) :]:
        for _ in range(min(stock[length], room // length)):
            steps.append((length, sums))
            sums |= sums << length
        if sums >> room & 1:
            break
    total = (sums & ((1 << room + 1) - 1)).bit_length() - 1
    taken: Counter[int] = Counter()
    for length, before in reversed(steps):
        if not before >> total & 1:  # this sum needs the piece of this step
            taken[length] += 1
            total -= length
    return taken


def fill_sequences(lengths: list[int], capacity: int) -> tuple[list[list[int]], list[int]]:
    """Groups of pieces that fill ``capacity`` exactly, and the pieces left, as indices."""
    by_length: defaultdict[int, list[int]] = defaultdict(list)
    for piece, length in enumerate(lengths):
        by_length[length].append(piece)
    stock = Counter({length: len(pieces) for length, pieces in by_length.items()})
    full, left = [], []
    for longest in sorted(by_length, reverse=True):
        in_stock = sorted((length for length, count in stock.items() if count), reverse=True)
        while stock[longest]:
            stock[longest] -= 1
            taken = closest_fill(stock, in_stock, capacity - longest)
            stock[longest] += 1
            taken[longest] += 1
            if sum(length * n for length, n in taken.items()) < capacity:
                left += by_length[longest][: stock[longest]]  # no exact fill is left for these
                stock[longest] = 0
                break
            times = min(stock[length] // n for length, n in taken.items())
            for _ in range(times):
                full.append([by_length[length].pop() for length, n in taken.items() for _ in range(n)])
            for length, n in taken.items():
                stock[length] -= n * times
        del stock[longest]
    return full, left


def pack(
    docs: DataFrame,
    rank_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pieces of the documents' token streams and their places in sequences.

    A document's stream is its text's ids and then ``end_id``; a null text counts as empty.
    Returns one row per piece: ``key``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (packed little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Each token lies in exactly one piece and
    the pieces of a sequence follow one another without a gap. Repeated and null keys are
    packed like others. Other columns are ignored.

    Sequences are full, but for the last few of a task, whose lengths are powers of two.
    """
    key_type = docs.schema[key].dataType.simpleString()
    schema = (
        f"`{key}` {key_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
        "sequence_id bigint, offset bigint"
    )

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, key)
        encoder = text_encoder(rank_file)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            packer.key_type = batch["key"].type
            for doc, text in zip(batch["key"], batch["text"]):
                packer.add(doc.as_py(), encoder.encode(text.as_py()) + end)
                if packer.tokens >= STOCK_TOKENS:
                    yield from packer.flush()
        yield from packer.flush(last=True)

    return docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).mapInArrow(
        pack_task, schema
    )


class _Packer:
    """The pieces one task holds; a piece is (key, its ids, start, length, document's tokens)."""

    def __init__(self, capacity: int, key: str):
        self.capacity, self.key, self.key_type = capacity, key, None
        self.next_sequence = TaskContext.get().partitionId() << 33
        self.pieces: list[tuple] = []
        self.tokens = 0

    def add(self, key, ids: bytes) -> None:
        total = len(ids) // 4
        for start in range(0, total, self.capacity):
            self.pieces.append((key, ids, start, min(self.capacity, total - start), total))
        self.tokens += total

    def flush(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        full, left = fill_sequences([piece[3] for piece in self.pieces], self.capacity)
        sequences = [[self.pieces[i] for i in group] for group in full]
        self.pieces = [self.pieces[i] for i in left]
        self.tokens = sum(piece[3] for piece in self.pieces)
        if last or self.tokens >= STOCK_TOKENS // 2:
            sequences += self._cut_rest()
        for at in range(0, len(sequences), 1000):
            yield self._rows(sequences[at : at + 1000])

    def _cut_rest(self) -> Iterator[list[tuple]]:
        """The pieces left, end to end, cut where a sequence is full or a power of two long."""
        room, sequence = 0, []
        for key, ids, start, length, total in self.pieces:
            while length:
                if not room:
                    room = min(self.capacity, 1 << self.tokens.bit_length() - 1)
                taken = min(room, length)
                sequence.append((key, ids, start, taken, total))
                start, length, room, self.tokens = start + taken, length - taken, room - taken, self.tokens - taken
                if not room:
                    yield sequence
                    sequence = []
        self.pieces = []

    def _rows(self, sequences: list[list[tuple]]) -> pa.RecordBatch:
        rows = []
        for sequence in sequences:
            offset = 0
            for key, ids, start, length, total in sequence:
                piece = ids[4 * start : 4 * (start + length)]
                rows.append((key, start, length, piece, total, self.next_sequence, offset))
                offset += length
            self.next_sequence += 1
        names = [self.key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [self.key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
