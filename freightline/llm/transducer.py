"""A minimal acyclic transducer from words to token ids, laid out for memory mapping.

Words that begin alike share the way in, words that end alike share the way out, and each
transition emits the ids that are certain once it is taken. The transducer is built from sorted
words in one pass: a state is final as soon as no later word can change it, and equal states are
kept once (Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers").

The layout is a run of arrays without pointers, so a file of it is searched in place: processes
on one machine share its pages, and opening it costs nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from os.path import commonprefix

import numpy as np

# Marks the end of a word; no UTF-8 text has this byte.
END = 0xFF
_END = bytes([END])
# A step is a state's number above the byte that it reads; steps are in rising order.
_PARTS = ("steps", "targets", "emitted", "starts", "ids", "root")


class _State:
    """A state that later words may still change: its transitions, and what it emits at an end."""

    __slots__ = ("labels", "targets", "outputs")

    def __init__(self):
        self.labels: list[int] = []
        self.targets: list[int] = []
        self.outputs: list[tuple[int, ...]] = []

    def add(self, label: int, output: tuple[int, ...]) -> None:
        self.labels.append(label)
        self.targets.append(0)
        self.outputs.append(output)


def build(entries: Iterable[tuple[bytes, tuple[int, ...]]]) -> bytes:
    """The transducer of ``(word, ids)`` entries, which are sorted by word and have no word twice."""
    known: dict[tuple, int] = {}
    path, previous = [_State()], b""

    def settle(depth: int) -> None:
        """Replace the states below ``depth`` by equal ones that are known, or make them known."""
        for at in range(len(path) - 1, depth, -1):
            state = path.pop()
            key = tuple(state.labels), tuple(state.targets), tuple(state.outputs)
            path[at - 1].targets[-1] = known.setdefault(key, len(known))

    for word, ids in entries:
        shared = len(commonprefix([previous, word]))
        settle(shared)
        for depth in range(shared):
            outputs = path[depth].outputs
            common = commonprefix([outputs[-1], ids])
            if rest := outputs[-1][len(common) :]:
                # No longer certain here, so the transitions that follow emit it.
                below = path[depth + 1]
                below.outputs = [rest + output for output in below.outputs]
                outputs[-1] = common
            ids = ids[len(common) :]
        for byte in word[shared:]:
            path[-1].add(byte, ids)
            path.append(_State())
            ids = ()
        path[-1].add(END, ids)
        previous = word
    settle(0)
    root = path[0]
    states = [*known, (root.labels, root.targets, root.outputs)]

    outputs: dict[tuple[int, ...], int] = {(): 0}
    steps = sorted(
        ((number << 8) + label, target, outputs.setdefault(output, len(outputs)))
        for number, state in enumerate(states)
        for label, target, output in zip(*state)
    )
    steps, targets, emitted = zip(*steps) if steps else ((), (), ())
    arrays = {
        "steps": steps,
        "targets": targets,
        "emitted": emitted,
        "starts": np.cumsum([0, *map(len, outputs)]),
        "ids": [i for output in outputs for i in output],
        "root": [len(states) - 1],
    }
    packed = [np.asarray(arrays[name], "<u8").tobytes() for name in _PARTS]
    return b"".join([np.array([len(part) for part in packed], "<u8").tobytes(), *packed])


class Transducer:
    """Looks words up in the bytes that ``build`` made, such as a memory-mapped file of them."""

    def __init__(self, data):
        numbers = np.frombuffer(data, "<u8", len(data) // 8)
        ends = len(_PARTS) + np.cumsum(numbers[: len(_PARTS)] // 8).astype(int)
        parts = dict(zip(_PARTS, np.split(numbers[: ends[-1]], [len(_PARTS), *ends[:-1]])[1:]))
        self._steps, self._targets, self._emitted = parts["steps"], parts["targets"], parts["emitted"]
        self._starts, self._ids, self._root = parts["starts"].astype(np.int64), parts["ids"], parts["root"][0]

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's ids as packed little-endian unsigned 32-bit integers, or None if it is unseen.

        All words take a step at once, so the work of a step is a search of sorted arrays.
        """
        letters = np.frombuffer(b"".join(word + _END for word in words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        begins = np.cumsum(sizes) - sizes
        under_way, state, place = np.arange(len(words)), np.full(len(words), self._root), 0
        found = np.zeros(len(words), bool)
        passed: list[tuple[np.ndarray, np.ndarray]] = [(under_way[:0], under_way[:0])]
        while len(under_way) and len(self._steps):
            wanted = (state << np.uint64(8)) + letters[begins[under_way] + place]
            at = np.minimum(np.searchsorted(self._steps, wanted), len(self._steps) - 1)
            there = self._steps[at] == wanted
            under_way, at, place = under_way[there], at[there], place + 1
            passed.append((under_way, self._emitted[at].astype(np.int64)))
            ended = sizes[under_way] == place
            found[under_way[ended]] = True
            under_way, state = under_way[~ended], self._targets[at[~ended]]

        owners, outputs = map(np.concatenate, zip(*passed))
        order = np.argsort(owners, kind="stable")  # what a word emits stays in order
        owners, outputs = owners[order], outputs[order]
        counts = self._starts[outputs + 1] - self._starts[outputs]
        begin = np.repeat(self._starts[outputs] - (np.cumsum(counts) - counts), counts)
        ids = self._ids[begin + np.arange(len(begin))].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owners, counts, len(words)))).astype(int).tolist()
        return [ids[start:end] if hit else None for hit, start, end in zip(found.tolist(), [0, *ends], ends)]
