"""Words of many texts at once, as arrays of hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return. Hashes
depend on the word alone, so that tasks on different machines agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled together up to so many bytes; a longer text is handled alone.
CHUNK_BYTES = 1 << 21
#: Bytes hashed at once, which bounds the memory that a long text takes.
PIECE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[list(b" \t\n\v\f\r")] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that lets every bit depend on all."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as many as were asked for so far."""

    def __init__(self, base: int):
        self.bases, self.tables = (base, pow(base, -1, 1 << 64)), (np.ones(1, np.uint64),) * 2

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = max(n, 2 * len(self.tables[0]))
            self.tables = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)])) for b in self.bases)
        return self.tables


BYTE_POWERS, WORD_POWERS = Powers(0xD6E8FEB86659FD93), Powers(0xA0761D6478BD642F)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """Hashes of the spans [start, end) of ``values``, each independent of where it stands."""
    up, down = powers.upto(len(values) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)])])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``."""
    inside = np.concatenate([[False], ~SPACE[np.frombuffer(data, np.uint8)], [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return turns[::2], turns[1::2]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in ``data``, and where it starts."""
    hashes, places, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = at + PIECE_BYTES
        while end < len(data) and not SPACE[data[end]]:
            end += 1
        piece = data[at:end]
        starts, ends = word_spans(piece)
        hashes.append(span_hashes(BYTE[np.frombuffer(piece, np.uint8)], starts, ends, BYTE_POWERS))
        places.append(starts + at)
        at = end
    return np.concatenate(hashes), np.concatenate(places)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` consecutive words."""
    starts = np.arange(max(len(hashes) - length + 1, 0))
    return span_hashes(hashes, starts, starts + length, WORD_POWERS)


def text_chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of ``batch`` of some megabytes of text each, with their texts in UTF-8; NULL has no words, like ''."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0))
    groups = np.cumsum(sizes) // CHUNK_BYTES
    edges = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            part = batch.slice(a, b - a)
            yield part, [t or b"" for t in part[column].cast(pa.binary()).to_pylist()]


def by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[int, pa.RecordBatch | None]]:
    """Rows sorted by ``key``, in stretches of one value; after the last stretch of a value, that value and None."""
    last = None
    for batch in batches:
        values = np.asarray(batch[key])
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                if last is not None and last != values[a]:
                    yield int(last), None
                last = values[a]
                yield int(last), batch.slice(a, b - a)
    if last is not None:
        yield int(last), None
