"""Pack tokenised documents into context windows of several sizes with next to no padding.

1. What fills longest windows on its own is cut off; the rest of each document goes to the tier of the smallest context
   that holds it.
2. Tier by tier, from the longest, each document opens a window of its tier. The gap is filled with the longest shorter
   documents that fit, and finally with the beginning of one that doesn't.
3. Documents of the shortest tier are only fillers; what is left of them shares longest windows.
4. Windows packed together are dealt to step groups such that each group costs about the same.

A task packs what it has read of its partition in rounds of bounded size, so no document is shuffled and none waits for
more than one round. Its last, partly filled window is cut into windows of powers of two instead of being padded.

Defined cases: NULL and empty texts are one end-of-text id; repeated rows are packed each; an empty table gives no
windows; columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cinelake.llm.word_ids import ID, WordIds
from cinelake.llm.words import text_chunks

TIERS = (2048, 1024, 512)
#: Windows of the longest tier may leave so many places empty, rather than cut a document for them.
SLACK = 15
#: Ids that are packed in one round.
ROUND = 1_000_000
#: Windows in a step group.
STEP = 32


class Piece(NamedTuple):
    """Consecutive ids of one document, the first of which is its ``start``-th."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID.itemsize

    def cut(self, at: int) -> tuple[Piece, Piece]:
        b = at * ID.itemsize
        return self._replace(ids=self.ids[:b]), self._replace(start=self.start + at, ids=self.ids[b:])


class Packer:
    """Packs pieces into windows, keeping what doesn't fill one for the next round."""

    def __init__(self):
        self.pool: list[tuple[int, int, Piece]] = []  # by length, then by age
        self.ages, self.held = count(), 0

    def add(self, piece: Piece) -> None:
        insort(self.pool, (piece.length, next(self.ages), piece))
        self.held += piece.length

    def take(self, at: int) -> Piece:
        length, _, piece = self.pool.pop(at)
        self.held -= length
        return piece

    def fill(self, window: list[Piece], gap: int, slack: int) -> None:
        """Fill ``gap`` with the longest pieces that fit, and at last with the beginning of the shortest that doesn't."""
        while gap and self.pool:
            fits = bisect_right(self.pool, (gap, float("inf"))) - 1
            if fits < 0 and gap <= slack:
                return
            piece = self.take(max(fits, 0))
            if fits < 0:
                piece, rest = piece.cut(gap)
                self.add(rest)
            window.append(piece)
            gap -= piece.length

    def windows(self, last: bool) -> Iterator[tuple[int, list[Piece]]]:
        """Context size and pieces of each window; if this is the ``last`` round, nothing is kept."""
        longest = TIERS[0]
        for size in TIERS:
            while self.held >= size and size // 2 < self.pool[-1][0] <= size:
                window = [self.take(-1)]
                self.fill(window, size - window[0].length, SLACK if size == longest else 0)
                yield size, window
        while self.held >= longest:
            window = []
            self.fill(window, longest, SLACK)
            yield longest, window
        while last and self.held:
            size, window = 1 << (self.held.bit_length() - 1), []
            self.fill(window, size, 0)
            yield size, window


def step_groups(costs: list[int], first: int) -> list[int]:
    """A group number for each window, from ``first``: the costliest are dealt to all groups in turn, back and forth."""
    groups = -(-len(costs) // STEP)
    out = [0] * len(costs)
    for turn, i in enumerate(sorted(range(len(costs)), key=costs.__getitem__, reverse=True)):
        there, back = turn % (2 * groups), 2 * groups - 1 - turn % (2 * groups)
        out[i] = first + min(there, back)
    return out


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, context_size int, step_group long"


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: where it lies in which window.

    ``tokenizer_file`` is a tokenizer that drops case and splits at white space; every document's ids end with
    ``end_id``. ``context_size`` is the window's, ``step_group`` the group it is trained with.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids, packer, end = WordIds(Tokenizer.from_str(definition.value)), Packer(), np.array([end_id], ID).tobytes()
        number = groups = TaskContext.get().partitionId() << 33  # tasks number their windows apart

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number, groups
            windows = list(packer.windows(last))
            if not windows:
                return
            steps, rows = step_groups([sum(p.length**2 for p in pieces) for _, pieces in windows], groups), []
            for (size, pieces), step in zip(windows, steps):
                offset = 0
                for p in pieces:
                    rows.append((p.doc_id, p.start, p.length, zlib.crc32(p.ids), p.doc_tokens, number, offset, size, step))
                    offset += p.length
                number += 1
            groups = max(steps) + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 7 else pa.int64()) for i, c in enumerate(zip(*rows))], [c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for part, texts in text_chunks(batch):
                for doc_id, ids in zip(part["doc_id"].to_pylist(), word_ids.of(texts)):
                    rest = Piece(doc_id, len(ids) // ID.itemsize + 1, 0, ids + end)
                    while rest.length > TIERS[0]:
                        full, rest = rest.cut(TIERS[0])
                        packer.add(full)
                    packer.add(rest)
                    if packer.held >= ROUND:
                        yield from packed(last=False)
        yield from packed(last=True)

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, PIECES)
