"""Pack tokenised documents whole into windows of one size, each where it fits best.

Documents are placed as they are read, the longest of each stretch first. A task holds a fixed number of open windows,
in a bitset with one bit per amount of free space: the lowest bit at or above a document's length names the window that
it fills best. If none has room, a window opens, and if too many are open then, the fullest closes. A place is final at
once, so a task remembers free space, never documents, and no document is shuffled.

Only documents longer than a window are cut: into full windows, and a rest that is placed like a document.

Defined cases: NULL and empty texts are one end-of-text id; repeated rows are packed each; an empty table gives no
windows; columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cinelake.llm.word_ids import ID, WordIds
from cinelake.llm.words import text_chunks

#: Windows that a task holds open.
OPEN = 1024


def lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class OpenWindows:
    """Windows of ``size`` places that are still filled, by free space; ``first`` is the number of the first window."""

    def __init__(self, size: int, first: int = 0, most: int = OPEN):
        self.size, self.next, self.most = size, first, most
        self.free, self.windows, self.open = 0, defaultdict(list), 0

    def take(self, space: int) -> int:
        """A window with ``space`` places free, which is no longer open."""
        number = self.windows[space].pop()
        if not self.windows[space]:
            self.free ^= 1 << space
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The window for a piece of up to ``size`` ids, and the piece's offset there."""
        fitting = self.free >> length
        if fitting:
            space = length + lowest_bit(fitting)
            number = self.take(space)
        else:
            space, number = self.size, self.next
            self.next += 1
        if space > length:
            self.windows[space - length].append(number)
            self.free |= 1 << space - length
            self.open += 1
            if self.open > self.most:
                self.take(lowest_bit(self.free))
        return number, self.size - space


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def pack_whole(docs: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: which window of ``size`` ids it lies in, and where.

    ``tokenizer_file`` is a tokenizer that drops case and splits at white space; every document's ids end with
    ``end_id``. Documents of up to ``size`` ids are one piece.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids, end = WordIds(Tokenizer.from_str(definition.value)), np.array([end_id], ID).tobytes()
        windows = OpenWindows(size, TaskContext.get().partitionId() << 33)  # tasks number their windows apart
        for batch in batches:
            for part, texts in text_chunks(batch):
                pieces = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), word_ids.of(texts)):
                    ids = memoryview(ids + end)
                    for k, at in enumerate(range(0, len(ids), size * ID.itemsize)):
                        own = ids[at : at + size * ID.itemsize]
                        pieces.append((doc_id, k, k * size, len(own) // ID.itemsize, zlib.crc32(own)))
                pieces.sort(key=lambda p: -p[3])
                rows = [(*p, *windows.place(p[3])) for p in pieces]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(zip(*rows))], [c.split()[0] for c in PIECES.split(", ")])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, PIECES)
