"""Minimal acyclic transducers: sorted terms in, their places in that order out.

A transducer is the smallest automaton that accepts exactly its terms; common beginnings and common endings are stored
once. Each edge carries how many terms come before those that pass it, so the sum along a term's path is its ordinal.
Many words run through it together, one byte a step, as arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from cinelake.llm.words import word_spans

#: Terms are made of letters A to Z, small here, and of all characters beyond ASCII; anything else parts them.
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


class Transducer:
    """Accepts ``terms``, which are distinct and sorted by their bytes; the first has the ordinal ``first``."""

    def __init__(self, terms: Iterable[bytes], first: int = 0):
        self.first = first
        edges, accepts = self.minimal(terms)
        self.final = np.array(accepts, bool)
        counts = np.zeros(len(edges), np.int64)
        flat = []
        for state, own in enumerate(edges):  # edges lead to states made earlier
            before = int(accepts[state])
            for byte, target in own:
                flat.append((state, byte, target, before))
                before += int(counts[target])
            counts[state] = before
        table = np.array(flat, np.int64).reshape(-1, 4)
        self.targets, self.skips = table[:, 2].astype(np.int32), table[:, 3]
        # a state's 256 bytes are four cells: which of their bytes have edges, and where those begin
        cells = table[:, 0] * 4 + (table[:, 1] >> 6)
        self.masks = np.zeros(4 * len(edges), np.uint64)
        np.bitwise_or.at(self.masks, cells, np.uint64(1) << (table[:, 1] & 63).astype(np.uint64))
        self.begins = np.searchsorted(cells, np.arange(4 * len(edges))).astype(np.int32)

    @staticmethod
    def minimal(terms: Iterable[bytes]) -> tuple[list[tuple], list[bool]]:
        """Edges (byte, target) of every state, and whether terms end there; the last state is the start.

        States along the latest term may still get edges. As soon as the next term leaves that path, the states it
        leaves are complete, and are replaced by equal ones that exist already.
        """
        known, path, last = {}, [[False]], b""

        def close(depth: int) -> None:
            while len(path) > depth:
                state = tuple(path.pop())
                path[-1].append((last[len(path) - 1], known.setdefault(state, len(known))))

        for term in terms:
            shared = len(commonprefix([last, term]))
            close(shared + 1)
            path.extend([False] for _ in range(len(term) - shared))
            path[-1][0] = True
            last = term
        close(1)
        states = [*known, tuple(path[0])]
        return [s[1:] for s in states], [s[0] for s in states]

    def ordinals(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words [start, end) of ``text``, as bytes, are terms, and the ordinal of each of those."""
        words, at, state = np.arange(len(starts)), starts, np.full(len(starts), len(self.final) - 1)
        ordinal, found = np.full(len(starts), self.first), []
        while len(words):
            over = at == ends[words]
            if over.any():
                accepted = over & self.final[state]
                found.append((words[accepted], ordinal[accepted]))
                words, at, state, ordinal = (x[~over] for x in (words, at, state, ordinal))
            byte = text[at].astype(np.uint64)
            cell, bit = state * 4 + (byte >> np.uint64(6)).astype(np.int64), np.uint64(1) << (byte & np.uint64(63))
            mask = self.masks[cell]
            on = (mask & bit) != 0
            edge = self.begins[cell[on]] + np.bitwise_count(mask[on] & (bit[on] - np.uint64(1)))
            words, at, state, ordinal = words[on], at[on] + 1, self.targets[edge].astype(np.int64), ordinal[on] + self.skips[edge]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (words, words)


def term_sets(texts: Iterable[bytes]) -> Iterator[set[bytes]]:
    """The distinct terms of each text."""
    return (set(t.translate(LETTERS).split()) for t in texts)


def term_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one array of bytes, where their terms start and end there, and the number of each term's text."""
    data = b" ".join(texts).translate(LETTERS)
    starts, ends = word_spans(data)
    limits = np.cumsum([len(t) + 1 for t in texts])
    return np.frombuffer(data, np.uint8), starts, ends, np.searchsorted(limits, starts, "right")
