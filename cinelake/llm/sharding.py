"""Deal documents to a fixed number of shards of nearly equal bytes, equal texts together.

The documents are ordered by text digest, so that a group of equal texts is one atomic, contiguous run. Binary
search finds the smallest shard capacity for which a greedy pass needs no more than the given number of shards.
Within that capacity the run is cut evenly: each shard ends at the group end nearest to its fair share of what is left.

A pass asks only one thing of the data: the last group end at or before some byte. It asks a small sketch, which
has the first and last group end in each of some thousand equal byte ranges. That leaves an interval of possible
capacities; the ranges a cut may still fall in are sketched again, more finely, until one capacity is left. So the
driver holds some thousand group ends, never all.

Defined cases: a document's size is its UTF-8 bytes plus 1; a NULL text has no bytes and groups with the empty
text; NULL ids come first in their group; repeated rows are separate members of a group; an empty table gives an
empty result; only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import in_order, saved

#: The first sketch has up to 2 ** 13 ranges; each further one splits a range into up to 2 ** 6.
FIRST_BITS, MORE_BITS = 13, 6


def greedy_cuts(last_end: Callable[[int], int], total: int, capacity: int, shards: int, start: int = 0) -> list[int]:
    """Where shards after ``start`` end when each takes all it can; the last is below ``total`` if they don't hold everything."""
    cuts = [start]
    while cuts[-1] < total and len(cuts) <= shards:
        cuts.append(total if cuts[-1] + capacity >= total else max(cuts[-1], last_end(cuts[-1] + capacity)))
    return cuts[1:] or cuts


def smallest_capacity(last_end: Callable[[int], int], total: int, shards: int, low: int, high: int) -> int:
    """The least capacity from ``low`` to ``high`` whose greedy pass holds everything; ``high``, if none less does."""
    while low < high:
        mid = (low + high) // 2
        if greedy_cuts(last_end, total, mid, shards)[-1] == total:
            high = mid
        else:
            low = mid + 1
    return high


class GroupEnds:
    """What is known of the sorted group ends: stretches (first, last, whether there are none between)."""

    def __init__(self, stretches: list[tuple[int, int, bool]]):
        self.stretches = sorted(stretches)
        self.firsts = [first for first, _, _ in self.stretches]

    def surely(self, byte: int) -> int:
        """A group end at or before ``byte``: the last that is known."""
        i = bisect_right(self.firsts, byte) - 1
        if i < 0:
            return 0
        first, last, _ = self.stretches[i]
        return last if last <= byte else first

    def perhaps(self, byte: int) -> int:
        """The last byte up to ``byte`` at which a group may end."""
        i = bisect_right(self.firsts, byte) - 1
        return self.surely(byte) if i < 0 or self.stretches[i][2] or self.stretches[i][1] <= byte else byte


def fair_share(groups: list[int], total: int, shards: int) -> float:
    """The bytes that each of ``shards`` gets of ``total``, if groups above that (of ``groups``) have a shard to themselves."""
    share = total / shards
    for size in sorted(groups, reverse=True):
        if size <= share or shards == 1:
            break
        total, shards = total - size, shards - 1
        share = total / shards
    return share


def even_cuts(known: GroupEnds, large: list[tuple[int, int]], total: int, capacity: int, shards: int) -> list[int]:
    """Where shards of up to ``capacity`` end such that each is close to its fair share; ``large`` has (end, bytes) of large groups.

    A cut counts only if the greedy pass can still place the rest; its own cut always does.
    """
    ends = sorted({end for first, last, _ in known.stretches for end in (first, last)})
    cuts = [0]
    for left in range(shards - 1, 0, -1):
        start = cuts[-1]
        if start == total:
            break
        aim = start + fair_share([size for end, size in large if end > start], total - start, left + 1)
        possible = ends[bisect_right(ends, start) : bisect_right(ends, start + capacity)]
        fits = lambda end: greedy_cuts(known.surely, total, capacity, left, end)[-1] == total
        cuts.append(next(end for end in sorted(possible, key=lambda end: abs(end - aim)) if fits(end)))
    return cuts[1:] if cuts[-1] == total else [*cuts[1:], total]


def sketch(ends: DataFrame, ranges: list[tuple[int, int]], bits: int) -> list[tuple[int, int, bool]]:
    """The stretch of group ends in every range of ``2 ** bits`` bytes within ``ranges``."""
    inside = reduce(lambda a, b: a | b, [F.col("end").between(*r) for r in ranges])
    cells = ends.filter(inside).groupBy(F.shiftright("end", bits)).agg(F.min("end"), F.max("end"), F.count("*"))
    return [(first, last, n <= 2) for _, first, last, n in cells.collect()]


def minimax_cuts(ends: DataFrame, shards: int) -> list[int]:
    """Ends of contiguous shards, the largest of which is as small as possible.

    ``ends`` has a row per group: ``end``, the bytes up to and including it, and ``bytes``, its own.
    """
    total, largest = ends.agg(F.max("end"), F.max("bytes")).first()
    if total is None:
        return []
    bits = max(total.bit_length() - FIRST_BITS, 0)
    known = GroupEnds(sketch(ends, [(0, total)], bits))
    low, high = max(largest, -(-total // shards)), -(-total // shards) + largest
    while True:
        low = smallest_capacity(known.perhaps, total, shards, low, high)
        high = smallest_capacity(known.surely, total, shards, low, high)
        if low == high:
            large = ends.filter(F.col("bytes") > total // (4 * shards)).select("end", "bytes").collect()  # fewer than 4 * shards
            return even_cuts(known, [tuple(row) for row in large], total, high, shards)
        # with any capacity left, the pass's k-th question lies between these bytes
        asked = zip([0, *greedy_cuts(known.surely, total, low, shards)], [0, *greedy_cuts(known.perhaps, total, high, shards)])
        ranges = [((a + low) >> bits << bits, ((b + high) >> bits << bits) + (1 << bits) - 1) for a, b in asked]
        within = lambda s: any(a <= s[0] <= b for a, b in ranges)
        bits = max(bits - MORE_BITS, 0)
        known = GroupEnds([s for s in known.stretches if not within(s)] + sketch(ends, ranges, bits))


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Each document's shard and its slot there, gapless from 0: shards are near equal in bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    placed = saved(in_order(rows, ["digest", "doc_id"], {"size": "end"}, "by-digest"), "shard-positions")
    groups = saved(placed.groupBy("digest").agg(F.max("end").alias("end"), F.sum("size").alias("bytes"), F.max("position").alias("last")), "shard-groups")
    cuts = minimax_cuts(groups, shards)[:-1]
    firsts = sorted((end, last + 1) for end, last in groups.filter(F.col("end").isin(cuts)).select("end", "last").collect())
    shard, first = F.lit(0), F.lit(0)
    for k, (end, start) in enumerate(firsts, 1):
        shard, first = F.when(F.col("end") > end, k).otherwise(shard), F.when(F.col("end") > end, start).otherwise(first)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), shard.cast("int").alias("shard"),
        (F.col("position") - first).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
