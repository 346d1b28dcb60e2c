"""Near-duplicates by SimHash: 64-bit fingerprints that differ in few bits, linked into components.

Fingerprints within the radius agree on at least two of ``radius + 2`` stretches of bits, so each is put into one
bucket for every pair of stretches. Within a bucket they are compared bit-sliced: bit planes hold one bit of many
fingerprints each, and carry-save counters add up the differences of a fingerprint to all of them at once. Rows of
comparisons in which every count has passed the radius are abandoned. A block yields one link per fingerprint that
has a match, not all pairs, and the links are contracted to components by alternating large and small stars.

Equal fingerprints are compared once, whatever their number; large buckets are compared in pairs of bounded blocks.

Defined cases: a text without words, or NULL, has fingerprint 0 and links like any other; texts shorter than a
shingle are one shingle; NULL ids never name a component unless it has no other; repeated rows are reported alike;
only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import join_facts, saved, text_key
from cinelake.llm.words import by_key, text_chunks

BITS = 64
#: Fingerprints of one bucket that are compared with as many others in one block.
LANES = 1024
#: Small buckets are compared together until there are so many fingerprints.
TOGETHER = 512
ALL = np.uint64(2**64 - 1)


def fingerprint(text: bytes, shingle: int) -> int:
    """A bit is set if it is in over half the hashes of the text's word shingles."""
    words = text.lower().split()  # of bytes: A-Z and ASCII space only
    n, counts = max(len(words) - shingle + 1, min(len(words), 1)), np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(at, min(n, at + (1 << 16)))]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def fingerprints(shingle: int):
    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_chunks(batch):
                prints = pa.array([fingerprint(t, shingle) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["doc_key"], prints], ["doc_id", "doc_key", "print"])

    return of


def bucket_masks(radius: int) -> list[int]:
    """For each pair of the ``radius + 2`` stretches of bits, the mask that keeps them; as signed numbers."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    stretches = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [(a | b) - (1 << BITS if (a | b) >> (BITS - 1) else 0) for a, b in combinations(stretches, 2)]


def bit_planes(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bits of each fingerprint, and 64 planes: bit b of 64 fingerprints in each number of plane b."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    lanes = np.zeros((BITS, -(-len(prints) // 64) * 64), np.uint8)
    lanes[:, : len(prints)] = bits.T
    return bits, np.packbits(lanes, axis=1, bitorder="little").view(np.uint64)


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j of all fingerprints that differ in at most ``radius`` bits."""
    bits, planes = bit_planes(prints)
    n, width = len(prints), planes.shape[1]
    later = np.arange(width * 64)[None, :] > np.arange(n)[:, None]
    later[:, n:] = False
    over = ~np.packbits(later, axis=1, bitorder="little").view(np.uint64)  # lanes that need no further look
    rows, digits = np.arange(n), [np.zeros((n, width), np.uint64) for _ in range((radius + 1).bit_length())]
    start = (1 << len(digits)) - 1 - radius  # counters overflow just past the radius
    for k, digit in enumerate(digits):
        if start >> k & 1:
            digit[:] = ALL
    for b in range(BITS):
        carry = planes[b][None, :] ^ np.where(bits[rows, b], ALL, np.uint64(0))[:, None]
        for digit in digits:
            digit ^= carry
            carry = carry & ~digit
        over |= carry
        if b % 8 == 7:
            alive = (over != ALL).any(axis=1)
            if not alive.all():
                rows, over, digits = rows[alive], over[alive], [d[alive] for d in digits]
            if not len(rows):
                break
    i, j = np.nonzero(np.unpackbits(~over.view(np.uint8), axis=1, bitorder="little")) if len(rows) else (rows, rows)
    return rows[i], j


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint that has a match, with the least one it is connected to."""
    prints = np.unique(prints)
    i, j = close_pairs(prints, radius)
    least = np.arange(len(prints))
    while len(i):
        low = np.minimum(least[i], least[j])
        before = least.copy()
        np.minimum.at(least, i, low)
        np.minimum.at(least, j, low)
        if (least == before).all():
            break
    moved = np.flatnonzero(least != np.arange(len(prints)))
    return prints[moved], prints[least[moved]]


def link_blocks(radius: int):
    """Links within each block; small blocks are compared together, which finds no false links."""

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0

        def links():
            a, b = spanning_links(np.concatenate(waiting), radius)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for _, part in by_key(batches, "block"):
            if part is not None:
                waiting.append(np.asarray(part["print"]))
                n += part.num_rows
            elif n >= TOGETHER:
                yield links()
                waiting, n = [], 0
        if waiting:
            yield links()

    return link


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``print`` values within ``radius`` bits of each other."""
    masks = F.array(*[F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(bucket_masks(radius))])
    placed = prints.select("print", F.inline(masks)).withColumn("bucket", F.struct("table", "key"))
    sizes = saved(placed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"), "simhash-buckets")
    shared = join_facts(placed.select("bucket", "print"), sizes, "bucket", "size")
    parts = F.ceil(F.col("size") / LANES).cast("int")
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    pairs = shared.select("bucket", "print", own.alias("own"), other.alias("other"))
    blocks = pairs.select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "print")
    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(link_blocks(radius), "a long, b long").distinct()


def least_neighbours(links: DataFrame, label: str) -> DataFrame:
    """Rows (a, b, low): each link with the least of ``a`` and its neighbours."""
    low = saved(links.groupBy("a").agg(F.count("*").alias("size"), F.least("a", F.min("b")).alias("low")), label)
    return join_facts(links, low, "a", "size")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node connected to it, for every node of ``links`` (a, b) but the roots."""
    links, state = saved(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        large = least_neighbours(both, "large-star").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = saved(large.filter("a != b").distinct(), "links")
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        small = least_neighbours(down, "small-star")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", F.col("low").alias("b")))
        links = saved(small.filter("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def hexadecimal(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable over links.

    ``doc_key`` identifies the row (see ``text_key``), and ``component`` the component even if none of its ids is known.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key().alias("doc_key"))
    rows = saved(rows.mapInArrow(fingerprints(shingle), "doc_id long, doc_key string, print long"), "fingerprints")
    prints = saved(rows.groupBy("print").agg(F.count("*").alias("size"), F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(near_links(prints.select("print"), radius)).withColumnRenamed("node", "print")
    rooted = saved(prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")), "rooted-fingerprints")
    least = rooted.groupBy("root").agg(F.count("*").alias("prints"), F.min("first_id").alias("component_id"))
    facts = saved(join_facts(rooted, saved(least, "components"), "root", "prints").select("print", "size", "component_id", F.col("root").alias("component")), "fingerprint-components")
    return join_facts(rows, facts, "print", "size").select("doc_id", hexadecimal(F.col("print")).alias("fingerprint"), "component_id", "doc_key", "component")
