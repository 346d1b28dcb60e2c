"""SimHash fingerprints, bit-sliced comparison and components against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cinelake.llm import simhash


def fingerprint_by_hand(text, k=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components_by_hand(prints, radius):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_close_pairs(radius):
    rng = random.Random(radius)
    base = [rng.getrandbits(64) for _ in range(6)]
    prints = np.array(sorted({rng.choice(base) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(200)}), np.uint64)
    i, j = simhash.close_pairs(prints.view(np.int64), radius)
    want = {(a, b) for b in range(len(prints)) for a in range(b) if int(prints[a] ^ prints[b]).bit_count() <= radius}
    assert set(zip(i.tolist(), j.tolist())) == want and len(i) == len(want)


def test_near_duplicates(spark):
    rng = random.Random(9)
    texts = []
    for _ in range(12):
        words = [f"W{rng.randint(0, 10**6)}" for _ in range(300)]
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            words[rng.randrange(300)] = "edited"
    texts += [None, "", " \n", "one", "ONE", "one two", texts[0], "É é É é", "long " * 70000]
    rng.shuffle(texts)
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    prints = [fingerprint_by_hand(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == components_by_hand(prints, 3)


def test_links_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LANES", 16)
    rng = random.Random(4)
    prints = sorted({sum(1 << b for b in rng.sample(range(63), rng.randint(1, 4))) for _ in range(300)})
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"), 2)
    roots = {r.node: r.root for r in simhash.components(links).collect()}
    assert [roots.get(p, p) for p in prints] == [prints[k] for k in components_by_hand(prints, 2)]


def test_components_of_a_chain_and_a_star(spark):
    links = spark.range(60).select((F.col("id") + 1).alias("a"), F.col("id").alias("b")).union(spark.range(100, 200).select(F.lit(99).alias("a"), "id"))
    got = {r.node: r.root for r in simhash.components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 99 for i in range(100, 200)}}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
