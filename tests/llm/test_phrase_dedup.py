"""Repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cinelake.llm import words
from cinelake.llm.phrase_dedup import cut_repeated_passages


def by_hand(texts, window):
    split = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - window + 1):
            if counts[tuple(w[i : i + window])] > 1:
                gone |= set(range(i, i + window))
        out.append((b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone)))
    return out


@pytest.mark.parametrize(("window", "shard_bytes"), [(35, 3000), (6, 500), (4, 10**9)])
def test_repeated_passages_go(spark, window, shard_bytes, monkeypatch):
    rng = random.Random(window)
    vocabulary = ["ä", "b", "ccc", "dd.", "\xa0", "\x1c", "e" * 40, "f"]
    passages = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(3, 60))) for _ in range(12)]
    texts = [rng.choice([" ", "\n", "\t\x0b "]).join(rng.choice(passages) if rng.random() < 0.3 else f"w{rng.random()}" for _ in range(rng.randint(0, 40))) for _ in range(120)]
    texts += [None, "", " ", "x " * 200, "one", texts[5], texts[5], " ".join(f"u{i}" for i in range(30000))]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, shard long").repartition(5)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in cut_repeated_passages(rows, window, shard_bytes).collect()}
    assert got == dict(enumerate(by_hand(texts, window)))


def test_empty_table(spark):
    assert cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_word_hashes_do_not_depend_on_place(monkeypatch):
    monkeypatch.setattr(words, "PIECE_BYTES", 7)
    data = b"aa bb  aa\ncccccccccccc aa bb"
    hashes, places = words.word_hashes(data)
    assert [data[p : p + 1] for p in places] == [b"a", b"b", b"a", b"c", b"a", b"b"]
    assert hashes[0] == hashes[2] == hashes[4] and hashes[1] == hashes[5] and len(set(hashes.tolist())) == 3
    pairs = words.runs(hashes, 2)
    assert pairs[0] == pairs[4] and len(np.unique(pairs)) == 4
