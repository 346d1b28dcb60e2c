"""Packing is an exact round trip of all token ids, in windows that are nearly full."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cinelake.llm import packing, word_ids

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark, monkeypatch):
    rng = random.Random(1)
    vocabulary = ["Word", "it's", "end.", "a.b", "?!.", "x,", "É", "e\u0301.", "42.", "<|endoftext|>", "<|ENDOFTEXT|>", "ſo", "\u212a", "wh\xa0o", "\x1c", "..", "ΑΣ", "ŸÑ,", "façade", "ŉx", "straße", "łódź", "ªº", "İi", "naïve.", "ĸſ", "it's!", "É!?", "a.!", "\u212b.", "ab'll", "x\u0338=", "=\u0338", "don'", "'s", "a-b-"]
    texts = [rng.choice([" ", "\n", "  ", "\t"]).join(rng.choice(vocabulary) for _ in range(int(rng.paretovariate(0.6)) % 9000)) for _ in range(150)]
    texts += [None, "", " ", texts[0], "long. " * 20000]
    got = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), FILE).collect()
    tokenizer = Tokenizer.from_file(FILE)
    documents, windows = defaultdict(list), defaultdict(list)
    for r in got:
        documents[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    assert len(documents) == len(texts)
    for i, text in enumerate(texts):
        ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"), 0
        for r in sorted(documents[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    padding = 0
    for rows in windows.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= rows[0].context_size and (at == rows[0].context_size or rows[0].context_size == 2048)
        padding += rows[0].context_size - at
    assert padding <= packing.SLACK * len(windows)


def test_rounds_and_word_memory(monkeypatch):
    monkeypatch.setattr(word_ids, "REMEMBERED", 3)
    tokenizer = Tokenizer.from_file(FILE)
    ids, rng = word_ids.WordIds(tokenizer), random.Random(2)
    for _ in range(30):
        texts = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(5)).encode() for _ in range(3)]
        assert [np.frombuffer(b, "<u4").tolist() for b in ids.of(texts)] == [tokenizer.encode(t.decode(), add_special_tokens=False).ids for t in texts]


def test_step_groups_cost_the_same():
    costs = [i * i for i in range(320)]
    groups = packing.step_groups(costs, 5)
    sums = [sum(c for c, g in zip(costs, groups) if g == k) for k in range(5, 15)]
    assert set(groups) == set(range(5, 15)) and max(sums) < 1.02 * min(sums)


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
