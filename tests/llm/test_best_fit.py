"""Best-fit packing is an exact round trip of all token ids, in nearly as few windows as their number allows."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinelake.llm.best_fit import OpenWindows, pack_whole

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size", [64, 4096])
def test_round_trip(spark, size):
    rng = random.Random(1)
    vocabulary = ["Word", "it's", "end.", "?!.", "É", "42.", "naïve.", "<|endoftext|>", "a.b"]
    texts = [rng.choice([" ", "\n", "  "]).join(rng.choice(vocabulary) for _ in range(int(rng.paretovariate(0.6)) % 9000)) for _ in range(200)]
    texts += [None, "", " ", texts[0], "long. " * 20000]
    rows = spark.createDataFrame([*enumerate(texts), (None, "no id"), (3, texts[3])], "doc_id long, text string").selectExpr("*", "1 as piece")
    got = pack_whole(rows.repartition(3), FILE, size).collect()
    tokenizer = Tokenizer.from_file(FILE)
    documents, windows = defaultdict(list), defaultdict(list)
    for r in got:
        documents[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    assert len(documents) == len(texts) + 1 and len(documents[None]) == 1
    total = 0
    for i, text in enumerate(texts):
        ids, copies = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"), 2 if i == 3 else 1
        pieces = [(k, at, len(ids[at : at + size]), zlib.crc32(ids[at : at + size].tobytes())) for k, at in enumerate(range(0, len(ids), size))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in documents[i]) == sorted(pieces * copies)
        total += len(ids) * copies
    for pieces in windows.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= size
    assert len(windows) <= 1.02 * total / size + 3


def place_by_hand(lengths, size, most):
    """The rule on a plain list of [free space, number], searched from end to end."""
    windows, made, out = [], 0, []
    for n in lengths:
        room = [w for w in windows if w[0] >= n]
        if room:
            own = min(room, key=lambda w: w[0])
        else:
            own = [size, made]
            windows.append(own)
            made += 1
        out.append(own[0])
        own[0] -= n
        windows = [w for w in windows if w[0]]
        if len(windows) > most:
            windows.remove(min(windows, key=lambda w: w[0]))
    return made, out


@pytest.mark.parametrize("most", [1, 3, 50])
def test_pieces_go_where_they_fit_best(most):
    rng = random.Random(most)
    lengths = [rng.randint(1, 40) for _ in range(3000)]
    windows = OpenWindows(40, most=most)
    places = [windows.place(n) for n in lengths]
    made, spaces = place_by_hand(lengths, 40, most)
    assert (windows.next, [40 - offset for _, offset in places]) == (made, spaces)


def test_empty_table(spark):
    assert pack_whole(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
