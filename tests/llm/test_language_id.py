"""Language models: probabilities add up, held-out texts are recognised, odd rows have defined results."""

from __future__ import annotations

import random

import numpy as np

from cinelake.llm import language_id as L

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "der"], "cc": ["ión", "que", "las", "por"]}


def words(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))


def learned(spark, seed=1, n=60):
    rng = random.Random(seed)
    rows = [(i, words(rng, lang, 40), lang) for i, lang in enumerate(list(SYLLABLES) * n)]
    rows += [(9000, None, "aa"), (9001, "", "bb"), (9002, "text of no language", None), (9003, "12 34", "cc")]
    return L.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_probabilities_add_up(spark):
    model = learned(spark, n=20)
    alphabet = sorted(set("".join(sum(SYLLABLES.values(), []))) | {" "})
    for context in ("der", "ka ", "zzz", "\0\0k"):
        ends = [(context[0:3] + c) for c in alphabet]
        chars = np.array([[ord(c) for c in e] for e in ends], np.uint64)
        hashes = [np.array([L.grams(np.where(row == 32, 32, row))[k][-1] for row in chars]) for k in range(L.ORDER)]
        before = [np.zeros(len(ends), np.uint64)] + [np.array([L.grams(row)[k][-2] for row in chars]) for k in range(L.ORDER - 1)]
        chance = np.exp(-model.costs(hashes, before)).sum(axis=0)
        assert (chance < 1.001).all() and (chance > 0.9).all()


def test_held_out_texts(spark):
    model, rng = learned(spark), random.Random(2)
    rows = [(i, words(rng, lang, rng.randint(3, 60)), lang) for i, lang in enumerate(list(SYLLABLES) * 50)]
    got = L.identify(spark.createDataFrame(rows, "doc_id long, text string, language string"), model, ["language", "text"]).collect()
    assert len(got) == 150 and all(r.language_.lang_pred == r.language and 0 <= r.language_.score <= 1 for r in got)
    assert sum(r.language_.rejected for r in got) <= 1


def test_rare_languages_are_not_rejected(spark):
    rng = random.Random(4)
    parts = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiouy") for _ in range(2)) for _ in range(300)]
    rare = lambda: " ".join(rng.choice(parts) + rng.choice(parts) for _ in range(30))
    rows = [(i, words(rng, "bb", 40), "bb") for i in range(60)] + [(100 + i, rare(), "rr") for i in range(3)]
    model = L.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert not any(rejected for _, _, rejected in model.judge([rare() for _ in range(50)]))


def test_odd_texts(spark):
    model = learned(spark)
    texts = [None, "", "123 !?", "\0", "xqzw jjxq " * 40, words(random.Random(3), "bb", 300_000)]
    got = [(lang, rejected) for lang, _, rejected in model.judge([t or "" for t in texts])]
    assert got[:4] == [("und", True)] * 4 and got[4][1] and got[5] == ("bb", False)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts[:5])], "doc_id long, text string")
    assert sorted((r.doc_id, r.language.lang_pred == "und") for r in L.identify(rows, model).collect()) == [(0, True), (1, True), (2, True), (3, True), (4, False)]


def test_pieces_score_like_the_whole(spark, monkeypatch):
    model, text = learned(spark), words(random.Random(5), "aa", 4000)
    whole, _ = model.cross_entropies([text])
    monkeypatch.setattr(L, "PIECE", 5000)
    assert np.allclose(model.cross_entropies([text])[0], whole, rtol=0.02)


def test_nothing_to_learn(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = L.learn_languages(none)
    assert L.identify(none.drop("lang"), model).count() == 0
    assert model.judge(["some text"]) == [("und", 0.0, True)]
