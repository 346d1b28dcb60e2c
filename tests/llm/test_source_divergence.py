"""Source divergence against SQL over all terms, and transducers against sorted lists."""

from __future__ import annotations

import os
import random

import pytest

from cinelake.llm import source_divergence as divergence
from cinelake.llm.source_divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from cinelake.llm.term_transducer import Transducer, term_spans
from tests.llm.reference import assert_sql_agrees

DOCS = "doc_id long, text string, lang string, source string"


@pytest.mark.parametrize("letters", ["ab", "abcdeé中"])
def test_ordinals_are_places_in_sorted_order(letters):
    rng = random.Random(len(letters))
    word = lambda most: "".join(rng.choice(letters) for _ in range(rng.randint(1, most))).encode()
    terms = sorted({word(7) for _ in range(3000)})
    transducer = Transducer(terms, 10)
    words = [*terms, *(word(9) for _ in range(3000)), b"unknown", b"a" * 5000]
    found = dict(zip(*(x.tolist() for x in transducer.ordinals(*term_spans(words)[:3]))))
    places = {t: 10 + i for i, t in enumerate(terms)}
    assert found == {i: places[w] for i, w in enumerate(words) if w in places}


def test_equal_endings_are_stored_once():
    transducer = Transducer(sorted(a + b"ending" for a in (b"a", b"b", b"cd")))
    assert len(transducer.final) == 9  # start, c, and one state for each letter of "ending" and its end


def random_rows():
    rng = random.Random(5)
    terms = ["The", "the", "É", "é", "中文", "x\x80y", "don't", "a1b", "zz", *(f"w{c}" for c in "abcdefghij")]
    langs = {"en": ["s1", "s2", None, ""], "de": ["s1", "é", "z"], None: ["only"], "tiny": ["s1", "s2", "s3"]}
    rows = []
    for i in range(400):
        lang = rng.choice(["en", "en", "de", None]) if i > 5 else "tiny"
        words = rng.choices(terms, weights=range(1, len(terms) + 1), k=rng.choice([0, 1, 5, 40]))
        rows.append((i, rng.choice([" ", "\n", ", "]).join(words), lang, rng.choice(langs[lang])))
    return [*rows, (None, None, "en", "without text"), (None, "12 34", "de", "without terms"), rows[7], rows[7]]


@pytest.mark.parametrize("small", [False, True])
def test_made_up_documents(spark, monkeypatch, small):
    if small:  # many transducers, passes and blocks
        for name, value in {"STRETCH": 12, "LOADED": 2, "TERMS": 3, "OCCURRENCES": 10, "BLOCK_BITS": 2}.items():
            monkeypatch.setattr(divergence, name, value)
    docs = spark.createDataFrame(random_rows(), DOCS).selectExpr("*", "1 as term", "2 as position").repartition(3)
    assert_sql_agrees(source_divergence(docs), SOURCE_DIVERGENCE_SQL, documents=docs)


def test_odd_tables(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    assert_sql_agrees(source_divergence(docs), SOURCE_DIVERGENCE_SQL, documents=docs)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0
