"""The filter audit against every order applied to every document, in SQL and in plain Python."""

from __future__ import annotations

import os
import random
from itertools import permutations

import pytest

from cinelake.llm.filter_audit import FILTER_AUDIT_SQL, audit_filters, interactions, shapley_values
from tests.llm.reference import assert_sql_agrees

DOCS, LABELS = "doc_id long, text string, lang string", "doc_id long, quality int, toxic int"


def test_made_up_documents(spark):
    rng = random.Random(4)
    vocabulary = [*"abcdefghij", "LOUD", "É", "50%", "a|b", "x\xa0y", "ß"]
    some = lambda: rng.choice([" ", "\n", " \v "]).join(rng.choice(vocabulary) for _ in range(rng.choice([0, 1, 99, 100, 130])))
    many = lambda: " ".join(f"w{i}" for i in range(rng.choice([100, 130]))) + rng.choice(["", " A" * 30, " $"])
    texts = [rng.choice([some, many])() for _ in range(120)]
    texts += [None, "", None, " "] + texts[:30]
    rows = [(i, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as part", "2 as fails").repartition(5)
    labels = spark.createDataFrame([(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 170, 2)], LABELS)
    assert_sql_agrees(audit_filters(docs, labels), FILTER_AUDIT_SQL, documents=docs, labels=labels)


def test_odd_tables(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "odd", f"{name}.parquet")) for name in ("documents", "labels"))
    assert_sql_agrees(audit_filters(docs, labels), FILTER_AUDIT_SQL, documents=docs, labels=labels)


def test_repeated_and_missing_ids(spark):
    long = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(5, long, "en"), (5, long, "en"), (7, long, "en"), (None, long, "en"), (None, None, "en")], DOCS)
    labels = spark.createDataFrame([(7, 1, 0), (7, 0, 1), (None, 1, 1)], LABELS)
    last = audit_filters(docs, labels).filter("filter_order = 'ABCDE' and step = 5").first()
    assert (last.kept, last.removed, last.good_lost, last.toxic_lost) == (3, 1, 1, 1)


@pytest.mark.parametrize("n", [1, 2, 4, 6])
def test_shares_are_means_over_all_orders(n):
    rng = random.Random(n)
    fails = [rng.getrandbits(n) for _ in range(200)]
    removed = [sum(f & s != 0 for f in fails) for s in range(1 << n)]
    sums = [0] * n
    for order in permutations(range(n)):
        before = 0
        for i in order:
            sums[i] += removed[before | 1 << i] - removed[before]
            before |= 1 << i
    orders = len(list(permutations(range(n))))
    assert [x * orders for x in shapley_values(removed)] == sums


def test_other_filters(spark):
    judged = spark.createDataFrame([("p", 1, True, False), ("p", 3, False, False), ("p", 0, None, None)], "part string, fails int, good boolean, toxic boolean")
    got = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.shapley) for r in interactions(judged, "XY").collect()}
    assert got == {("XY", 1): (1, 2, 0, 1, 1, 3), ("XY", 2): (1, 0, 1, 0, 0, 1), ("YX", 1): (2, 1, 0, 0, 0, 1), ("YX", 2): (1, 1, 1, 1, 1, 3)}


def test_empty_tables(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
