"""What quality filters remove, in every order that they can be applied in.

1. Each document gets the set of filters that it fails, as bits.
2. For every coalition of filters, the documents that fail at least one of them are counted: what the coalition removes,
   in whatever order. These 32 counts, for five filters, hold all else: a filter after others removes the difference
   between two coalitions, so no order is ever applied to the documents.
3. A filter's Shapley value is its mean removal over all orders. Least squares give it: the additive shares that come
   closest to the coalitions' counts, weighted by coalition size and adding up to what all filters remove. The normal
   equations are solved in fractions, so the shares are exact.

Filters: A: fewer than 100 words. B: under 80 % of the words are distinct. C: over 10 % of the characters are capitals
A to Z. D: the text holds one of ``#$%&*|``. E: a document with a smaller id has the same text.

Defined cases: a NULL text is empty, and fails A alone unless it repeats; a NULL language is the part ''; a NULL id is
neither smaller nor larger than others, and has no labels; rows that repeat an id all stay under E, unless a smaller id
has their text; a document is good or toxic if any label of its id says so; an empty table gives an empty result; other
columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import permutations
from math import comb, factorial
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cinelake.llm.common import join_facts, saved
from cinelake.llm.words import text_chunks

FILTERS = "ABCDE"
CAPITALS, MARKS = bytes(range(65, 91)), b"#$%&*|"


def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters that each document fails by itself, and a digest of its text."""
    for batch in batches:
        for part, texts in text_chunks(batch):
            words = [t.split() for t in texts]
            n, distinct = np.array([len(w) for w in words]), np.array([len(set(w)) for w in words])
            holds = lambda chars: np.array([len(t) - len(t.translate(None, chars)) for t in texts])
            points = np.asarray(pc.fill_null(pc.utf8_length(part["text"]), 0))
            failed = [n < 100, 100 * distinct < 80 * n, 100 * holds(CAPITALS) > 10 * points, holds(MARKS) > 0]
            fails = sum(f.astype(np.int32) << i for i, f in enumerate(failed))
            digests = pa.array([hashlib.sha256(t).digest() for t in texts])
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["part"], digests, pa.array(fails, pa.int32())], ["doc_id", "part", "digest", "fails"])


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, its ``part`` (language) and ``fails``: bit 0 for filter A, bit 1 for B and so on."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    rows = saved(rows.mapInArrow(judge, "doc_id long, part string, digest binary, fails int"), "filter-failures")
    firsts = saved(rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("size")), "first-texts")
    repeats = F.when(F.col("doc_id") > F.col("first_id"), 1 << FILTERS.index("E")).otherwise(0)
    return join_facts(rows, firsts, "digest", "size").select("doc_id", "part", F.col("fails").bitwiseOR(repeats).alias("fails"))


def coalitions(judged: DataFrame, filters: int) -> DataFrame:
    """Per part the number of ``documents`` and an array: place S has what the filters in the bits of S remove together.

    ``judged`` has ``part``, ``fails`` and the flags ``good`` and ``toxic``, which are counted among the removed too.
    """
    count = lambda flag: F.sum(F.coalesce(F.col(flag), F.lit(False)).cast("long"))
    tally = judged.groupBy("part", "fails").agg(F.count("*").alias("documents"), count("good").alias("good"), count("toxic").alias("toxic"))
    cells = tally.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit((1 << filters) - 1))))
    hit = F.col("fails").bitwiseAND(F.col("coalition")) != 0
    lost = lambda name: F.sum(F.when(hit, F.col(name)).otherwise(0))
    cells = cells.groupBy("part", "coalition").agg(F.sum("documents").alias("documents"), lost("documents").alias("removed"), lost("good").alias("good"), lost("toxic").alias("toxic"))
    in_turn = F.array_sort(F.collect_list(F.struct("coalition", "removed", "good", "toxic")))
    return cells.groupBy("part").agg(F.max("documents").alias("documents"), in_turn.alias("lost"))


def solve(equations: list[list[Fraction]]) -> list[Fraction]:
    """The unknowns of as many linear equations, whose last numbers are their right sides."""
    for i in range(len(equations)):
        pivot = next(k for k in range(i, len(equations)) if equations[k][i])
        equations[i], equations[pivot] = equations[pivot], equations[i]
        equations[i] = [x / equations[i][i] for x in equations[i]]
        for k, row in enumerate(equations):
            if k != i and row[i]:
                equations[k] = [x - row[i] * y for x, y in zip(row, equations[i])]
    return [row[-1] for row in equations]


def shapley_values(removed: Sequence[int]) -> list[Fraction]:
    """Each filter's share in ``removed``, which has the removals of all coalitions.

    The shares x minimise the sum of w(S) * (removed[S] - x(S))**2 over all coalitions S but none and all, where w falls
    with the number of coalitions of that size, and add up to the removals of all. The last unknown is the multiplier
    of that condition.
    """
    n = len(removed).bit_length() - 1
    weight = lambda s: Fraction(n - 1, comb(n, s) * s * (n - s))
    parts = [(s, weight(s.bit_count())) for s in range(1, len(removed) - 1)]
    inside = lambda s, *members: all(s >> i & 1 for i in members)
    equations = [
        [*(sum((w for s, w in parts if inside(s, i, j)), Fraction(0)) for j in range(n)), Fraction(1), sum((w * int(removed[s]) for s, w in parts if inside(s, i)), Fraction(0))]
        for i in range(n)
    ]
    return solve([*equations, [*[Fraction(1)] * n, Fraction(0), Fraction(int(removed[-1]))]])[:n]


@F.pandas_udf(ArrayType(LongType()))
def removals_over_all_orders(removed: pd.Series) -> pd.Series:
    """Each filter's removals, summed over all orders: a whole number."""
    return removed.map(lambda r: [int(x * factorial(len(r).bit_length() - 1)) for x in shapley_values(r)])


def interactions(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the ``filters`` (a letter each) and step: what that step's filter removes, and what not.

    ``kept`` documents are left after the step; ``removed`` ones go in it; ``redundant`` ones fail its filter but are gone
    already; ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are among the removed; ``shapley`` is
    what the filter removes in all orders together.
    """
    found = coalitions(judged, len(filters)).withColumn("shares", removals_over_all_orders(F.col("lost")["removed"]))
    found = found.withColumn("filter_order", F.explode(F.lit(["".join(p) for p in permutations(filters)])))
    found = found.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    first = lambda k: reduce(add, [F.when(F.instr("filter_order", f) <= k, 1 << i).otherwise(0) for i, f in enumerate(filters)])
    found = found.withColumns({"after": first(F.col("step")), "before": first(F.col("step") - 1)})
    every, own = F.lit((1 << len(filters)) - 1), F.col("after") - F.col("before")
    lost = lambda coalition, name: F.col("lost")[coalition][name]
    here: dict[str, Column] = {name: lost(F.col("after"), name) - lost(F.col("before"), name) for name in ("removed", "good", "toxic")}
    return found.select(
        "part", "filter_order", "step",
        (F.col("documents") - lost(F.col("after"), "removed")).alias("kept"),
        here["removed"].alias("removed"),
        (lost(own, "removed") - here["removed"]).alias("redundant"),
        (lost(every, "removed") - lost(every - own, "removed")).alias("unique_fails"),
        here["good"].alias("good_lost"),
        here["toxic"].alias("toxic_lost"),
        F.col("shares")[F.log2(own).cast("int")].alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``interactions`` of the five filters on ``docs``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``."""
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return interactions(failures(docs).join(saved(known.filter("good or toxic"), "labels"), "doc_id", "left"))


#: The same from every document in every order, for comparison.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT t.doc_id, part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
           {'A': len(words) < 100,
            'B': 100 * len(list_distinct(words)) < 80 * len(words),
            'C': 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * len(text),
            'D': regexp_matches(text, '[#$%&*|]'),
            'E': t.doc_id > min(t.doc_id) OVER (PARTITION BY text)} AS f
    FROM texts t LEFT JOIN labels l ON l.doc_id = t.doc_id
), failed AS (
    SELECT part, good, toxic, (CASE WHEN f.A THEN 'A' ELSE '' END || CASE WHEN f.B THEN 'B' ELSE '' END
        || CASE WHEN f.C THEN 'C' ELSE '' END || CASE WHEN f.D THEN 'D' ELSE '' END || CASE WHEN f.E THEN 'E' ELSE '' END) AS fails,
        count(*) AS n
    FROM judged GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT filter_order, step, filter_order[step] AS own, filter_order[1:step - 1] AS earlier
    FROM orders, (SELECT unnest(range(1, 6)) AS step)
), met AS (
    SELECT *, contains(fails, own) AS failing, len(translate(fails, earlier, '')) < len(fails) AS gone
    FROM failed, steps
), counted AS (
    SELECT part, filter_order, CAST(step AS INT) AS step, own,
           coalesce(sum(n) FILTER (NOT gone AND NOT failing), 0) AS kept,
           coalesce(sum(n) FILTER (NOT gone AND failing), 0) AS removed,
           coalesce(sum(n) FILTER (gone AND failing), 0) AS redundant,
           coalesce(sum(n) FILTER (fails = own), 0) AS unique_fails,
           coalesce(sum(n) FILTER (NOT gone AND failing AND good), 0) AS good_lost,
           coalesce(sum(n) FILTER (NOT gone AND failing AND toxic), 0) AS toxic_lost
    FROM met GROUP BY ALL
)
SELECT part, filter_order, step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM counted
"""
