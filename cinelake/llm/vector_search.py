"""Nearest neighbours by inner product: inverted lists scanned dimension by dimension.

Vectors get one more component that makes them equally long, so that the largest inner product is the least distance.
Lists are the cells of centroids fitted on a sample; every vector is indexed. A query looks into as many of the lists
nearest to it as the sample shows to be needed. There, vectors and queries are turned by one random rotation, after
which the distance over the first columns foretells the whole. Columns are read in blocks, and after each block a test
drops the candidates that can hardly come among the nearest any more: the nearest in the sample bound how far off
they may be. The scores of the rest are computed from the original vectors in double precision. All queries that look
into a list are scanned together, as matrix products while most candidates are left and one by one after that.

Lists are split into parts of bounded size, and a query meets each part separately, so a vector that occurs in a third
of all rows fills more parts, not a larger one.

Defined cases: vectors that are NULL, zero, or hold NULL or non-finite components take no part, nor do NULL ids and
vectors of another length than most; ties go to the smaller id; rows that repeat an id are one candidate; a query whose
lists hold fewer candidates than asked for looks into all lists, without dropping any.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.common import saved
from cinelake.llm.words import by_key

#: Vectors that centroids are fitted on, on average; drawn by hash.
SAMPLE = 20_000
#: Vectors in one part of a list.
PART = 8192
#: Columns read before each test, and how many standard errors a candidate must be off to be dropped.
COLUMNS, ERRORS = 16, 2.1
#: Share of candidates below which the rest are compared one by one, and pairs compared at once.
FEW, PAIRS = 0.02, 1 << 20
MOST_LISTS = 4096
#: Share of the nearest vectors that the probed lists should hold, and sampled queries it is measured on.
COVERED, QUERIES = 0.97, 200


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that take part."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0) & ~F.exists("embedding", bad))
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("embedding") == (size[0] if size else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def equal_length(x: np.ndarray, longest: float) -> np.ndarray:
    """``x`` with a component that brings each row to the length ``longest``."""
    return np.column_stack([x, np.sqrt(np.maximum(longest**2 - (x**2).sum(axis=1), 0))])


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x**2).sum(axis=1)[:, None] - 2 * x @ y.T + (y**2).sum(axis=1)


def own_lists(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([distances(part, centres).argmin(axis=1) for part in np.array_split(x, len(x) // 4096 + 1)])


def enough_probes(x: np.ndarray, centres: np.ndarray, k: int) -> int:
    """How many of its nearest lists a query must look into to meet ``COVERED`` of its ``k`` nearest, by the sample ``x``."""
    drawn = np.random.default_rng(2).permutation(len(x))[:QUERIES]
    queries = x[drawn]
    queries[:, -1] = 0
    scores = queries @ x.T
    scores[np.arange(len(drawn)), drawn] = -np.inf
    order = distances(queries, centres).argsort(axis=1).argsort(axis=1)
    near = np.argsort(-scores, axis=1)[:, : min(k, len(x) - 1)]
    ranks = np.take_along_axis(order, own_lists(x, centres)[near], axis=1)
    return int(np.quantile(ranks, COVERED)) + 1 if ranks.size else len(centres)


def centroids(x: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """k-means on the sample ``x``."""
    x = np.unique(x, axis=0)
    rng = np.random.default_rng(0)
    centres = x[rng.choice(len(x), min(lists, len(x)), replace=False)]
    for _ in range(rounds):
        own = own_lists(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        sizes = np.bincount(own, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(1).normal(size=(size, size)))[0]


def farthest(queries: np.ndarray, sample: np.ndarray, within: np.ndarray, k: int, longest: float) -> np.ndarray:
    """The squared distance at which a query has ``2 * k`` vectors of the sample, so that more than ``k`` pass the tests.

    ``within`` marks the sample's vectors in lists that the query looks into. One more is counted, as the query may be
    in the sample itself; rounding errors are allowed for. Infinite if there are too few.
    """
    count = 2 * k + 1
    if len(sample) < count:
        return np.full(len(queries), np.inf)
    scores = np.where(within, queries @ sample.T, -np.inf)
    return ((queries**2).sum(axis=1) + longest**2) * (1 + 1e-9) - 2 * np.partition(scores, -count, axis=1)[:, -count]


def candidates(turned: np.ndarray, queries: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (rows of ``queries``, rows of ``turned``) that may lie within the query's bound."""
    size, left, so_far = turned.shape[1], None, np.zeros((len(queries), len(turned)))
    for at in range(0, size, COLUMNS):
        read = min(at + COLUMNS, size)
        limits = bounds * (read / size * (1 + ERRORS / np.sqrt(read)) ** 2 if read < size else 1)
        if left is None:
            so_far += distances(queries[:, at:read], turned[:, at:read])
            stay = so_far <= limits[:, None]
            if read == size or np.count_nonzero(stay) < FEW * stay.size:
                left, so_far = np.nonzero(stay), so_far[stay]
        else:
            so_far += ((queries[left[0], at:read] - turned[left[1], at:read]) ** 2).sum(axis=1)
            stay = so_far <= limits[left[0]]
            left, so_far = (left[0][stay], left[1][stay]), so_far[stay]
    return left


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores, every id once; ties go to the smaller id."""
    order = np.lexsort((-scores, ids, query))
    again = (query[order][1:] == query[order][:-1]) & (ids[order][1:] == ids[order][:-1])
    order = order[np.append(True, ~again)[: len(order)]]
    order = order[np.lexsort((ids[order], -scores[order], query[order]))]
    return order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]


HITS = "query_id long, vec_id long, score double"


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, lists: int | None = None, probes: int | None = None) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries`` (both vec_id, embedding), but for the query's own id."""
    spark = vectors.sparkSession
    rows = saved(usable(vectors), "vectors")
    n, longest = rows.agg(F.count("*"), F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lists = lists or min(MOST_LISTS, max(1, round(2 * n ** (1 / 3))))
    drawn = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < max(SAMPLE / n, 0) * (1 << 20)).dropDuplicates(["vec_id"]).select("embedding").toArrow()
    if not drawn.num_rows:
        drawn = rows.select("embedding").limit(1).toArrow()
    sample = equal_length(matrix(drawn["embedding"].combine_chunks()), longest)
    centres = centroids(sample, lists)
    probes = probes or enough_probes(sample, centres, k)
    turn = rotation(centres.shape[1])
    fitted = spark.sparkContext.broadcast((centres, turn, sample[:, :-1], own_lists(sample, centres)))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The list of each vector."""
        for batch in batches:
            own = own_lists(equal_length(matrix(batch["embedding"]), longest), fitted.value[0])
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], pa.array(own, pa.int32())], ["vec_id", "embedding", "list"])

    def aim(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lists that each query looks into, and how far off its nearest may be."""
        centres, _, sample, own = fitted.value
        step = max(1, PAIRS // len(sample))
        for batch in batches:
            for part in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                x = matrix(part["embedding"])
                near = np.argsort(distances(np.column_stack([x, np.zeros(len(x))]), centres), axis=1)[:, :probes]
                looked = np.zeros((len(x), len(centres)), bool)
                np.put_along_axis(looked, near, True, axis=1)
                bounds = farthest(x, sample, looked[:, own], k, longest)
                columns = [part["vec_id"], part["embedding"], pa.array(bounds), pa.array(list(near.astype(np.int32)), pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "embedding", "bound", "lists"])

    indexed = saved(rows.mapInArrow(assign, "vec_id long, embedding array<float>, list int"), "vector-lists")
    parts = indexed.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))  # a row per list
    cell = lambda part: (F.col("list").cast("long") * (1 << 32) + part).alias("cell")
    stored = indexed.join(F.broadcast(parts), "list").select(cell(F.pmod(F.xxhash64("vec_id"), "parts")), F.lit(0).alias("kind"), "vec_id", "embedding", F.lit(0.0).alias("bound"))
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, kept, turned = [], [], None
        for _, part in by_key(batches, "cell"):
            if part is None:
                ids, kept, turned = [], [], None
                continue
            first = int(np.count_nonzero(np.asarray(part["kind"]) == 0))
            if first:
                ids.append(np.asarray(part["vec_id"].slice(0, first)))
                kept.append(matrix(part["embedding"].slice(0, first)))
            if first == part.num_rows or not ids:
                continue
            if turned is None:
                ids, kept = [np.concatenate(ids)], [np.concatenate(kept)]
                turned = equal_length(kept[0], longest) @ fitted.value[1]
            step = max(1, PAIRS // len(turned))
            for own in (part.slice(at, step) for at in range(first, part.num_rows, step)):
                x, asking = matrix(own["embedding"]), np.asarray(own["vec_id"])
                query, near = candidates(turned, np.column_stack([x, np.zeros(len(x))]) @ fitted.value[1], np.asarray(own["bound"]))
                other = asking[query] != ids[0][near]
                query, near = query[other], near[other]
                scores = np.einsum("ij,ij->i", kept[0][near], x[query])
                top = best(query, ids[0][near], scores, k)
                hits = [asking[query[top]], ids[0][near[top]], scores[top]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in hits], ["query_id", "vec_id", "score"])

    def found(asked: DataFrame) -> DataFrame:
        """The best hits of queries (vec_id, embedding, bound) in each ``list`` that they look into."""
        asked = asked.join(F.broadcast(parts), "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        asked = asked.select(cell(F.col("part")), F.lit(1).alias("kind"), "vec_id", "embedding", "bound")
        return stored.unionByName(asked).repartition("cell").sortWithinPartitions("cell", "kind").mapInArrow(scan, HITS)

    asked = saved(usable(queries).mapInArrow(aim, "vec_id long, embedding array<float>, bound double, lists array<int>"), "vector-queries")
    hits = saved(found(asked.select("vec_id", "embedding", "bound", F.explode("lists").alias("list"))), "vector-hits")
    answered = hits.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).filter(F.col("n") >= k)
    short = asked.join(answered, F.col("vec_id") == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        every = F.explode(F.sequence(F.lit(0), F.lit(len(centres) - 1)))
        hits = hits.union(found(short.select("vec_id", "embedding", F.lit(np.inf).alias("bound"), every.alias("list"))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
