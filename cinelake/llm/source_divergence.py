"""How differently the sources of a language use its words.

1. A language's vocabulary are the terms that enough of its documents have. Sorted, they get their ordinals.
2. Minimal acyclic transducers hold the vocabulary, each a bounded stretch of it. All documents stream through them and
   come out as counts per ordinal. The driver loads ``LOADED`` transducers at a time and passes them to the tasks, which
   read only documents in their languages; a vocabulary with more takes more passes, not more memory.
3. A source's share of a term, smoothed, is compared with every other source's and with the whole language's. Shares are
   whole billionths, so all sums are exact. Equal differences are ranked by ordinal.

Defined cases: a NULL text, language or source counts as ''; a source without any kept term still has smoothed shares;
in a language without kept terms all sources differ by 0; an empty table gives an empty result; columns other than
``text``, ``lang`` and ``source`` are not read.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.common import in_order, saved
from cinelake.llm.term_transducer import Transducer, term_sets, term_spans
from cinelake.llm.words import by_key, text_chunks

#: Documents of its language that must have a term.
FEWEST = 30
#: Added to every count.
SMOOTHING = 5
#: Bytes of terms in one transducer, and transducers that tasks hold at once.
STRETCH, LOADED = 1 << 21, 8
#: Distinct terms, and occurrences, that a task counts before it hands them on.
TERMS, OCCURRENCES = 500_000, 5_000_000
#: Terms whose shares are compared between all sources in one task.
BLOCK_BITS = 12


def document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of its language's documents each term occurs, as far as this task knows."""
    seen = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, terms in seen.items():
            columns = [pa.array([lang] * len(terms), pa.string()), pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "documents"])
        seen.clear()

    for batch in batches:
        for part, texts in text_chunks(batch):
            for lang, terms in zip(part["lang"].to_pylist(), term_sets(texts)):
                seen[lang].update(terms)
            if sum(map(len, seen.values())) > TERMS:
                yield from counted()
    yield from counted()


def compiled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A transducer for each language in each stretch of the sorted vocabulary."""
    rows = []
    for stretch, part in by_key(batches, "stretch"):
        if part is not None:
            rows.append(part)
            continue
        table = pa.Table.from_batches(rows).to_pandas()
        for lang, own in table.groupby("lang", sort=False):
            made = pickle.dumps(Transducer((t.encode() for t in own["term"]), int(own["position"].iloc[0])))
            yield pa.RecordBatch.from_pylist([{"stretch": stretch, "lang": lang, "transducer": made}])
        rows = []


def vocabulary(docs: DataFrame, fewest: int) -> DataFrame:
    """The kept terms of each ``lang`` with their ``position`` among all, sorted by language and term."""
    met = docs.mapInArrow(document_counts, "lang string, term string, documents long")
    kept = met.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).filter(F.col("documents") >= fewest)
    kept = kept.select("lang", "term", F.octet_length("term").alias("bytes"))
    return saved(in_order(kept, ["lang", "term"], {"bytes": "upto"}, "sorted-terms"), "vocabulary")


def recount(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each term, by ``position``, occurs in each ``source`` of its ``lang``; absent terms have no row."""
    spark = docs.sparkSession
    stretches = terms.withColumn("stretch", F.floor(F.col("upto") / STRETCH)).repartition("stretch").sortWithinPartitions("stretch", "position")
    made = saved(stretches.select("stretch", "lang", "term", "position").mapInArrow(compiled, "stretch long, lang string, transducer binary"), "transducers")
    last, counts = made.agg(F.max("stretch")).first()[0], []
    for low in range(0, -1 if last is None else last + 1, LOADED):
        loaded = defaultdict(list)
        for lang, transducer in made.filter(F.col("stretch").between(low, low + LOADED - 1)).select("lang", "transducer").collect():
            loaded[lang].append(pickle.loads(transducer))
        counts.append(docs.filter(F.col("lang").isin(list(loaded))).mapInArrow(through(spark.sparkContext.broadcast(dict(loaded))), COUNTS))
    none = spark.createDataFrame([], COUNTS)
    return saved(reduce(DataFrame.union, counts, none).groupBy("lang", "source", "position").agg(F.sum("n").alias("n")), "term-counts")


COUNTS = "lang string, source string, position long, n long"


def through(loaded):
    """A task that counts the terms of its documents by the transducers of their languages."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, waiting = defaultdict(list), 0

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in met.items():
                terms, n = np.unique(np.concatenate(found), return_counts=True)
                names = [pa.array([x] * len(terms), pa.string()) for x in (lang, source)]
                yield pa.RecordBatch.from_arrays([*names, pa.array(terms, pa.int64()), pa.array(n, pa.int64())], ["lang", "source", "position", "n"])
            met.clear()

        for batch in batches:
            for part, texts in text_chunks(batch):
                by_lang = defaultdict(list)
                for lang, source, text in zip(part["lang"].to_pylist(), part["source"].to_pylist(), texts):
                    by_lang[lang].append((source, text))
                for lang, own in by_lang.items():
                    own.sort(key=lambda d: d[0])
                    sources = np.array([source for source, _ in own], object)
                    text, starts, ends, number = term_spans([t for _, t in own])
                    for transducer in loaded.value[lang]:
                        words, ordinals = transducer.ordinals(text, starts, ends)
                        order = np.argsort(number[words], kind="stable")
                        ordinals, of = ordinals[order], number[words][order]
                        edges = [0, *(np.flatnonzero(sources[1:] != sources[:-1]) + 1), len(sources)]
                        for a, b in zip(edges, edges[1:]):
                            first, end = np.searchsorted(of, [a, b])
                            if end > first:
                                met[lang, sources[a]].append(ordinals[first:end])
                        waiting += len(ordinals)
                if waiting > OCCURRENCES:
                    yield from counted()
                    waiting = 0
        yield from counted()

    return run


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, rounded down, plus 1."""
    whole = F.call_function("div", (n + SMOOTHING).cast("decimal(19,0)") * F.lit(10**9).cast("decimal(10,0)"), (total + SMOOTHING * terms).cast("decimal(19,0)"))
    return 1 + whole


def block_differences(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums of absolute differences between the shares of every two sources, over one block of a language's terms."""
    names, first, terms = sources["source"].to_pylist(), sources["first"][0].as_py(), sources["terms_here"][0].as_py()
    rows = {name: i for i, name in enumerate(names)}
    table = np.repeat(np.asarray(sources["least"], np.int32)[:, None], terms, axis=1)
    table[[rows[s] for s in shares["source"].to_pylist()], np.asarray(shares["position"]) - first] = shares["p"]
    sums = [np.abs(table[i + 1 :] - table[i]).sum(axis=1, dtype=np.int64) for i in range(len(names))]
    left, right = np.triu_indices(len(names), 1)
    source, langs = pa.array(names, pa.string()), pa.array([sources["lang"][0].as_py()] * len(left), pa.string())
    return pa.table({"lang": langs, "source": source.take(pa.array(left)), "item": source.take(pa.array(right)), "value": np.concatenate(sums)})


def ranked(rows: DataFrame, tie: str, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie)
    rows = rows.withColumn("rank", F.row_number().over(order))
    return rows.filter(F.col("rank") <= most) if most else rows


def source_divergence(docs: DataFrame, fewest: int = FEWEST, top: int = 50) -> DataFrame:
    """Per ``lang`` and ``source``: part 'pair' ranks all other sources (``item``) by how much their term shares differ;
    part 'term' has the ``top`` terms that the source uses most above the language's share.

    ``value`` is the difference in billionths, summed over all terms for pairs.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = vocabulary(docs, fewest)
    counts = recount(docs, terms)
    langs = terms.groupBy("lang").agg(F.min("position").alias("from"), F.max("position").alias("to"))
    langs = docs.select("lang").distinct().join(langs, "lang", "left").withColumn("terms", F.coalesce(F.col("to") - F.col("from") + 1, F.lit(0)))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"]).join(langs, "lang")
    groups = saved(groups.withColumn("in_lang", F.sum("total").over(Window.partitionBy("lang"))), "sources")

    own = counts.join(groups, ["lang", "source"])
    own = own.withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    everywhere = F.sum("n").over(Window.partitionBy("position"))
    above = own.withColumn("value", F.col("p") - share(everywhere, F.col("in_lang"), F.col("terms"))).filter("value > 0")
    above = ranked(above.select("lang", "source", "position", "value"), "position", top).join(terms.select("position", F.col("term").alias("item")), "position")

    block = lambda position: F.shiftright(position, BLOCK_BITS)
    first = F.greatest("from", F.shiftleft("block", BLOCK_BITS))
    blocks = groups.withColumn("block", F.explode(F.sequence(block(F.coalesce("from", F.lit(0))), block(F.coalesce("to", F.lit(0))))))
    blocks = blocks.select(
        "lang", "block", "source", F.coalesce(first, F.lit(0)).alias("first"),
        F.coalesce(F.least("to", F.shiftleft(F.col("block") + 1, BLOCK_BITS) - 1) - first + 1, F.lit(0)).alias("terms_here"),
        F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0).alias("least"),
    )
    shares = own.select("lang", block("position").alias("block"), "source", "position", "p")
    between = shares.groupBy("lang", "block").cogroup(blocks.groupBy("lang", "block")).applyInArrow(block_differences, "lang string, source string, item string, value long")
    between = between.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    between = ranked(between.select("lang", both.alias("two"), "value").select("lang", "two.*", "value"), "item")

    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return between.select(*columns("pair")).union(above.select(*columns("term")))


#: The same from all terms of all documents, for comparison.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT d, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT d) >= 30
), sizes AS (
    SELECT lang, count(*) AS v FROM kept GROUP BY lang
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL
), grouped AS (
    SELECT DISTINCT lang, source FROM docs
), filled AS (
    SELECT g.lang, g.source, k.term, coalesce(n, 0) AS n, v
    FROM grouped g JOIN kept k ON k.lang = g.lang JOIN sizes s ON s.lang = g.lang
         LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term
), shares AS (
    SELECT lang, source, term, n, 1 + (1000000000 * (n + 5)::HUGEINT) // (sum(n) OVER (PARTITION BY lang, source) + 5 * v) AS p,
           1 + (1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 5)::HUGEINT) // (sum(n) OVER (PARTITION BY lang) + 5 * v) AS q
    FROM filled
), pairs AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0)::BIGINT AS value
    FROM grouped a JOIN grouped b ON a.lang = b.lang AND a.source <> b.source
         LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
         LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
), found AS (
    SELECT lang, source, 'pair' AS part, item, value FROM pairs
    UNION ALL SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
