"""Delete runs of lines that already occur earlier in the corpus.

A run counts if it has ``window`` lines, or fewer with more than ``long`` words in all. Every window of ``window``
consecutive lines, and every shorter one with that many words, chooses its least line hash as fingerprint
(winnowing), so two equal windows are certain to share one. Only windows whose fingerprint was chosen at several
places can be repeats. A window goes if the same lines occur earlier: in a document with a smaller id, or further up
in the same one. Of a longer run, every window occurs earlier too; as they overlap, the whole run goes, as far as it
reaches to both sides. The earliest one stays.

Defined cases: blank lines are no part of runs and always stay; a NULL text has no lines and stays NULL; NULL ids
come first; exactly repeated rows are one document and are reported alike; words are separated by white space; other
columns are carried along.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import free_name, join_facts, saved, text_key


def filled(line: Column) -> Column:
    return F.trim(line) != ""


def line_windows(docs: DataFrame, window: int, long: int) -> DataFrame:
    """Each document's windows: ``at``, the line it starts with; ``n``, its number of lines; ``mark``, its fingerprint, and ``mark_at``; ``lines``, its hash."""
    full = F.filter(F.split("text", "\n"), filled)
    hashes = F.transform(full, lambda line: F.xxhash64(line))
    words = F.transform(full, lambda line: F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")))
    docs = docs.select("doc_id", text_key().alias("doc_key"), hashes.alias("hashes"), words.alias("words")).distinct().filter(F.size("hashes") > 0)

    def of_size(n: int) -> Column:
        def one(at: Column) -> Column:
            lines = F.slice("hashes", at + 1, n)
            mark = F.array_min(lines)
            return F.struct(at.alias("at"), F.lit(n).alias("n"), mark.alias("mark"), (at + F.array_position(lines, mark)).alias("mark_at"), F.xxhash64(lines, F.hash(lines)).alias("lines"))

        starts = F.slice(F.sequence(F.lit(0), F.size("hashes")), 1, F.greatest(F.size("hashes") - n + 1, F.lit(0)))
        if n < window:
            starts = F.filter(starts, lambda at: reduce(add, [F.get("words", at + i) for i in range(n)]) > long)
        return F.transform(starts, one)

    return docs.select("doc_id", "doc_key", F.inline(F.concat(*[of_size(n) for n in range(1, window + 1)])))


def repeated_lines(docs: DataFrame, window: int, long: int) -> DataFrame:
    """Per document with repeats: ``doc_key`` and ``repeated``, the numbers (from 0) of its filled lines to delete."""
    windows = saved(line_windows(docs, window, long), "line-windows")
    places = windows.groupBy("mark").agg(F.count("*").alias("windows"), F.min(F.struct("doc_key", "mark_at")).alias("a"), F.max(F.struct("doc_key", "mark_at")).alias("b"))
    marks = saved(places.filter("a != b").select("mark", "windows"), "line-marks")
    matched = saved(join_facts(windows, marks, "mark", "windows").drop("windows"), "line-matches")
    first = matched.groupBy("lines").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "doc_key", "at")).alias("first"))
    first = saved(first.filter("times > 1"), "line-runs")
    later = join_facts(matched, first, "lines", "times").filter(F.struct("doc_id", "doc_key", "at") != F.col("first"))
    return later.groupBy("doc_key").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("n") - 1)))).alias("repeated"))


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of ``value``, which is computed once however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def without_lines(text: Column, repeated: Column) -> Column:
    """``text`` without the filled lines numbered ``repeated``: the stretches between them, in linear time."""

    def between(x: Column) -> Column:
        stretch = lambda end, i: F.slice(x["lines"], F.get(x["edges"], i) + 2, F.get(x["edges"], i + 1) - F.get(x["edges"], i) - 1)
        return F.array_join(F.flatten(F.transform(F.slice(x["edges"], 2, F.size(x["edges"])), stretch)), "\n")

    def cut(x: Column) -> Column:
        gone = F.array_sort(F.transform(repeated, lambda n: F.get(x["filled"], n)))
        edges = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(x["lines"])))
        return let(F.struct(x["lines"].alias("lines"), edges.alias("edges")), between)

    places = lambda lines: F.filter(F.transform(lines, lambda line, i: F.when(filled(line), i)), lambda i: i.isNotNull())
    return let(F.split(text, "\n"), lambda lines: let(F.struct(lines.alias("lines"), places(lines).alias("filled")), cut))


def dedup_lines(docs: DataFrame, window: int = 3, long: int = 50) -> DataFrame:
    """``docs`` without later repeated runs of ``window`` or more lines or over ``long`` words, and with ``n_lines`` and ``n_removed``."""
    key, repeated, n_lines, n_removed = (free_name(docs, c) for c in ("doc_key", "repeated", "n_lines", "n_removed"))
    cuts = repeated_lines(docs.select("doc_id", "text"), window, long).select(F.col("doc_key").alias(key), F.col("repeated").alias(repeated))
    text = F.when(F.col(repeated).isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col(repeated)))
    joined = docs.withColumn(key, text_key()).join(cuts, key, "left")
    return joined.select(
        *[text.alias(c) if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce(F.size(F.filter(F.split("text", "\n"), filled)), F.lit(0)).alias(n_lines),
        F.coalesce(F.size(repeated), F.lit(0)).alias(n_removed),
    )
