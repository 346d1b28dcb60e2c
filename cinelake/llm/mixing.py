"""Mix sources to target weights by budgeting a domain-language-source tree.

A token budget flows down the tree. At each node it is split among the children by weight; a child can take no more
than its documents hold in the allowed number of epochs, and what it can't take goes to its siblings, by weight.
Because a node's own limit is the sum of its leaves' limits, a shortage reaches the node's siblings only once the
whole node is used up. Each leaf then takes whole epochs of its documents, and of the last epoch a prefix in an
order drawn from the seed.

Defined cases: NULL domains, languages and sources are nodes of their own, with weight 1 unless the weights name
``None``; NULL and blank texts hold no tokens and are taken only with whole epochs; repeated rows are separate
documents; weights of 0 take nothing; an empty table gives an empty result. Columns that don't name a level are
carried along.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.common import free_name, in_order, join_facts, saved, text_key

LEVELS = ("domain", "lang", "source")


def length_domain(text: str = "text") -> Column:
    """Domains by form: notes, articles and books, by length in characters."""
    n = F.coalesce(F.length(text), F.lit(0))
    return F.when(n < 1000, "note").when(n < 10000, "article").otherwise("book")


def weight_of(level: str, weights: Mapping[str | None, float]) -> Column:
    """A node's weight among its siblings: as given, otherwise 1."""
    weight = F.lit(1.0)
    for name, w in weights.items():
        weight = F.when(F.col(level).eqNullSafe(F.lit(name)), float(w)).otherwise(weight)
    return weight


def split_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """``nodes`` with ``share``: what each takes of its parent's ``budget``, by ``weight`` and up to ``limit``.

    Ordered by how soon they fill up, siblings before some point take their limit and the rest share what is left
    in proportion; that point is the first whose proportional share is within its limit.
    """
    filled = F.col("limit") / F.col("weight")
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = family.orderBy(filled.asc_nulls_last(), *LEVELS[: len(parent) + 1])
    left = F.col("budget") - F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.filter("weight > 0").withColumn("_level", F.greatest(left, F.lit(0)) / weights).withColumn("_fits", F.col("_level") <= filled)
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.first(F.when(F.col("_fits"), F.col("_level")), ignorenulls=True).over(everyone)
    return nodes.withColumn("share", F.least(F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit")))).drop("_level", "_fits")


def leaf_budgets(leaves: DataFrame, budget: float, epochs: int, weights: Mapping[str, Mapping[str | None, float]]) -> DataFrame:
    """Each leaf's share of ``budget`` tokens. ``leaves``: the three levels and ``held``, the tokens of each leaf."""
    shares = None
    for depth in range(1, len(LEVELS) + 1):
        path, above = list(LEVELS[:depth]), list(LEVELS[: depth - 1])
        nodes = leaves.groupBy(*path).agg((F.sum("held") * epochs).cast("double").alias("limit")).withColumn("weight", weight_of(path[-1], weights.get(path[-1], {})))
        if shares is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            up = shares.select(*[F.col(c).alias(f"_{c}") for c in above], F.col("share").alias("budget"))
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in above]
            nodes = nodes.join(up, same).drop(*[f"_{c}" for c in above])
        shares = split_budget(nodes, above)
    return shares.select(*LEVELS, "share")


def mix(
    docs: DataFrame,
    weights: Mapping[str, Mapping[str | None, float]],
    budget: int | None = None,
    epochs: int = 2,
    seed: int = 7,
    domain: Column | None = None,
) -> DataFrame:
    """How often each document is taken (``copies``), with its levels and ``tokens``.

    ``weights`` maps a level to the weights of its nodes. ``budget`` is in tokens (words) and defaults to what the
    corpus holds. Of its last, partial epoch a leaf takes the shortest prefix that reaches its share.
    """
    levels = {"domain": length_domain() if domain is None else domain, "lang": F.col("lang"), "source": F.col("source")}
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = docs.select("doc_id", *[c.cast("string").alias(name) for name, c in levels.items()], words.alias("tokens"), text_key().alias("doc_key"))
    rows = rows.withColumn("leaf", F.to_json(F.struct(*LEVELS))).withColumn("draw", F.xxhash64(F.lit(seed), "doc_key"))
    placed = saved(in_order(rows, ["leaf", "draw", "doc_key"], {"tokens": "upto"}, "mix-order"), "mix-rows")
    leaves = saved(placed.groupBy("leaf", *LEVELS).agg(F.sum("tokens").alias("held"), F.count("*").alias("docs"), F.min(F.col("upto") - F.col("tokens")).alias("start")), "mix-leaves")
    if budget is None:
        budget = leaves.agg(F.sum("held")).first()[0] or 0
    shares = leaf_budgets(leaves, budget, epochs, weights).select(F.to_json(F.struct(*LEVELS)).alias("leaf"), "share")
    whole = F.when(F.col("held") > 0, F.floor(F.col("share") / F.col("held"))).otherwise(0)
    plan = leaves.join(shares, "leaf", "left").fillna(0.0, ["share"]).withColumn("whole", whole)
    plan = saved(plan.select("leaf", "docs", "start", "whole", (F.col("share") - F.col("whole") * F.col("held")).alias("rest")), "mix-plan")
    last = (F.col("upto") - F.col("tokens") - F.col("start") < F.col("rest")).cast("int")
    return join_facts(placed, plan, "leaf", "docs").select("doc_id", *LEVELS, "tokens", (F.col("whole") + last).cast("int").alias("copies"), "doc_key")


def take(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """``docs``, each row as often as ``mixed`` takes it; columns as before."""
    key, copies = free_name(docs, "doc_key"), free_name(docs, "copies")
    chosen = mixed.filter("copies > 0").groupBy(F.col("doc_key").alias(key)).agg(F.max("copies").alias(copies))
    rows = docs.withColumn(key, text_key()).join(chosen, key)
    return rows.withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns)
