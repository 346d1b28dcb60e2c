"""Helpers the corpus operators share: written intermediates, hot-key joins and global running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.session import stored

#: A key is hot when it holds more than one row in so many; hence there are never more hot keys than this.
HOT_SHARE = 1000


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read again.

    Later steps reread these files when an executor is lost, instead of repeating the work, and joins on
    them start from fresh shuffles, which adaptive execution can split.
    """
    return stored(df, label)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A document's identity: its id and its whole text. Rows repeated exactly share it; NULLs have one too."""
    return F.concat_ws(":", F.coalesce(F.col(doc_id).cast("string"), F.lit("none")), F.md5(F.coalesce(F.col(text), F.lit(""))))


def join_facts(rows: DataFrame, facts: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` to ``facts`` (one row per key, ``size`` counting the key's rows).

    One key may hold a third of all rows. Keys above a thousandth of the rows are at most a thousand, so
    their facts are broadcast and their rows stay where they are; only the others are shuffled.
    """
    total = facts.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) > max(total // HOT_SHARE, 1)
    few = F.broadcast(facts.filter(hot))
    return rows.join(few, key).unionByName(rows.join(few.select(key), key, "left_anti").join(facts.filter(~hot), key))


def in_order(rows: DataFrame, order: Sequence[str], totals: dict[str, str], label: str) -> DataFrame:
    """``rows`` with ``position`` (from 0) in the order of ``order`` and a running total of each column in ``totals``.

    ``totals`` maps a column to the name of its total, which includes the row itself. The order is a range
    partitioning; each partition numbers its own rows and adds what the partitions before it hold, so no task
    sees more than its range. ``order`` should name columns that tell rows of a large group apart.
    """
    ordered = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()), label)
    ordered = ordered.withColumn("_part", F.shiftright("_row", 33))
    sums = {"position": F.lit(1), **{name: F.col(c) for c, name in totals.items()}}
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("_part").agg(*[F.sum(c).alias(f"_{name}") for name, c in sums.items()])
    parts = parts.select("_part", *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in sums])
    so_far = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    counted = ordered.select("*", *[F.sum(c).over(so_far).alias(name) for name, c in sums.items()])
    counted = counted.join(F.broadcast(parts), "_part")
    kept = [c for c in rows.columns]
    return counted.select(*kept, *[(F.col(name) + F.col(f"_{name}") - int(name == "position")).cast("long").alias(name) for name in sums])
