"""Join and ordering helpers that stay safe at any data size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.session import materialize

# Largest dimension (in rows) that is broadcast to every task. A genre list is a
# few dozen rows; the bound protects executors if a dimension ever grows.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_bounded(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Return ``dim`` with a broadcast hint when it has at most ``max_rows`` rows.

    The row count is measured, not estimated; beyond the bound the dimension is
    returned unhinted and Spark shuffles both sides (with adaptive execution
    free to switch strategy at run time).
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order``, without funnelling rows into one task.

    A window without ``partitionBy`` would move every row to a single task. Here
    the rows are range-partitioned on the order, each range is sorted locally,
    and a position is the number of rows in earlier ranges plus the rank inside
    the range. Only one count per range (a few hundred numbers) is aggregated
    globally. The order must be total (ties make positions arbitrary).
    """
    # An explicit partition count keeps adaptive execution from merging ranges,
    # so the partition ids seen by both branches below are the same.
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # monotonically_increasing_id puts the partition id in the upper 31 bits and
    # the row's index within the partition in the lower 33 bits. The tagged rows
    # are checkpointed: the counts and the positions below must see the very
    # same range split, which a second evaluation (a fresh sample of the range
    # bounds) would not guarantee.
    tagged = materialize(
        ranged.withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One row per range: bounded by the number of partitions, safe to broadcast.
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local") + 1).cast("int")
    )
    return out.drop("_part", "_mono", "_local", "_offset")
