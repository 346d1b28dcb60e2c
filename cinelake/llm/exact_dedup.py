"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed by digest, in a folder of its own, which any later session can open again. A batch of
documents is reduced to digests, one row per distinct text is anti-joined with the index by sort-merge, and the texts not
seen before are added. The index side of that join is not shuffled, however much it has grown; its buckets are sorted
files, one per batch, that tasks sort together.

A batch has a name. Adding it again, as after a crash, replaces its entries and keeps the same documents.

Defined cases: a NULL text counts as the empty text; a NULL id is smaller than every other; exactly repeated rows
share an id and are reported alike; an empty batch adds nothing; columns other than ``doc_id`` and ``text`` are
not read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import join_facts, saved
from cinelake.session import hadoop_path_exists, shared_work_dir


class DigestIndex:
    """Digests of all texts seen so far, in table ``name``: digest, the document that stays, and its batch.

    The table's files are in ``folder``, by default one of that name in the shared work folder. ``buckets`` is fixed when
    the index is created; choose it such that a bucket of all digests, some 80 bytes each, suits one task.
    """

    def __init__(self, spark: SparkSession, name: str, buckets: int = 64, folder: str | None = None):
        self.spark, self.name = spark, name
        folder = folder or f"{shared_work_dir(spark)}/{name}"
        if not spark.catalog.tableExists(name):
            spark.sql(
                f"CREATE TABLE {name} (text_sha256 STRING, keep_id BIGINT, batch STRING) USING parquet PARTITIONED BY (batch) "
                f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{folder}'"
            )
            if hadoop_path_exists(spark, folder):
                spark.catalog.recoverPartitions(name)

    def entries(self) -> DataFrame:
        return self.spark.table(self.name).filter("text_sha256 IS NOT NULL")

    def add(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Add the new texts of ``batch``, by default a new one; one row per document of the batch.

        Of equal texts in a batch the largest ``doc_id`` stays, unless another batch held the text before: then that
        batch's document stays. ``group_size`` counts the batch's documents with the text.
        """
        batch = batch or uuid.uuid4().hex
        digests = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")), "digests")
        groups = saved(digests.groupBy("text_sha256").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("group_size")), "digest-groups")
        others = self.entries().filter(F.col("batch") != batch).hint("merge")
        fresh = groups.join(others, "text_sha256", "left_anti").select("text_sha256", F.col("last_id").alias("keep_id"))
        # an entry without digest makes sure that the batch's earlier entries are replaced even if no text is new
        fresh = saved(fresh.union(self.spark.sql("SELECT CAST(NULL AS STRING), CAST(NULL AS BIGINT)")), "new-digests")
        value = batch.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (batch = '{value}') SELECT * FROM {{fresh}}", fresh=fresh)
        facts = saved(groups.join(self.entries().hint("merge"), "text_sha256").drop("last_id"), "digest-facts")
        return join_facts(digests, facts, "text_sha256", "group_size").select(
            "doc_id", "keep_id", "group_size",
            ((F.col("batch") == batch) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            "text_sha256",
        )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Duplicates within ``docs`` alone, through an index of its own."""
    return DigestIndex(docs.sparkSession, f"text_digests_{uuid.uuid4().hex}").add(docs)
