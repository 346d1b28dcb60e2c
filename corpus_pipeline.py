"""The corpus pipeline: from raw documents to packed training windows.

``STAGES`` lists its stages in order. Each takes ``(spark, docs, folder of tables)`` and returns what the next one
works on; ``run`` writes every stage's result to the shared work folder and reads it again, so that a lost executor
costs one stage at most. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import free_name, saved, text_key
from cinelake.llm.language_id import identify, learn_languages
from cinelake.llm.line_dedup import dedup_lines
from cinelake.llm.mixing import mix, take
from cinelake.llm.packing import pack
from cinelake.llm.queries import MIX_WEIGHTS, table, tokenizer_file, training_rows
from cinelake.llm.simhash import near_duplicates


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled documents teach."""
    model = learn_languages(training_rows(docs).select("doc_id", "text", "lang"))
    judged = identify(docs, model, docs.columns)
    return judged.filter(~F.col(judged.columns[-1])["rejected"]).select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without runs of lines seen before; those left without any text go."""
    return dedup_lines(docs).filter(F.trim("text", F.lit(" \n\r\t")) != "").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id. Repeated rows count as one document.

    If no id of a group is known, one of its texts stays all the same. NULL texts are near-duplicates of empty ones.
    """
    key = free_name(docs, "doc_key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key"))["doc_key"]
    kept = near_duplicates(docs, shingle=3, radius=3).groupBy("component").agg(first.alias(key)).select(key)
    return docs.withColumn(key, text_key()).join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def weighted(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the proportions that training wants; sources that are short are repeated."""
    return take(docs, mix(docs, MIX_WEIGHTS))


def windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's pieces in training windows."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("language ID", known_languages),
    ("line dedup", new_lines),
    ("SimHash near-dedup", one_of_each),
    ("mixing sources", weighted),
    ("packing", windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
