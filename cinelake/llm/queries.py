"""One function per corpus job: ``(spark, folder of tables) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.best_fit import pack_whole
from cinelake.llm.exact_dedup import exact_duplicates
from cinelake.llm.filter_audit import audit_filters
from cinelake.llm.language_id import identify, learn_languages
from cinelake.llm.line_dedup import dedup_lines
from cinelake.llm.mixing import mix
from cinelake.llm.packing import pack
from cinelake.llm.phrase_dedup import cut_repeated_passages
from cinelake.llm.secret_scan import find_secrets
from cinelake.llm.sharding import shard_by_bytes
from cinelake.llm.simhash import near_duplicates
from cinelake.llm.source_divergence import source_divergence
from cinelake.llm.vector_search import search

#: Articles and books count more than notes, and English more than other languages.
MIX_WEIGHTS = {"domain": {"note": 1.0, "article": 3.0, "book": 2.0}, "lang": {"en": 3.0}}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without runs of three or more lines, or over 50 words, that occur earlier."""
    return dedup_lines(table(spark, folder, "documents").select("doc_id", "text"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, and whether it is the one that stays."""
    return exact_duplicates(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken so that domains, languages and sources meet their weights."""
    return mix(table(spark, folder, "documents"), MIX_WEIGHTS).drop("doc_key")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in sixteen shards of nearly equal bytes."""
    return shard_by_bytes(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 35 or more words that occur more than once, as counts and a digest of what is kept."""
    kept = cut_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint over three-word shingles and its component at up to three differing bits."""
    return near_duplicates(table(spark, folder, "documents"), shingle=3, radius=3).drop("doc_key", "component")


def training_rows(docs: DataFrame) -> DataFrame:
    """Documents that language models may learn from; every third, by a checksum of its id, is held out."""
    return docs.filter(~held_out(F.col("doc_id")))


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models of the documents that aren't held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = learn_languages(training_rows(docs))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the fixed patterns' spans, and all spans."""
    spans = F.col("spans")
    of = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    joined = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(joined(F.filter(spans, lambda s: s["kind"] != "password")), 256).alias("base_sha256"),
        joined(spans).alias("spans"), of("password").alias("n_password"),
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return search(vectors, vectors.filter("vec_id % 20 = 0"))


def context_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training windows of up to 2048 tokens."""
    return pack(table(spark, folder, "documents"), tokenizer_file())


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the words that set each apart."""
    return source_divergence(table(spark, folder, "documents"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in all 120 orders."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def whole_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies, whole if it can be, in training windows of up to 4096 tokens."""
    return pack_whole(table(spark, folder, "documents"), tokenizer_file())


def tokenizer_file() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
