"""From raw documents to token ids: the corpus stages in order.

``STAGES`` lists (name, function). Each function takes the session, what the stage
before it kept, and the folder of the tables; ``run`` writes every result as
Parquet to the cluster's shared folder and reads it again for the next stage, so
a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm import byte_bpe, decontamination, language, simhash, suffix_dedup
from brandpulse.llm.common import documents, small_batches, tokenizer_folder
from brandpulse.session import scratch_location
from brandpulse.sources.sinks import save_table
from brandpulse.sources.tables import read_table

# Above all ids that documents have.
LATER = 1 << 61


def _with_row(docs: DataFrame) -> DataFrame:
    """``doc_id, text, row``: what an operator reads, and all columns but the text, which no result replaces then."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language is clear; a missing ``lang`` is filled in.

    Null texts, texts without letters and ties are not clear. An empty table stays empty.
    """
    small_batches(spark)
    told = language.identify(_with_row(docs), language.learn(docs)).where("not rejected")
    return told.select("row.*", "text", F.col("lang_pred").alias("_told")).withColumn(
        "lang", F.coalesce("lang", "_told")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of near duplicates, the document with the smallest id; texts without an id stay, once each."""
    small_batches(spark)
    first = (simhash.near_duplicate_groups(docs, words=4, distance=4)
             .where("doc_id = component_id").select("doc_id").distinct())
    return (docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null").dropDuplicates(["text"])))


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without strings that an earlier document has; one that had nothing else is left empty.

    Documents that reproduce a benchmark item go in the next stage. They count as later than
    all others here, so that none takes the last copy of a clean passage with it.
    """
    small_batches(spark)
    # Stored, as the operator reads its input several times.
    going = save_table(_leaks(docs, F.col("doc_id").cast("long"), tables), scratch_location(spark, "leaks"))
    later = F.when(F.col("_leak").isNotNull(), F.lit(LATER)).otherwise(F.lit(0))
    ordered = _with_row(docs).join(going, F.col("doc_id") == F.col("_leak"), "left").select(
        (F.col("doc_id") + later).alias("doc_id"), "text", "row")
    rest = suffix_dedup.remove_repeated_bytes(ordered).select("row.*", suffix_dedup.whole_characters("kept").alias("text"))
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def _leaks(docs: DataFrame, key: Column, tables: str) -> DataFrame:
    """``_leak``: the keys of documents that reproduce a benchmark item."""
    items = read_table(docs.sparkSession, tables, "benchmark")
    found = decontamination.find_benchmark_passages(docs.select(key.alias("doc_id"), "text"), items)
    return found.where("doc_id is not null").select(F.col("doc_id").alias("_leak")).distinct()


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that reproduce no benchmark item; those without an id are told apart by their text."""
    small_batches(spark)

    def clean(some: DataFrame, key: Column) -> DataFrame:
        return some.join(_leaks(some, key, tables), key == F.col("_leak"), "left_anti")

    return (clean(docs.where("doc_id is not null"), F.col("doc_id").cast("long"))
            .unionByName(clean(docs.where("doc_id is null"), F.xxhash64("text"))))


def as_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    small_batches(spark)
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_folder(), byte_bpe.RANK_FILE))
    rows = byte_bpe.encode(docs, ranks)
    same = byte_bpe.decode("ids", ranks, spark) == F.coalesce("text", F.lit("")).cast("binary")
    return rows.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids",
                       same.alias("round_trip"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_strings", without_repeats),
    ("benchmarks", without_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = documents(spark, sf_dir)
    folder = scratch_location(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
