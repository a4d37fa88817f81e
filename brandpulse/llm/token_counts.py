"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Documents arrive in batches of inserts, revisions and deletes. A batch is turned
into signed deltas against what is known of each document, and only those are
added to the totals; nothing is ever recounted. Every batch writes one folder of
entries and one of deltas and is committed by a marker of its own, so running a
batch again changes nothing, whether it had finished or been cut short.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from brandpulse.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, encode_word, read_ranks
from brandpulse.llm.common import documents, has_long_run, tokenizer_folder
from brandpulse.session import scratch_location

KEYS = ["source", "lang", "tokenizer"]
ENTRY = "doc_id long, source string, lang string, tokenizer string, tokens long, live boolean"
DELTA = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], tokenizer: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` of every row, and ``deleted`` if there; a null text has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("long")
    def counted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding(tokenizer, pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        words = regex.compile(SPLIT_PATTERN)

        def size(text: str) -> int:
            if has_long_run(text):
                return sum(len(encode_word(w.encode(), shared.value)) for w in words.findall(text))
            return len(encoding.encode_ordinary(text))

        for column in texts:
            yield pa.array([size(t) if t else 0 for t in column.to_pylist()], pa.int64())

    return docs.select(F.col("doc_id").cast("long"), "source", "lang", F.lit(tokenizer).alias("tokenizer"),
                       counted("text").alias("tokens"), *(["deleted"] if "deleted" in docs.columns else []))


class TokenTotals:
    """The store of one set of totals, below ``path`` in storage that the cluster shares."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _committed(self) -> list[str]:
        """Names of the committed batches, in the order of their names."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/deltas")
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(root):
            return []
        return sorted(s.getPath().getName().removeprefix("batch=") for s in files.listStatus(root)
                      if files.exists(self.spark._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))

    def _read(self, kind: str, batches: list[str], schema: str) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], f"{schema}, batch string")
        folder = f"{self.path}/{kind}"
        return self.spark.read.schema(f"{schema}, batch string").option("basePath", folder).parquet(
            *(f"{folder}/batch={b}" for b in batches))

    def known(self, before: str | None = None) -> DataFrame:
        """The latest entry of every document and tokenizer, deleted ones included."""
        batches = [b for b in self._committed() if before is None or b < before]
        return (self._read("entries", batches, ENTRY).groupBy("doc_id", "tokenizer")
                .agg(F.max_by(F.struct("source", "lang", "tokens", "live"), "batch").alias("last"))
                .select("doc_id", "last.source", "last.lang", "tokenizer", "last.tokens", "last.live"))

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply one batch; False if it was committed before.

        ``changes`` has the columns of ``count_tokens`` and may have ``deleted``.
        Batches apply in the order of their names; one whose name sorts before a
        committed batch is refused. If a batch names a document more than once for
        a tokenizer, a deletion wins, then the highest count. Rows without an id
        can't be revised: each counts as a document of its own.
        """
        done = self._committed()
        if batch in done:
            return False
        if done and batch < done[-1]:
            raise ValueError(f"batch {batch} comes before {done[-1]}, which is committed")
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", F.lit(False))
        live = ~F.coalesce("deleted", F.lit(False))
        rows = changes.select("doc_id", *KEYS, F.coalesce("tokens", F.lit(0)).alias("tokens"), live.alias("live"))
        first = W.partitionBy("doc_id", "tokenizer").orderBy("live", F.desc("tokens"), "source", "lang")
        named = (rows.where("doc_id is not null").withColumn("n", F.row_number().over(first)).where("n = 1").drop("n"))
        named.unionByName(rows.where("doc_id is null and live")).write.mode("overwrite").parquet(
            f"{self.path}/entries/batch={batch}")
        new = self._read("entries", [batch], ENTRY).drop("batch")
        old = self.known(before=batch).where("live and doc_id is not null").join(
            new.select("doc_id", "tokenizer"), ["doc_id", "tokenizer"], "left_semi") if done else new.limit(0)
        signed = new.where("live").withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1)))
        (signed.groupBy(*KEYS).agg(F.sum("sign").cast("long").alias("documents"),
                                   F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
         .where("documents != 0 or tokens != 0").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/deltas/batch={batch}"))
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens``: the sum of all committed deltas."""
        return (self._read("deltas", self._committed(), DELTA).groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents != 0 or tokens != 0"))


def commit_documents(store: TokenTotals, batch: str, docs: DataFrame, tokenizers: str | None = None) -> bool:
    """Count the tokens of ``docs`` and commit them as one batch; rows whose ``deleted`` is true leave the totals."""
    name = RANK_FILE.split(".")[0]
    ranks = read_ranks(os.path.join(tokenizer_folder(tokenizers), RANK_FILE))
    return store.commit(batch, count_tokens(docs, ranks, name))


def corpus_token_totals(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a first load of all documents."""
    store = TokenTotals(spark, scratch_location(spark, "token_totals"))
    commit_documents(store, "first_load", documents(spark, tables), tokenizers)
    return store.totals()
