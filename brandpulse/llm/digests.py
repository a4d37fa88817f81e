"""Locality-sensitive document fingerprints: quartile bucket digests.

Every three adjacent bytes hash to one of ``BUCKETS`` counters. The digest holds
the quartile of each counter among all of them (two bits) and the text's length
on a logarithmic scale. Two digests differ by the distance of their quartiles,
where opposite ends weigh double, plus a bounded amount for their lengths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.common import NO_ID, documents, order_key

BUCKETS = 512
LENGTH_STEPS = 32
BYTES_AT_ONCE = 1 << 18
# Quartiles 0 to 3 apart.
_PENALTY = np.array([0, 1, 2, 6], np.int64)


def bucket_counts(text: bytes) -> np.ndarray:
    """How often each bucket is hit by three adjacent bytes of ``text``."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(0, len(text) - 2), BYTES_AT_ONCE):
        b = np.frombuffer(text[start:start + BYTES_AT_ONCE + 2], np.uint8).astype(np.uint32)
        mixed = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) + b[2:] * np.uint32(0xC2B2AE3D)
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        counts += np.bincount(mixed >> np.uint32(23), minlength=BUCKETS)
    return counts


def digest(text: bytes) -> str:
    """Two hex digits for the length, then the quartiles, four to a byte."""
    counts = bucket_counts(text)
    low, middle, high = np.partition(counts, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4])[
        [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    quartiles = (counts > low).astype(np.uint8) + (counts > middle) + (counts > high)
    codes = quartiles.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    length = min(255, round(8 * np.log2(len(text) + 1)))
    return bytes([length]).hex() + codes.astype(np.uint8).tobytes().hex()


def difference(one: str, two: str) -> float:
    """0 for equal digests, at most 1."""
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (one, two))
    quartiles = [(x[1:, None] >> np.array([0, 2, 4, 6], np.uint8)) & 3 for x in (a, b)]
    apart = _PENALTY[np.abs(quartiles[0].astype(np.int8) - quartiles[1].astype(np.int8))].sum()
    length = min(abs(int(a[0]) - int(b[0])), LENGTH_STEPS)
    return float(apart + length) / (_PENALTY[-1] * BUCKETS + LENGTH_STEPS)


def likeness(one: str, two: str) -> float:
    """1 for equal digests; texts with nothing in common come near 0."""
    # Unrelated quartiles are about 1.6 apart on average, well below the largest difference.
    return max(0.0, 1.0 - difference(one, two) * _PENALTY[-1] / 1.6)


def with_digest(docs: DataFrame, column: str = "fingerprint") -> DataFrame:
    """``docs`` with the digest of ``text`` in ``column``; a null text counts as empty."""

    @F.pandas_udf("string")
    def taken(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: digest((t or "").encode()))

    return docs.withColumn(column, taken("text"))


def _range_of(bounds: list[int]):
    @F.pandas_udf("int")
    def placed(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(bounds, np.int64), ids.to_numpy(), side="right").astype(np.int32))
    return placed


def beside_next(docs: DataFrame) -> DataFrame:
    """Documents in ranges of ascending ``doc_id``, each with what follows its last one.

    Returns ``part, doc, text, doc_id, own``. The first document of a range goes to
    the range before it as well (``own`` false there); that of the first range goes
    to the last. Finding the ranges reads ids only.
    """
    docs = docs.select("doc_id", "text", order_key().alias("doc"))
    parts = 4 * max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = docs.select("doc").approxQuantile("doc", [i / parts for i in range(1, parts)], 0.1 / parts)
    part = _range_of(sorted({min(int(c), NO_ID) for c in cuts}))("doc")
    firsts = sorted(docs.select("doc", part.alias("part")).groupBy("part").agg(F.min("doc")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    @F.pandas_udf("array<int>")
    def also_before(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: [before[i]] if i in before else [])

    here = F.struct("part", F.lit(True).alias("own"))
    there = F.transform("before", lambda p: F.struct(p.alias("part"), F.lit(False).alias("own")))
    return (docs.withColumn("part", part).withColumn("before", also_before("doc"))
            .withColumn("to", F.explode(F.concat(F.array(here), there)))
            .select(F.col("to.part").alias("part"), "doc", "text", "doc_id", F.col("to.own").alias("own")))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Each text against an edited copy of itself and against the document after it.

    The edited copy has its last ``floor(n / 2)`` characters replaced by the first
    as many (or all) of the next document in ascending ``doc_id``; the first one
    follows the last. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.

    A null text counts as empty and a null id as the largest; rows with one id
    are in order of their text. Other columns are ignored.
    """
    laid = beside_next(docs)
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Descending, so the document after the current one has just gone by. In each
    # part, what was sent from the next part comes first: it follows all others.
    laid = (laid.repartition(parts, "part").sortWithinPartitions(
        "part", "own", F.when(F.col("own"), F.col("doc")).desc(), F.when(F.col("own"), F.col("text")).desc(),
        F.when(~F.col("own"), F.col("doc")).desc(), F.when(~F.col("own"), F.col("text")).desc_nulls_last()))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, after, after_digest = None, "", ""
        for batch in batches:
            rows = []
            columns = (batch.column(c).to_pylist() for c in ("part", "text", "doc_id", "own"))
            for here, text, doc_id, own in zip(*columns):
                text = text or ""
                mark = digest(text.encode())
                if own:
                    half = len(text) // 2
                    edited = (text[:len(text) - half] + after[:half]).encode()
                    changed = digest(edited)
                    rows.append((doc_id, len(text), hashlib.sha256(edited).hexdigest(), mark, changed,
                                 likeness(mark, changed), likeness(mark, after_digest)))
                part, after, after_digest = here, text, mark
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, (
                pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2))],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return laid.select("part", "text", F.col("doc_id").cast("long"), "own").mapInArrow(
        compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")


def edited_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy, with their likeness."""
    return compare_with_next(documents(spark, tables))
