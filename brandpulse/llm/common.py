"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.sources.tables import read_table

# A missing doc_id counts as larger than every other.
NO_ID = (1 << 63) - 1
_SPACE = re.compile(r"\s")


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a few hundred at a time, unless the session has a setting of its own.

    A batch is held several times over, and documents can be long.
    """
    setting, default = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"
    if spark.conf.get(setting, default) == default:
        spark.conf.set(setting, "500")


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The whole ``documents`` table."""
    return read_table(spark, tables, "documents")


def order_key(doc_id: str = "doc_id") -> Column:
    """``doc_id`` as a long that is never null, for joins and comparisons."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))


def id_remainder(divisor: int, doc_id: str = "doc_id") -> Column:
    """crc32 of the id's decimal text modulo ``divisor``: a stable split of the documents."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % divisor


def groups_by_size(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose sizes add up to about ``limit``, at least one item each."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def has_long_run(text: str) -> bool:
    """Whether white space or a word runs on so long that it is slow or too deep for the tokenizer library.

    True from 512 and 4096 characters on, as such a run fills a whole block.
    """
    return (any(text[i:i + 256].isspace() for i in range(0, len(text) - 255, 256))
            or any(not _SPACE.search(text, i, i + 2048) for i in range(0, len(text) - 2047, 2048)))


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or else the one that TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]
