"""Remove byte strings that an earlier document already has.

Every byte covered by a ``window``-byte string that also starts in a document
with a smaller ``doc_id`` goes. Overlaps count, matches never cross documents,
and strings are judged on the input, not on what is left of it.

A suffix order built column by column needs as many passes over the whole
collection as its longest text has bytes. Here only the stretches around seeds
that several documents share (see ``repeats``) are put in order, seed by seed,
so every text is read twice and shuffled once whatever its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandpulse.llm.common import documents
from brandpulse.llm.repeats import Repeat, keyed, merged, own_spans, repeated_spans

RESULTS = ["n_bytes", "n_removed", "n_spans", "kept"]
_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def byte_symbols(texts: list[bytes]):
    """The bytes of all texts as 64-bit symbols."""
    lengths = np.array([len(t) for t in texts], np.int64)
    return (_VALUE[np.frombuffer(b"".join(texts), np.uint8)], lengths,
            lambda i, start, end: texts[i][start:end])


def remove_repeated_bytes(docs: DataFrame, window: int = 50, gram: int = 16) -> DataFrame:
    """``docs`` with ``n_bytes, n_removed, n_spans, kept`` in place of ``text``.

    ``n_spans`` counts maximal removed runs; ``kept`` holds the remaining bytes,
    which may end in the middle of a character where the repeat began there.
    A null text counts as empty; a null id as larger than every other. Rows with
    equal ids never remove anything from each other. Every input row gives one
    row; its columns of these four names are replaced.
    """
    repeat = Repeat(byte_symbols, window, gram)
    docs = keyed(docs)
    spans = repeated_spans(docs, repeat)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            found, versions = batch.column("spans"), batch.column("version")
            for i, text in enumerate(batch.column("text").cast(pa.large_binary()).to_pylist()):
                text = text or b""
                starts, ends = merged(*own_spans(found, versions, i)[:2])
                at, pieces = 0, []
                for start, end in zip(starts.tolist(), ends.tolist()):
                    pieces.append(text[at:start])
                    at = end
                pieces.append(text[at:])
                kept.append(b"".join(pieces))
                sizes.append(len(text))
                removed.append(len(text) - len(kept[-1]))
                runs.append(len(starts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["rest", *RESULTS])

    out = T.StructType([docs.schema["rest"], *(T.StructField(c, T.LongType()) for c in RESULTS[:3]),
                        T.StructField("kept", T.BinaryType())])
    return (docs.join(spans, "doc", "left").select("version", "text", "rest", "spans").mapInArrow(cut, out)
            .select(*(F.col("rest")[c].alias(c) for c in docs.schema["rest"].dataType.names if c not in RESULTS),
                    *RESULTS))


@F.arrow_udf(T.StringType())
def whole_characters(kept: pa.Array) -> pa.Array:
    """UTF-8 bytes as text, without characters that lost a part."""
    return pa.array([None if b is None else b.decode("utf-8", "ignore") for b in kept.to_pylist()], pa.string())


def text_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the bytes removed as repeats and a digest of what stays."""
    docs = documents(spark, tables).select(F.col("doc_id").cast("long"), "text")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
