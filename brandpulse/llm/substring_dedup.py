"""Remove passages of words that an earlier document already has.

Relative Lempel-Ziv parsing: a document is written as factors copied from
reference text, here all documents with a smaller ``doc_id``. The reference is
indexed in blocks, one for each seed that several documents share (see
``repeats``), so a document meets only the blocks that can hold a long factor of
it. Only factors of at least ``window`` words matter. A duplicated window may
lie across the point where one factor ends and the next begins, possibly in
another source, so every window is looked up, not only those inside one factor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandpulse.llm.common import NO_ID, documents
from brandpulse.llm.repeats import Repeat, keyed, own_spans, repeated_spans

RESULTS = ["n_words", "n_removed", "kept", "factors"]
# Random factors for each byte value and for each place in a word; longer words are hashed as a whole.
_random = np.random.default_rng(11)
_BYTE, _PLACE = (_random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))
_IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def word_symbols(texts: list[bytes]):
    """The words of all texts (runs without ASCII white space) as 64-bit symbols."""
    everything = b"".join(t + b" " for t in texts)
    data = np.frombuffer(everything, np.uint8)
    inside = _IN_WORD[data]
    edges = np.nonzero(np.diff(inside, prepend=False))[0]
    starts, ends = edges[::2], edges[1::2]
    first = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))

    def piece(i: int, start: int, end: int) -> bytes:
        return b" ".join(everything[starts[first[i] + start]:ends[first[i] + end - 1]].split())

    if not len(starts):
        return np.zeros(0, np.uint64), np.diff(first), piece
    sizes = ends - starts
    begins = np.cumsum(sizes) - sizes
    letters = data[inside]
    place = (np.arange(len(letters)) - np.repeat(begins, sizes)).astype(np.uint8)
    symbols = np.add.reduceat(_BYTE[letters] * _PLACE[place], begins)
    symbols = (symbols ^ (symbols >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    for i in np.nonzero(sizes > len(_PLACE))[0].tolist():
        symbols[i] = xxhash.xxh64_intdigest(everything[starts[i]:ends[i]])
    return symbols ^ (symbols >> np.uint64(32)), np.diff(first), piece


def greedy_factors(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The parse of one document: from left to right, always the copy that reaches furthest.

    ``found`` and the result hold ``(start, end, source)``; the result covers the
    same words without overlaps.
    """
    out: list[tuple[int, int, int]] = []
    at, i, found = 0, 0, sorted(found)
    while True:
        best = None
        while i < len(found) and found[i][0] <= at:
            if found[i][1] > at and (best is None or found[i][1] > best[1]):
                best = found[i]
            i += 1
        if best:
            out.append((at, best[1], best[2]))
            # Copies that began before this one may reach further than its end; none does.
            at = best[1]
        elif i < len(found):
            at = found[i][0]
        else:
            return out


def remove_repeated_passages(docs: DataFrame, window: int = 50, gram: int = 10) -> DataFrame:
    """``docs`` with ``n_words, n_removed, kept, factors`` in place of ``text``.

    Words are runs without ASCII white space, taken as they are. A word goes if
    a run of ``window`` words that covers it also starts in a document with a
    smaller ``doc_id``. ``kept`` joins the other words by one space; ``factors``
    lists the removed stretches with the first document they repeat (null if several may be joined). A null text has
    no words; a null id counts as larger than every other; rows with equal ids
    remove nothing from each other. Columns of these four names are replaced.
    """
    repeat = Repeat(word_symbols, window, gram)
    docs = keyed(docs)
    spans = repeated_spans(docs, repeat)
    factor_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("source", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept, factors = [], [], [], []
            found, versions = batch.column("spans"), batch.column("version")
            for i, text in enumerate(batch.column("text").cast(pa.large_binary()).to_pylist()):
                words = (text or b"").split()
                own = greedy_factors(list(zip(*(x.tolist() for x in own_spans(found, versions, i)))))
                rest, at = [], 0
                for start, end, _ in own:
                    rest += words[at:start]
                    at = end
                rest += words[at:]
                counts.append(len(words))
                removed.append(len(words) - len(rest))
                kept.append(b" ".join(rest).decode())
                factors.append([{"start": a, "end": b, "source": None if s == NO_ID else s} for a, b, s in own])
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string()), pa.array(factors, factor_type)],
                ["rest", *RESULTS])

    out = T.StructType([
        docs.schema["rest"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("kept", T.StringType()), T.StructField("factors", T.ArrayType(T.StructType([
            T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
            T.StructField("source", T.LongType())])))])
    return (docs.join(spans, "doc", "left").select("version", "text", "rest", "spans").mapInArrow(cut, out)
            .select(*(F.col("rest")[c].alias(c) for c in docs.schema["rest"].dataType.names if c not in RESULTS),
                    *RESULTS))


def text_without_copied_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the words removed as copied passages and a digest of what stays."""
    docs = documents(spark, tables).select(F.col("doc_id").cast("long"), "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"),
        F.size("factors").cast("long").alias("n_factors"))
