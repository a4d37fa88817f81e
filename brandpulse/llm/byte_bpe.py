"""Byte-level BPE: texts to token ids and back.

A text is cut by the tokenizer's split pattern; each piece ("word") is encoded
on its own by folding ranked merges over its bytes: the adjacent pair whose
concatenation has the lowest rank merges first, the leftmost of equals, until no
pair has a rank. Words repeat, so a worker folds each different word once and
remembers it. Decoding concatenates the tokens' bytes.

The vocabulary is read once where the job is planned and travels with the tasks;
its size does not depend on the data.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandpulse.llm.common import documents, tokenizer_folder

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
RANK_FILE = "byte_bpe_50k.tiktoken"
# About 50 MB in each Python worker, which outlives its tasks.
WORDS_REMEMBERED = 1 << 18
SHORT = 48


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, which is also the token's id, from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > SHORT:
        return _encode_long(word, ranks)
    parts = [word[i:i + 1] for i in range(len(word))]
    none = len(ranks)
    scores = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while scores:
        best = min(scores)
        if best == none:
            break
        i = scores.index(best)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del scores[i]
        if i:
            scores[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(scores):
            scores[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


def _encode_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges from a queue, in near-linear time."""
    end = list(range(1, len(word) + 1))  # where the part that begins at i ends; 0 once it is merged away
    before = list(range(-1, len(word) - 1))
    queue: list[tuple[int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and end[i] < len(word):
            stop = end[end[i]]
            if (rank := ranks.get(word[i:stop])) is not None:
                heapq.heappush(queue, (rank, i, stop))

    for i in range(len(word) - 1):
        offer(i)
    while queue:
        _, i, stop = heapq.heappop(queue)
        middle = end[i]
        if not middle or middle >= len(word) or end[middle] != stop:
            continue  # one of the two parts has changed
        end[i], end[middle] = stop, 0
        if stop < len(word):
            before[stop] = i
        offer(before[i])
        offer(i)
    out, i = [], 0
    while i < len(word):
        out.append(ranks[word[i:end[i]]])
        i = end[i]
    return out


class _Encoder(dict):
    """Words to the bytes of their ids as 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        ids = self[word] = np.array(encode_word(word.encode(), self.ranks), "<i4").tobytes()
        return ids


_encoders: list[_Encoder] = []


def _encoder(ranks: dict[bytes, int]) -> _Encoder:
    """The encoder of this Python worker, which goes on from task to task."""
    if not _encoders or _encoders[0].ranks is not ranks:
        _encoders[:] = [_Encoder(ranks)]
    return _encoders[0]


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with a column ``ids``, the tokens of ``text``; a null text counts as empty.

    An ``ids`` column of the input is replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = docs.drop("ids")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = regex.compile(pattern), _encoder(shared.value)
        for batch in batches:
            column = batch.column("text")
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids = [b"".join(map(known.__getitem__, split.findall(t or "")))
                       for t in column.slice(start, 512).to_pylist()]
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), "<i4"))],
                    [*part.schema.names, "ids"])

    return docs.mapInArrow(encoded, T.StructType(
        [*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(ids: str, ranks: dict[bytes, int], spark: SparkSession) -> Column:
    """The bytes of the token ids in the column ``ids``; null gives null."""
    shared = spark.sparkContext.broadcast([token for token, _ in sorted(ranks.items(), key=lambda x: x[1])])

    @F.arrow_udf("binary")
    def joined(column: pa.Array) -> pa.Array:
        pieces = np.array(shared.value, object)
        return pa.array([None if x.values is None else b"".join(pieces[x.values.to_numpy(zero_copy_only=False)])
                         for x in column], pa.binary())

    return joined(F.col(ids))


def encoded_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids, and of the text decoded from them, per document."""
    ranks = read_ranks(os.path.join(tokenizer_folder(tokenizers), RANK_FILE))
    rows = encode(documents(spark, tables).select(F.col("doc_id").cast("long"), "text"), ranks).select("doc_id", "ids")
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(decode("ids", ranks, spark), 256).alias("decoded_sha256"))
