"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set if it is set in over half the hashes of the text's word
shingles; documents whose fingerprints differ in few bits are linked, and a
group is everything reachable by links.

Fingerprints are embedded as the bit counts of ``SEGMENTS`` segments. Counts
move by at most one for each differing bit, so the Manhattan distance of two
count vectors never exceeds the bit distance and rules pairs out early. A grid
brings together only fingerprints that may be close: ``distance`` differing bits
leave at least two of ``distance + 2`` bands untouched, so a fingerprint is filed
once for each pair of bands, under the bits of the two (counts of one-bit
segments). Wider segments would hold fewer cells than fingerprints.

Equal fingerprints are one node. Inside a cell, a search from each fingerprint
looks only at those not reached yet, so a group of near copies costs links in
proportion to its size, not to its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.common import NO_ID, documents
from brandpulse.llm.components import component_of
from brandpulse.session import checkpoint_root

SEED = 42
SEGMENTS = 8
CELL_LIMIT = 16_384
NAMELESS = (1 << 32) - 1


def simhash(text: bytes, words: int) -> int:
    """Fingerprint of one text: A-Z in lower case, shingles of ``words`` words."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    last = ends[min(words, len(parts)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first, last)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) of every row; a null text has no words."""

    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t or b"", words) for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(values, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(taken, "doc_id long, fingerprint long")


def _band_masks(distance: int) -> list[int]:
    """For each pair of bands, the bits of both, as signed longs."""
    edges = [round(i * 64 / (distance + 2)) for i in range(distance + 3)]
    bands = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(bands, 2)]


def links_in_cell(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked pairs that connect everything within ``distance`` bits, at most one per member."""
    counts = np.bitwise_count(prints.view(np.uint8).reshape(-1, 64 // SEGMENTS)).astype(np.int8)
    left = np.arange(len(prints))
    a, b = [], []
    reached: list[int] = []
    while len(left):
        if reached:
            at = reached.pop()
        else:
            at, left = int(left[0]), left[1:]
        near = np.abs(counts[left] - counts[at]).sum(1) <= distance
        near[near] = np.bitwise_count(prints[left[near]] ^ prints[at]) <= distance
        hits = left[near]
        if len(hits):
            a.append(np.full(len(hits), at))
            b.append(hits)
            reached += hits.tolist()
            left = left[~near]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def near_links(nodes: DataFrame, distance: int = 4, cell_limit: int = CELL_LIMIT) -> DataFrame:
    """``a, b``: links between nodes that connect all within ``distance`` bits.

    ``nodes`` has one row ``node, fingerprint`` for each different fingerprint.
    A cell over ``cell_limit`` is cut into blocks, and each pair of blocks is
    compared in a row of its own.
    """
    filed = nodes.select("node", "fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _band_masks(distance)))).alias("bands", "bits"))
    large = (filed.groupBy("bands", "bits").count().where(F.col("count") > cell_limit)
             .select("bands", "bits", F.ceil(F.col("count") / cell_limit).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    cells = (filed.join(large, ["bands", "bits"], "left")
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .groupBy("bands", "bits", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
             .agg(F.collect_list("node").alias("nodes"), F.collect_list("fingerprint").alias("prints"))
             .where(F.size("nodes") > 1))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i in range(batch.num_rows):
                node, prints = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("nodes", "prints"))
                one, two = links_in_cell(np.ascontiguousarray(prints).view(np.uint64), distance)
                a.append(node[one])
                b.append(node[two])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return cells.select("nodes", "prints").mapInArrow(linked, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 4, distance: int = 4,
                          cell_limit: int = CELL_LIMIT) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts
    without words have fingerprint zero and are linked like any other. A null id
    counts as the largest and gets its group's smallest id, or null if it has
    none. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, words).checkpoint()
    # A fingerprint that only rows without an id have gets a node above every id.
    nameless = F.lit(NO_ID) - F.xxhash64("fingerprint").bitwiseAND(F.lit(NAMELESS))
    nodes = (rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
             .select("fingerprint", F.coalesce("least", nameless).alias("node")))
    # Different texts stored under one id are one document, so one node links them.
    doubled = (rows.where("doc_id is not null").groupBy("doc_id")
               .agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).where("x != y").select("doc_id"))
    same_id = (rows.join(doubled, "doc_id", "left_semi").join(nodes, "fingerprint")
               .select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    groups = component_of(near_links(nodes, distance, cell_limit).unionByName(same_id))
    named = (nodes.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return rows.join(named, "fingerprint").select(
        "doc_id", "fingerprint",
        F.when(F.col("component_id") < NO_ID - NAMELESS, F.col("component_id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, 4 bits."""
    return near_duplicate_groups(documents(spark, tables), words=4, distance=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
