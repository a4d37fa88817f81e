"""Alignment of two tokenizers over the same text, and which of their tokens belong together.

Tokenizer A is a byte-level BPE vocabulary (``.json``), B a piece vocabulary
(``.model``). Both cut the same bytes; offsets where a token of A and one of B
end together cut the text into groups, the smallest stretches that both describe
with whole tokens. All A and B tokens of a group are linked.

The two sorted lists of token ends are merged along their merge path: a binary
search on every diagonal finds where it crosses, so the diagonals cut the merge
into pieces of equal work, whatever the documents' lengths. Each piece finds the
ends it shares by itself; a running sum over the pieces then stitches groups
that reach over a border.

How telling a link is depends on the whole corpus. Spark counts in how many
documents each pair of ids is linked. Pairs in many documents are few, for the
sum over all pairs is known, so they are broadcast; the rest is joined by pair.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from brandpulse.llm.byte_bpe import SPLIT_PATTERN, encode_word
from brandpulse.llm.common import documents, groups_by_size, has_long_run, tokenizer_folder
from brandpulse.session import scratch_location

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Token ends per piece of the merge path.
PIECE = 1 << 16
# Texts are aligned together up to about this many characters.
BLOCK_CHARS = 1 << 20
# Groups with more links than this are counted by different ids instead of link by link.
LARGE_GROUP = 1 << 10
# At most so many pairs of ids are broadcast.
FREQUENT_PAIRS = 1 << 20
ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, links array<long>")


def read_byte_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes to id, for a vocabulary whose ids follow the order of its merges.

    The file writes bytes as letters: printable ones stand for themselves, the others
    for the code points from 256 on.
    """
    with open(path, encoding="utf-8") as lines:
        vocabulary = json.load(lines)["model"]["vocab"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    return {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if all(c in letters for c in token)}


def merge_path(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> np.ndarray:
    """Cuts ``(i, j)`` that split the merge of two sorted arrays into pieces of ``size`` elements.

    One binary search per diagonal, all at once. Equal elements stay in one piece, so
    a piece may be one element longer.
    """
    diagonals = np.arange(size, len(a) + len(b), size)
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (busy := low < high).any():
        middle = (low + high) // 2
        # Does the path take a[middle] before it reaches the diagonal?
        taken = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)]
        low, high = np.where(busy & taken, middle + 1, low), np.where(busy & ~taken, middle, high)
    i, j = low, diagonals - low
    split = (i > 0) & (j < len(b)) & (a[i - 1] == b[np.minimum(j, len(b) - 1)])
    return np.vstack([[0, 0], np.column_stack([i, j + split]), [len(a), len(b)]])


def shared_groups(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group, from 0, of every token of A and of B, given the sorted offsets where they end."""
    in_a, in_b, before = np.empty(len(a), np.int64), np.empty(len(b), np.int64), 0
    cuts = merge_path(a, b, size)
    for (i, j), (i_end, j_end) in zip(cuts, cuts[1:]):
        ends_a, ends_b = a[i:i_end], b[j:j_end]
        both = ends_a[np.isin(ends_a, ends_b, assume_unique=True)]
        # Groups that end before a token, in this piece and in all earlier ones.
        in_a[i:i_end] = before + np.searchsorted(both, ends_a)
        in_b[j:j_end] = before + np.searchsorted(both, ends_b)
        before += len(both)
    return in_a, in_b


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` of ``lengths[i]`` numbers each, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sum of their weights."""
    if not len(keys):
        return keys, weights
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(weights[order], first)


class Aligner:
    """Encodes texts with both tokenizers and links their tokens."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.ranks = ranks
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.words = regex.compile(SPLIT_PATTERN)
        size = self.b.get_piece_size()
        pieces = [self.b.id_to_piece(i) for i in range(size)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.pair_base = size
        self.length_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length_a[list(ranks.values())] = [len(t) for t in ranks]
        self.length_b = np.array([len(t) for t in self.bytes_b])
        self.names = [np.array([f"{i}{mark}" for i in range(max(size, len(self.length_a)))], object) for mark in ",|;"]

    def encode_a(self, text: str) -> np.ndarray:
        if has_long_run(text):
            return np.array([i for word in self.words.findall(text) for i in encode_word(word.encode(), self.ranks)])
        return np.array(self.a.encode_ordinary(text))

    def _encoded(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text, none where a tokenizer doesn't give back its bytes."""
        b = self.b.encode([t or "" for t in texts], num_threads=1)
        whole = [bool(t) and b"".join(map(self.bytes_b.__getitem__, ids)) == b" " + t.encode()
                 for t, ids in zip(texts, b)]
        none = np.empty(0, np.int64)
        return ([self.encode_a(" " + t) if ok else none for t, ok in zip(texts, whole)],
                [np.array(ids) if ok else none for ids, ok in zip(b, whole)])

    def _links(self, groups, ids, starts, sizes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked pairs as group, pair and how many links they stand for."""
        large = sizes[0] * sizes[1] > LARGE_GROUP
        one = ~large[groups[0]]
        group, a = groups[0][one], ids[0][one]
        partners = sizes[1][group]
        b = ids[1][_spans(starts[1][group], partners)]
        found = [(np.repeat(group, partners), np.repeat(a, partners) * self.pair_base + b, np.ones(len(b), np.int64))]
        for g in np.flatnonzero(large):
            (ids_a, n_a), (ids_b, n_b) = (np.unique(x[s[g]:s[g] + n[g]], return_counts=True)
                                          for x, s, n in zip(ids, starts, sizes))
            pairs = (ids_a[:, None] * self.pair_base + ids_b).ravel()
            found.append((np.full(len(pairs), g), pairs, np.outer(n_a, n_b).ravel()))
        return tuple(map(np.concatenate, zip(*found)))

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """Per text: tokens of A and B, groups, links, digest of the groups, linked pairs and their links."""
        lists = self._encoded(texts)
        counts = [np.array([len(x) for x in side]) for side in lists]
        ids = [np.concatenate(side).astype(np.int64) for side in lists]
        if not len(ids[0]):
            yield from ((0, 0, 0, 0, "", [], []) for _ in texts)
            return
        groups = shared_groups(*(np.cumsum(length[x]) for length, x in zip((self.length_a, self.length_b), ids)))
        sizes = [np.bincount(g) for g in groups]
        starts = [np.cumsum(n) - n for n in sizes]

        # Tokens written group by group: those of A, a bar, those of B, a semicolon.
        written = np.empty(len(ids[0]) + len(ids[1]), object)
        place = [np.arange(len(ids[0])) + starts[1][groups[0]],
                 np.arange(len(ids[1])) + (starts[0] + sizes[0])[groups[1]]]
        for x, at, s, n, last in zip(ids, place, starts, sizes, (1, 2)):
            written[at] = self.names[0][x]
            ends = s + n - 1
            written[at[ends]] = self.names[last][x[ends]]

        stops = [np.cumsum(n) for n in counts]
        # Every text ends a group, so groups up to a text's last token are those of the texts up to it.
        until = np.r_[0, np.where(stops[0] > 0, groups[0][np.maximum(stops[0], 1) - 1] + 1, 0)]
        group, pairs, links = self._links(groups, ids, starts, sizes)
        text = np.searchsorted(until[1:], group, side="right")
        base = len(self.length_a) * self.pair_base
        keys, links = _counted(text * base + pairs, links)
        cuts = np.searchsorted(keys, np.arange(len(texts) + 1) * base)
        pairs = keys % base
        ends = stops[0] + stops[1]
        for k in range(len(texts)):
            if not counts[0][k]:
                yield 0, 0, 0, 0, "", [], []
                continue
            tokens = "".join(written[ends[k] - counts[0][k] - counts[1][k]:ends[k]].tolist())
            own = slice(cuts[k], cuts[k + 1])
            yield (int(counts[0][k]), int(counts[1][k]), int(until[k + 1] - until[k]), int(links[own].sum()),
                   hashlib.sha256(tokens[:-1].encode()).hexdigest(), pairs[own], links[own])


_aligners: list[Aligner] = []


def _aligner(ranks: dict[bytes, int], model: bytes) -> Aligner:
    """The aligner of this Python worker, which goes on from task to task."""
    if not _aligners or _aligners[0].ranks is not ranks:
        _aligners[:] = [Aligner(ranks, model)]
    return _aligners[0]


def align(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Both tokenizers' tokens per row of ``docs`` (``doc_id, text``), with the columns of ``ALIGNED``.

    A text that is null, empty, or that a tokenizer doesn't give back byte for byte has
    no tokens: its counts are 0 and its digest is empty. ``pairs`` holds each linked
    pair of ids once, ``links`` how often it is linked. ``row`` tells rows apart that share an id.
    """
    with open(piece_vocabulary, "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((read_byte_vocabulary(byte_vocabulary), model.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            sizes = pa.compute.utf8_length(batch.column("text")).fill_null(0).to_pylist()
            for start, end in groups_by_size(sizes, BLOCK_CHARS):
                part = batch.slice(start, end - start)
                *plain, pairs, links = zip(*aligner.align(part.column("text").to_pylist()))
                offsets = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(offsets, np.concatenate(x).astype(np.int64)) for x in (pairs, links)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), *(pa.array(c, pa.int64()) for c in plain[:4]),
                     pa.array(plain[4], pa.string()), *lists],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(aligned, ALIGNED)


def pair_counts(aligned: DataFrame, pair_base: int) -> DataFrame:
    """``pair, documents, best``: in how many rows each pair is linked, and whether no pair of its A id is in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    # An id of A has at most as many pairs as B has ids.
    same = W.partitionBy(F.floor(F.col("pair") / pair_base))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(same))


def link_strength(aligned: DataFrame, counts: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``row, n_best, count_sum``: links to the best partner, and the counts of all links added up.

    All counts add up to a known total, so at most ``frequent`` pairs have a count of
    total / ``frequent`` or more: these are broadcast, the others joined by pair.
    """
    total = counts.agg(F.sum("documents")).first()[0] or 0
    common = F.col("documents") * frequent >= total
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select(
        "row", F.col("x.pairs").alias("pair"), F.col("x.links").alias("n"))
    often = F.broadcast(counts.where(common))
    told = links.join(often, "pair", "left")
    rest = told.where("documents is null").select("row", "pair", "n").join(counts.where(~common), "pair")
    return told.where("documents is not null").unionByName(rest).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("documents")).alias("count_sum"))


def aligned_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens, groups and links of every document under two tokenizers, and how usual its links are in the corpus."""
    folder, run = tokenizer_folder(tokenizers), scratch_location(spark, "alignment")
    model = os.path.join(folder, PIECE_VOCABULARY)
    # Texts are encoded once; everything after reads the stored links.
    align(documents(spark, tables), os.path.join(folder, BYTE_VOCABULARY), model).write.parquet(f"{run}/aligned")
    aligned = spark.read.parquet(f"{run}/aligned")
    size = sentencepiece.SentencePieceProcessor(model_file=model).get_piece_size()
    pair_counts(aligned, size).write.parquet(f"{run}/pairs")
    strength = link_strength(aligned, spark.read.parquet(f"{run}/pairs"))
    return aligned.drop("pairs", "links").join(strength, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")
