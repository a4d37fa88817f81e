"""Training passages that come from benchmark items, exact, edited or paraphrased.

1. The words of every item give n-gram *seeds*. Where a document holds one, the
   stretch that the item would fill around it becomes a candidate. Neighbouring
   candidates for one item merge.
2. A candidate that shares too few words with the item to reach the least score, in
   whatever order, is left out. Common phrases end here, however often they occur,
   and a copy never does, however many documents hold it.
3. Smith-Waterman alignment over words scores each candidate by the share of the
   item it reproduces; substituted, missing and added words cost, but don't end it.

Items are a fixed test set: they travel to the tasks, in blocks of at most
``ITEMS_AT_ONCE``, and every block meets all documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.common import documents
from brandpulse.sources.tables import read_table

SEED_WORDS = 3
MIN_SCORE = 0.5
ITEMS_AT_ONCE = 20_000
MATCH, MISMATCH, GAP = 2, -1, -1
_WORD = re.compile(r"\w+")
FOUND = "doc_id long, item_id long, score double, first_word int, last_word int"


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


class Items:
    """Benchmark items as word numbers, with their seeds."""

    def __init__(self, items: list[tuple[int, str]]):
        self.numbers: dict[str, int] = {}
        self.ids, self.words = [], []
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)]
            if words:
                self.ids.append(item_id)
                self.words.append(np.array(words, np.int64))
        self.seeds: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, words in enumerate(self.words):
            for at, key in enumerate(self.keys(words, min(SEED_WORDS, len(words))).tolist()):
                self.seeds[key].append((i, at))
        # Items shorter than a seed are their own seed.
        self.lengths = sorted({min(SEED_WORDS, len(words)) for words in self.words})
        self.sorted = np.array(sorted(self.seeds), np.int64)
        self.counts = [np.unique(words, return_counts=True) for words in self.words]

    def keys(self, words: np.ndarray, n: int) -> np.ndarray:
        """One number for each run of ``n`` known words, different for every run; -1 where a word is unknown."""
        size = len(words) - n + 1
        if size <= 0:
            return np.zeros(0, np.int64)
        key, known = np.zeros(size, np.int64), np.ones(size, bool)
        for i in range(n):
            part = words[i:i + size]
            key = key * (len(self.numbers) + 1) + part + 1
            known &= part >= 0
        return np.where(known, key, -1)

    def numbered(self, text: str | None) -> np.ndarray:
        words = words_of(text)
        known = self.numbers.get
        return np.fromiter((known(w, -1) for w in words), np.int64, len(words))

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and keys of seeds in a document, in order for seeds of one length."""
        places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for n in self.lengths:
            keys = self.keys(words, n)
            at = np.nonzero(keys >= 0)[0]
            near = np.minimum(np.searchsorted(self.sorted, keys[at]), len(self.sorted) - 1)
            at = at[self.sorted[near] == keys[at]]
            places.append(at)
            found.append(keys[at])
        return np.concatenate(places), np.concatenate(found)

    def most(self, item: int, passage: np.ndarray) -> float:
        """The score that ``passage`` would have if all words it shares with the item stood in order."""
        words, counts = self.counts[item]
        at = np.minimum(np.searchsorted(words, passage), len(words) - 1)
        shared = np.bincount(at[words[at] == passage], minlength=len(words))
        return int(np.minimum(shared, counts).sum()) / len(self.words[item])


def align(item: np.ndarray, passages: list[np.ndarray]) -> list[tuple[float, int, int]]:
    """Smith-Waterman of one item against passages, all at once.

    For each: the best local score as a share of the item's score against itself,
    and the first and last word of the passage that take part.
    """
    width = max(map(len, passages))
    text = np.full((len(passages), width), -2, np.int64)
    for i, passage in enumerate(passages):
        text[i, :len(passage)] = passage
    rows = np.arange(len(passages))
    score = np.zeros((len(passages), len(item) + 1), np.int64)
    begin = np.zeros_like(score)
    best, first, last = np.zeros(len(passages), np.int64), np.zeros_like(rows), np.zeros_like(rows)
    steps = GAP * np.arange(len(item) + 1)
    for j in range(width):
        diagonal = np.where(text[:, j, None] == item[None, :], MATCH, MISMATCH) + score[:, :-1]
        above = score[:, 1:] + GAP
        new, source = np.zeros_like(score), np.full_like(begin, j + 1)
        source[:, 1:] = np.where(diagonal >= above, np.where(score[:, :-1] > 0, begin[:, :-1], j), begin[:, 1:])
        new[:, 1:] = np.maximum(diagonal, above)
        source[new <= 0] = j + 1
        new = np.maximum(new, 0)
        # Words of the item left out: the best earlier cell of the row, less the steps since.
        ahead = new - steps
        reach = np.maximum.accumulate(ahead, axis=1)
        origin = np.maximum.accumulate(np.where(ahead == reach, np.arange(ahead.shape[1]), 0), axis=1)
        score = np.maximum(reach + steps, 0)
        begin = np.take_along_axis(source, origin, 1)
        top = score.argmax(1)
        better = score[rows, top] > best
        best = np.where(better, score[rows, top], best)
        first = np.where(better, begin[rows, top], first)
        last = np.where(better, j, last)
    return [(b / (MATCH * len(item)), int(f), int(x)) for b, f, x in zip(best.tolist(), first, last)]


def passages_for(items: Items, words: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """For each item with a seed in the document, the stretches it may fill."""
    at, keys = items.hits(words)
    spans = defaultdict(list)
    for position, key in zip(at.tolist(), keys.tolist()):
        for item, offset in items.seeds[key]:
            size = len(items.words[item])
            slack = 2 + size // 4
            start, end = max(0, position - offset - slack), min(len(words), position - offset + size + slack)
            own = spans[item]
            if own and start <= own[-1][1] and end - own[-1][0] <= 4 * size + 2 * slack:
                own[-1] = (min(start, own[-1][0]), max(end, own[-1][1]))
            else:
                own.append((start, end))
    return spans


def _aligned(docs: DataFrame, shared, min_score: float) -> DataFrame:
    """The best place of every item in every document that reproduces it."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            waiting = defaultdict(list)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = items.numbered(text)
                for item, spans in passages_for(items, words).items():
                    waiting[item] += [(doc_id, start, words[start:end]) for start, end in spans
                                      if items.most(item, words[start:end]) >= min_score]
            rows = []
            for item, places in waiting.items():
                for i in range(0, len(places), 1024):
                    some = places[i:i + 1024]
                    rows += [(doc_id, items.ids[item], score, start + first, start + last)
                             for (doc_id, start, _), (score, first, last)
                             in zip(some, align(items.words[item], [p[2] for p in some])) if score >= min_score]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, (
                    pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()))],
                ["doc_id", "item_id", "score", "first_word", "last_word"])

    best = F.max(F.struct("score", (-F.col("first_word")).alias("back"), "last_word"))
    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(match, FOUND)
            .groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.score", (-F.col("best.back")).alias("first_word"), "best.last_word"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id, item_id, score, first_word, last_word`` for every document that holds an item.

    ``score`` is 1 for an exact copy and at least ``min_score``; the words (runs of
    letters and digits, counted from 0) are those of the best place. An item counts
    once for each ``doc_id``, documents without one together. Null or wordless
    texts match nothing.
    """
    spark = docs.sparkSession
    texts = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    blocks = max(1, -(-texts.count() // ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        own = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        items = Items([tuple(r) for r in own])
        part = _aligned(docs, spark.sparkContext.broadcast(items), min_score)
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that reproduces a benchmark item, with the item and how much of it."""
    return find_benchmark_passages(documents(spark, tables), read_table(spark, tables, "benchmark"))
