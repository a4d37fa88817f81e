"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over the terms that tell the labels apart. The examples
most similar by exact cosine vote, weighted by their similarity, and the vote is
calibrated on the examples themselves, each judged without its own vote.

The examples form an inverted index in blocks. For each term a block keeps its
largest weight; the sum of these bounds what any example of the block can score,
so blocks that can't reach the nearest ones found so far are never opened.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.common import documents, id_remainder
from brandpulse.sources.tables import read_table

# At most so many labelled texts serve as examples, none longer than this.
EXAMPLES = 8_000
EXAMPLE_CHARS = 20_000
TERMS = 1_024
# Least chi-squared value at which a term counts as telling the labels apart.
EVIDENCE = 30.0
# A term in fewer examples is no evidence.
LEAST_TEXTS = 5
NEIGHBOURS = 25
BLOCK = 64
THRESHOLD = 0.7
_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def telling_terms(texts: list[list[str]], toxic: np.ndarray) -> list[str]:
    """The terms whose presence depends most on the label."""
    n, positive = len(texts), int(toxic.sum())
    inside, total = Counter(), Counter()
    for words, label in zip(texts, toxic):
        own = set(words)
        total.update(own)
        if label:
            inside.update(own)
    scored = []
    for term, df in total.items():
        if df < LEAST_TEXTS or df == n:
            continue
        a, expected = inside[term], df * positive / n
        chi = (a - expected) ** 2 / (expected * (1 - positive / n) * (1 - df / n) + 1e-9)
        if chi >= EVIDENCE:
            scored.append((-chi, term))
    return [term for _, term in sorted(scored)[:TERMS]]


@dataclass
class Examples:
    """The index: unit vectors in blocks, with the largest weight of each term in each block."""

    vocabulary: dict[str, int]
    idf: np.ndarray
    vectors: np.ndarray
    toxic: np.ndarray
    ids: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    without: float = 0.0

    def __post_init__(self) -> None:
        # Examples that share their strongest term lie together, so bounds are tight.
        order = np.argsort(self.vectors.argmax(1), kind="stable") if len(self.vectors) else np.arange(0)
        self.vectors, self.toxic, self.ids = self.vectors[order], self.toxic[order], self.ids[order]
        starts = np.arange(0, len(order), BLOCK)
        self.most = (np.maximum.reduceat(self.vectors, starts, axis=0) if len(order)
                     else np.zeros((0, len(self.vocabulary)), np.float32))

    def vector(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The terms of a text and their weights, of length 1."""
        counts = Counter(self.vocabulary[w] for w in words if w in self.vocabulary)
        at = np.array(sorted(counts), np.int64)
        weights = np.array([1 + np.log(counts[i]) for i in at], np.float64) * self.idf[at]
        return at, weights / max(np.sqrt((weights ** 2).sum()), 1e-12)

    def nearest(self, at: np.ndarray, weights: np.ndarray, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples (positions, cosines), best first; only those with a term in common."""
        bounds = self.most[:, at] @ weights
        found, cosines, worst = np.zeros(0, np.int64), np.zeros(0), 0.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or bounds[block] < worst - 1e-9:
                break
            first = block * BLOCK
            own = self.vectors[first:first + BLOCK][:, at] @ weights
            here = np.arange(first, first + len(own))
            keep = (own > 0) & (here != leave_out)
            found, cosines = np.append(found, here[keep]), np.append(cosines, own[keep])
            best = np.lexsort((found, -cosines))[:NEIGHBOURS]
            found, cosines = found[best], cosines[best]
            worst = cosines[-1] if len(found) == NEIGHBOURS else 0.0
        return found, cosines

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Log odds of the neighbours' weighted votes."""
        weights = cosines ** 2
        yes = (weights * self.toxic[found]).sum()
        return float(np.log((yes + 0.5) / (weights.sum() - yes + 0.5)))

    def score(self, words: list[str]) -> tuple[float, list[int]]:
        """Probability of label 1 and the ids of the nearest examples."""
        at, weights = self.vector(words)
        found, cosines = self.nearest(at, weights) if len(at) else (at, weights)
        if not len(found):
            return self.without, []
        return self._probability(self.vote(found, cosines)), self.ids[found].tolist()

    def _probability(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * vote + self.shift, -30, 30))))

    def calibrate(self) -> None:
        """Fit the probabilities to the examples, each judged by the others."""
        votes, labels, bare = [], [], []
        for i, vector in enumerate(self.vectors):
            at = np.nonzero(vector)[0]
            found, cosines = self.nearest(at, vector[at].astype(np.float64), i) if len(at) else (at, at)
            if len(found):
                votes.append(self.vote(found, cosines))
                labels.append(self.toxic[i])
            else:
                bare.append(self.toxic[i])
        self.without = (sum(bare) + 0.5 * self.toxic.mean()) / (len(bare) + 0.5) if len(self.toxic) else 0.0
        x, y = np.column_stack([votes, np.ones(len(votes))]), np.array(labels, np.float64)
        beta = np.array([1.0, 0.0])
        for _ in range(30 if len(votes) else 0):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            # A weak pull towards the plain vote keeps the fit finite.
            gradient = x.T @ (p - y) + 0.1 * (beta - [1.0, 0.0])
            beta = beta - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient)
        self.slope, self.shift = map(float, beta)


def learn(docs: DataFrame, labels: DataFrame, corpus: DataFrame) -> Examples:
    """Examples from ``docs`` with a ``toxic`` label in ``labels``; term statistics from all of ``corpus``.

    Null labels teach nothing; of several labels for one document the highest counts.
    """
    sample = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES))
    rows = (docs.select("doc_id", "text").where(F.length("text") <= EXAMPLE_CHARS)
            .join(F.broadcast(sample), "doc_id").orderBy("doc_id", "text").collect())
    texts, toxic = [terms(r.text) for r in rows], np.array([r.toxic for r in rows], np.float64)
    vocabulary = {t: i for i, t in enumerate(telling_terms(texts, toxic))}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, df = 0, np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                df[[vocabulary[t] for t in set(terms(text)) & vocabulary.keys()]] += 1
                total += 1
        df[-1] = total
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(df))), pa.array(df)], ["term", "df"])

    found = {r.term: r.df for r in corpus.select("text").mapInArrow(counted, "term long, df long")
             .groupBy("term").agg(F.sum("df").alias("df")).collect()}
    n = found.get(len(vocabulary), 0)
    idf = np.array([np.log((n + 1) / (found.get(i, 0) + 1)) + 1e-3 for i in range(len(vocabulary))])
    blank = Examples(vocabulary, idf, np.zeros((0, len(vocabulary)), np.float32), np.zeros(0), np.zeros(0, np.int64))
    vectors = np.zeros((len(rows), len(vocabulary)), np.float32)
    for i, words in enumerate(texts):
        at, weights = blank.vector(words)
        vectors[i, at] = weights
    out = Examples(vocabulary, idf, vectors, toxic, np.array([r.doc_id for r in rows], np.int64))
    out.calibrate()
    return out


def score_toxicity(docs: DataFrame, examples: Examples) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``evidence``, the ids of the nearest examples.

    A text without telling terms, an empty or a null one gets the rate of label 1
    among such examples. Columns of these names in the input are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(examples)

    @F.arrow_udf("struct<score:double,evidence:array<long>>")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for column in texts:
            out = [known.score(terms(t)) for t in column.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([s for s, _ in out], pa.float64()), pa.array([e for _, e in out], pa.list_(pa.int64()))],
                ["score", "evidence"])

    docs = docs.drop("score", "evidence")
    return docs.withColumn("_scored", scored("text")).select(*docs.columns, "_scored.*")


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are never learned: a third, by a hash of their id."""
    return id_remainder(3, doc_id) == 1


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a third of the labels stays out of learning."""
    docs = documents(spark, tables)
    labels = read_table(spark, tables, "labels").where(~held_out())
    examples = learn(docs, labels, docs)
    return (score_toxicity(docs.select(F.col("doc_id").cast("long"), "text", held_out().alias("held_out")), examples)
            .drop("text").withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
