"""Linear bag-of-words sentiment scoring from an exported weight table.

A weight table has one row per (class_index, term) with the term's weight per
occurrence, plus one intercept row per class (term null). The margin of class
c is its intercept plus the summed weights of the text's tokens; the predicted
class is the one with the largest margin, ties going to the lowest index.

Scoring is a per-row computation: each class's weights become a map literal
(stop words already pruned from it) and ``aggregate`` folds the row's weighted
tokens through it. Scans, decoding, cleaning and scoring therefore run in one
stage with no shuffle and no Python worker. Vocabularies too large for map
literals use an Arrow-batched pandas function with a hashed dictionary, still
in the same stage. The weight table is collected to the driver only after its
size is checked; a table beyond that bound is scored with a shuffle join on
the term instead.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from brandpulse.functions.stopwords import MODEL_STOP_WORDS
from brandpulse.functions.text import clean, split_spaces

# Weight tables up to this many rows are collected to the driver (size-checked);
# larger ones stay a table that is joined on the term (``StoredModel``).
MAX_INLINE_WEIGHTS = 200_000
# Up to this many weighted terms the weights become map literals folded by native
# expressions. Spark looks keys up in a map value by scanning it, so larger
# vocabularies use an Arrow-batched pandas function holding a hashed dictionary.
MAX_LITERAL_TERMS = 512


@dataclass(frozen=True)
class LinearModel:
    """Class names, intercepts and per-class term weights of a linear model."""

    class_names: tuple[str, ...]
    intercepts: tuple[float, ...]
    weights: tuple[dict[str, float], ...]
    stop_words: tuple[str, ...] = MODEL_STOP_WORDS
    per_row = True

    @property
    def fingerprint(self) -> str:
        """Changes whenever the model may predict something else; names what it has scored."""
        parts = (self.class_names, self.intercepts, [sorted(w.items()) for w in self.weights], self.stop_words)
        return hashlib.sha1(repr(parts).encode("utf-8")).hexdigest()[:12]

    @property
    def num_classes(self) -> int:
        return len(self.class_names)

    @classmethod
    def from_table(cls, table: DataFrame, stop_words=MODEL_STOP_WORDS,
                   max_rows: int = MAX_INLINE_WEIGHTS) -> "LinearModel":
        """Collect a weight table after checking that it is small enough to inline."""
        rows = table.select("class_index", "class_name", "term", "weight").limit(max_rows + 1).collect()
        if len(rows) > max_rows:
            raise ValueError(f"weight table has more than {max_rows} rows; "
                             "use score_by_join for large vocabularies")
        k = max(r.class_index for r in rows) + 1
        names = [None] * k
        intercepts = [0.0] * k
        weights: list[dict[str, float]] = [dict() for _ in range(k)]
        for r in rows:
            names[r.class_index] = r.class_name
            if r.term is None:
                intercepts[r.class_index] = float(r.weight)
            else:
                weights[r.class_index][r.term] = float(r.weight)
        if any(n is None for n in names):
            raise ValueError("class indexes of the weight table must run from 0 without gaps")
        return cls(tuple(names), tuple(intercepts), tuple(weights), tuple(stop_words))

    def vocabulary(self) -> list[str]:
        terms = set()
        for w in self.weights:
            terms.update(w)
        return sorted(terms)

    def _scored_terms(self, c: int) -> dict[str, float]:
        stop = {w.lower() for w in self.stop_words}
        return {t: w for t, w in self.weights[c].items() if t.lower() not in stop and w != 0.0}

    def scored_vocabulary(self) -> list[str]:
        """Terms with a non-zero weight for some class, stop words left out."""
        return sorted({t for c in range(self.num_classes) for t in self._scored_terms(c)})

    def vocabulary_hits(self, tokens: Column) -> Column:
        """The tokens that carry weight, in order; one pass over the row's tokens."""
        vocab = self.scored_vocabulary()
        if not vocab:
            return F.array().cast("array<string>")
        return F.filter(tokens, lambda t: t.isin(vocab))

    def margins_of_hits(self, hits: Column) -> Column:
        """Class margins from the weighted tokens of a row (see ``vocabulary_hits``)."""
        per_class = []
        for c in range(self.num_classes):
            terms = self._scored_terms(c)
            start = F.lit(float(self.intercepts[c]))
            if not terms:
                per_class.append(start)
                continue
            wmap = F.create_map(*[x for t, w in sorted(terms.items())
                                  for x in (F.lit(t), F.lit(float(w)))])
            per_class.append(F.aggregate(hits, start, _adder(wmap)))
        return F.array(*per_class)

    @property
    def literal(self) -> bool:
        """Whether the weights are small enough to inline as map literals."""
        return len(self.scored_vocabulary()) <= MAX_LITERAL_TERMS

    def margins(self, tokens: Column) -> Column:
        """Array of class margins for an array-of-strings column of raw tokens.

        Stop words are excluded by leaving them out of the weights, which is
        the same as filtering them from the tokens first. Every class sums its
        intercept and then the token weights in token order, on either path.
        """
        if self.literal:
            return self.margins_of_hits(self.vocabulary_hits(tokens))
        return _dictionary_margins(self)(tokens)

    def class_name(self, index: Column) -> Column:
        return F.element_at(F.array(*[F.lit(n) for n in self.class_names]), index + 1)

    def add_margins(self, df: DataFrame, text: str) -> DataFrame:
        """``df`` with ``__margins`` of the cleaned ``text``, computed row by row."""
        # Tokens are computed once and shared by the per-class folds.
        out = df.withColumn("__tokens", split_spaces(text))
        if self.literal:
            out = out.withColumn("__hits", self.vocabulary_hits(F.col("__tokens")))
            out = out.withColumn("__margins", self.margins_of_hits(F.col("__hits")))
        else:
            out = out.withColumn("__margins", self.margins(F.col("__tokens")))
        return out.drop("__tokens", "__hits")

    def term_counts(self, df: DataFrame, keys: list[str], tokens: Column) -> DataFrame:
        """Occurrences of every term of the vocabulary in ``tokens``, one row per key and term present."""
        return term_counts(df, keys, tokens, self.vocabulary(), self.stop_words)


@dataclass(frozen=True)
class StoredModel:
    """A linear model whose weights stay a table; only names and intercepts are collected.

    Scoring joins words with the table, which streams can't do between two
    aggregations: they score one micro-batch at a time (``per_row`` is false).
    """

    class_names: tuple[str, ...]
    intercepts: tuple[float, ...]
    # Margins of a text without words.
    empty: tuple[float, ...]
    terms: DataFrame
    weights: DataFrame
    fingerprint: str
    per_row = False

    @classmethod
    def from_table(cls, table: DataFrame, stop_words=MODEL_STOP_WORDS) -> "StoredModel":
        classes = table.where("term is null").orderBy("class_index").collect()
        mark = table.agg(F.sum(F.xxhash64("class_index", "class_name", "term", "weight").cast("decimal(38,0)"))).first()[0]
        stop = sorted({w.lower() for w in stop_words})
        terms = table.where(F.col("term").isNotNull() & ~F.lower("term").isin(stop))
        weights = terms.where("weight != 0").select("term", "class_index", "weight")
        # The empty text is one empty word, which may have weights: one row per class at most.
        blank = {r.class_index: float(r.weight) for r in weights.where("term = ''").collect()}
        intercepts = tuple(float(r.weight) for r in classes)
        return cls(tuple(r.class_name for r in classes), intercepts,
                   tuple(b + blank.get(c, 0.0) for c, b in enumerate(intercepts)), terms.select("term").distinct(), weights,
                   hashlib.sha1(repr((mark, stop)).encode("utf-8")).hexdigest()[:12])

    def class_name(self, index: Column) -> Column:
        return F.element_at(F.array(*[F.lit(n) for n in self.class_names]), index + 1)

    def add_margins(self, df: DataFrame, text: str) -> DataFrame:
        """``df`` with ``__margins`` of the cleaned ``text``; every different text is scored once.

        Weights are added in the order of the text's words, as ``LinearModel`` does.
        Empty texts are very many, so they don't take part in the join.
        """
        has_words = F.coalesce(F.col(text) != "", F.lit(False))
        blank = df.where(~has_words).withColumn(
            "__margins", F.when(F.col(text).isNotNull(), F.array(*map(F.lit, self.empty))))
        df = df.where(has_words)
        words = df.select(text).distinct() \
            .select(text, F.posexplode(split_spaces(F.col(text))).alias("place", "term"))
        found = words.join(self.weights, "term").groupBy(text).agg(
            F.array_sort(F.collect_list(F.struct("place", "class_index", "weight"))).alias("__found"))
        rows = F.coalesce("__found", F.array().cast("array<struct<place:int,class_index:int,weight:double>>"))
        margins = [F.aggregate(rows, F.lit(start), _class_adder(c)) for c, start in enumerate(self.intercepts)]
        scored = df.join(found, text, "left").withColumn("__margins", F.array(*margins)).drop("__found")
        return scored.unionByName(blank)

    def term_counts(self, df: DataFrame, keys: list[str], tokens: Column) -> DataFrame:
        """``LinearModel.term_counts`` by a join with the table's terms."""
        found = df.select(*keys, F.explode(tokens).alias("term")).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("count"))
        return found.join(self.terms, "term").select(*keys, "term", "count")


def load_weights(table: DataFrame, max_rows: int = MAX_INLINE_WEIGHTS) -> LinearModel | StoredModel:
    """The model of a weight table of any size."""
    if table.limit(max_rows + 1).count() > max_rows:
        return StoredModel.from_table(table)
    return LinearModel.from_table(table, max_rows=max_rows)


def _dictionary_margins(model: LinearModel):
    """A pandas function computing margins from a dictionary of term weight vectors."""
    k = model.num_classes
    vectors: dict[str, list[float]] = {}
    for c in range(k):
        for term, w in model._scored_terms(c).items():
            vectors.setdefault(term, [0.0] * k)[c] = w
    intercepts = [float(b) for b in model.intercepts]
    present = [[c for c in range(k) if vectors[t][c] != 0.0] for t in vectors]
    table = {t: [(c, vectors[t][c]) for c in cs] for t, cs in zip(vectors, present)}

    @F.pandas_udf(ArrayType(DoubleType()))
    def margins(tokens: pd.Series) -> pd.Series:
        out = []
        for toks in tokens:
            m = list(intercepts)
            if toks is not None:
                for t in toks:
                    for c, w in table.get(t, ()):
                        m[c] += w
            out.append(m)
        return pd.Series(out)

    return margins


def _class_adder(class_index: int):
    def add(total: Column, found: Column) -> Column:
        return F.when(found["class_index"] == class_index, total + found["weight"]).otherwise(total)
    return add


def _adder(weight_map: Column):
    def add(acc: Column, tok: Column) -> Column:
        return acc + F.coalesce(F.try_element_at(weight_map, tok), F.lit(0.0))
    return add


def filter_stop_words(tokens: Column, stop_words=MODEL_STOP_WORDS) -> Column:
    """Tokens not equal, ignoring case, to any stop word; order and repeats kept."""
    stop = sorted({w.lower() for w in stop_words})
    return F.filter(tokens, lambda t: ~F.lower(t).isin(stop))


def argmax(margins: Column) -> Column:
    """0-based index of the largest element, ties to the lowest index."""
    return (F.array_position(margins, F.array_max(margins)) - 1).cast("int")


def softmax(margins: Column) -> Column:
    top = F.array_max(margins)
    exps = F.transform(margins, lambda m: F.exp(m - top))
    total = F.aggregate(exps, F.lit(0.0), lambda a, b: a + b)
    return F.transform(exps, lambda e: e / total)


def add_prediction(df: DataFrame, model: LinearModel | StoredModel, text: str, profile: str,
                   prediction: str = "prediction", with_margins: bool = False) -> DataFrame:
    """Clean ``text`` with ``profile``, split on spaces and add the predicted class name.

    With ``with_margins`` the margins, softmax probabilities and the index are kept.
    """
    return predict_cleaned(df, model, clean(F.col(text), profile), prediction, with_margins)


def predict_cleaned(df: DataFrame, model: LinearModel | StoredModel, cleaned: Column,
                    prediction: str = "prediction", with_margins: bool = False) -> DataFrame:
    """Add the predicted class name for already cleaned text split on single spaces."""
    out = model.add_margins(df.withColumn("__cleaned", cleaned), "__cleaned").drop("__cleaned")
    out = out.withColumn("__index", argmax(F.col("__margins")))
    out = out.withColumn(prediction, model.class_name(F.col("__index")))
    if with_margins:
        return (out.withColumnRenamed("__margins", "margins")
                .withColumn("probabilities", softmax(F.col("margins")))
                .withColumnRenamed("__index", "prediction_index"))
    return out.drop("__margins", "__index")


def score_by_join(df: DataFrame, keys: list[str], tokens: str, weights: DataFrame,
                  stop_words=MODEL_STOP_WORDS) -> DataFrame:
    """Margins for a weight table of any size: explode tokens, join on the term,
    sum per row key and class. Rows without scored tokens keep the intercepts.

    ``keys`` must identify the rows of ``df``. Returns ``keys`` plus ``margins``
    (ordered by class index). Only the intercepts, one row per class, reach the
    driver. The term join shuffles, so this path is for vocabularies too large
    to inline; adaptive execution splits the partitions of very common terms.
    """
    stop = sorted({w.lower() for w in stop_words})
    b = {r.class_index: float(r.weight)
         for r in weights.where(F.col("term").isNull()).select("class_index", "weight").collect()}
    term_w = weights.where(F.col("term").isNotNull() & ~F.lower("term").isin(stop))
    exploded = df.select(*keys, F.explode(tokens).alias("term"))
    sums = (exploded.join(term_w.select("term", "class_index", "weight"), "term")
            .groupBy(*keys, "class_index").agg(F.sum("weight").alias("s")))
    per_key = sums.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("class_index", "s"))).alias("sm"))
    out = df.select(*keys).join(per_key, keys, "left")
    margins = F.array(*[F.lit(b[c]) + F.coalesce(F.try_element_at("sm", F.lit(c)), F.lit(0.0))
                        for c in range(max(b) + 1)])
    return out.select(*keys, margins.alias("margins"))


def tokens_expr(text: Column | str, profile: str) -> Column:
    return split_spaces(clean(text if isinstance(text, Column) else F.col(text), profile))


def term_counts(df: DataFrame, keys: list[str], tokens: Column, vocabulary: list[str],
                stop_words=MODEL_STOP_WORDS) -> DataFrame:
    """Raw counts of vocabulary terms per row: one row per key and term present.

    Counting happens inside each row (distinct kept terms, then their number
    of occurrences), so no shuffle is needed however large the input.
    """
    stop = {w.lower() for w in stop_words}
    vocab = sorted(t for t in vocabulary if t.lower() not in stop)
    kept = F.filter(tokens, lambda t: t.isin(vocab))
    pairs = F.transform(F.array_distinct(kept), lambda t: F.struct(
        t.alias("term"), F.size(F.filter(kept, lambda x: x == t)).cast("bigint").alias("count")))
    return df.select(*keys, F.explode(pairs).alias("__tc")).select(*keys, "__tc.term", "__tc.count")
