"""Training the four-class sentiment model with Spark ML.

Recipe (the production model's): training-profile cleaning, whitespace
tokenizer, the 198-word stop list, raw term counts over a vocabulary of at
most 10,000 terms found in at least 5 documents, and multinomial logistic
regression with intercept and standardization, no regularization, at most 10
iterations and tolerance 1e-6.

Label indexes are fitted on the training split only: the most frequent label
is 0, ties broken by label. The vocabulary is fitted with an explicit
(count descending, term ascending) order so it does not depend on
partitioning. The saved model is a ``PipelineModel`` that starts with the
cleaning stage and ends by decoding the predicted index to its label name,
so a loaded model scores raw text by itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, LogisticRegression, LogisticRegressionModel, RandomForestClassifier)
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandpulse.functions.stopwords import MODEL_STOP_WORDS
from brandpulse.functions.text import clean_training
from brandpulse.models.stages import TextCleaner

VOCAB_SIZE = 10_000
MIN_DOC_FREQ = 5
MAX_ITER = 10
TOLERANCE = 1e-6


def tokenizer(input_col: str = "clean_text", output_col: str = "tokens") -> Tokenizer:
    """Lower-cases and splits at each ASCII white-space character."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_word_remover(input_col: str = "tokens", output_col: str = "filtered") -> StopWordsRemover:
    return StopWordsRemover(inputCol=input_col, outputCol=output_col,
                            stopWords=list(MODEL_STOP_WORDS), caseSensitive=False)


def tokenize(df: DataFrame, text: str = "clean_text") -> DataFrame:
    """Add ``tokens`` (model tokenizer) and ``filtered`` (stop words removed)."""
    return stop_word_remover().transform(tokenizer(text).transform(df))


def label_counts(prepared: DataFrame) -> DataFrame:
    """Training and validation row counts per training label, with the fitted index."""
    counts = prepared.groupBy("label").agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_count"),
        F.count(F.when(F.col("split") == "validation", 1)).alias("validation_count"))
    trained = counts.where(F.col("train_count") > 0)
    # One row per distinct label: the window runs over a handful of rows.
    w = Window.orderBy(F.desc("train_count"), "label")
    return trained.withColumn("label_index", (F.row_number().over(w) - 1).cast("int")) \
        .select("label", "label_index", "train_count", "validation_count")


def fit_labels(train: DataFrame) -> list[str]:
    """Label names by training frequency, ties by label; position is the index."""
    rows = (train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "label").collect())
    return [r.label for r in rows]


def index_labels(df: DataFrame, labels: list[str]) -> DataFrame:
    """Add ``label_index`` (double) from a fitted label list; unknown labels are an error."""
    mapping = F.create_map(*[x for i, name in enumerate(labels)
                             for x in (F.lit(name), F.lit(float(i)))])
    idx = F.try_element_at(mapping, F.col("label"))
    checked = F.when(idx.isNull(), F.raise_error(F.concat(
        F.lit("label missing from the training split: "), F.coalesce("label", F.lit("null"))))) \
        .otherwise(idx)
    return df.withColumn("label_index", checked.cast("double"))


def prepare_sets(labelled: DataFrame) -> tuple[DataFrame, list[str]]:
    """Drop null text, fit labels on the training split, index both splits, clean text.

    ``labelled`` has split, tweet_id, product, label and text columns.
    """
    rows = labelled.where(F.col("text").isNotNull())
    labels = fit_labels(rows.where(F.col("split") == "train"))
    prepared = index_labels(rows, labels).withColumn("clean_text", clean_training("text"))
    return prepared.select("split", "tweet_id", "product", "label", "label_index", "clean_text"), labels


def fit_vocabulary(docs: DataFrame, tokens: str = "filtered", size: int = VOCAB_SIZE,
                   min_df: int = MIN_DOC_FREQ) -> DataFrame:
    """Terms in at least ``min_df`` documents, by total count descending then term,
    at most ``size`` of them. Returns term_index, term, doc_freq, term_count.

    Each document is tokenized once: its repeated terms become one row with their
    number, and rows are counted partially on every task.
    """
    counted = F.transform(F.array_distinct(tokens), lambda t: F.struct(
        t.alias("term"), F.size(F.filter(tokens, lambda x: x == t)).alias("n")))
    stats = docs.select(F.inline(counted)).groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("n").alias("term_count"))
    top = stats.where(F.col("doc_freq") >= min_df).orderBy(F.desc("term_count"), "term").limit(size)
    # At most ``size`` rows remain, so numbering them in one partition is bounded.
    w = Window.orderBy(F.desc("term_count"), "term")
    return top.withColumn("term_index", (F.row_number().over(w) - 1).cast("int")) \
        .select("term_index", "term", "doc_freq", "term_count")


@dataclass
class TrainedModel:
    pipeline: PipelineModel
    labels: list[str]
    vocabulary: list[str]

    @property
    def classifier(self) -> LogisticRegressionModel:
        return self.pipeline.stages[4]

    def weights(self, spark: SparkSession) -> DataFrame:
        """Exported model: one row per class and term, plus an intercept row (term null).

        The matrix has classes x vocabulary entries, bounded by the vocabulary size.
        """
        lr = self.classifier
        matrix = lr.coefficientMatrix.toArray()
        intercepts = lr.interceptVector.toArray()
        rows = []
        for c, name in enumerate(self.labels):
            rows.append((c, name, None, float(intercepts[c])))
            rows.extend((c, name, term, float(matrix[c][j])) for j, term in enumerate(self.vocabulary))
        schema = T.StructType([T.StructField("class_index", T.IntegerType()),
                               T.StructField("class_name", T.StringType()),
                               T.StructField("term", T.StringType()),
                               T.StructField("weight", T.DoubleType())])
        return spark.createDataFrame(rows, schema)


def classifier(reg_param: float = 0.0) -> LogisticRegression:
    """The production classifier; ``reg_param`` is the strength of its L2 regularization."""
    return LogisticRegression(featuresCol="features", labelCol="label_index", maxIter=MAX_ITER,
                              regParam=reg_param, elasticNetParam=0.0, tol=TOLERANCE,
                              fitIntercept=True, standardization=True, family="multinomial")


def vectorizer(docs: DataFrame) -> CountVectorizerModel:
    """Term counts over the vocabulary fitted on tokenized ``docs``."""
    vocabulary = [r.term for r in fit_vocabulary(docs).orderBy("term_index").collect()]
    return CountVectorizerModel.from_vocabulary(vocabulary, inputCol="filtered", outputCol="features")


def train_model(prepared: DataFrame, labels: list[str], profile: str = "training",
                reg_param: float = 0.0) -> TrainedModel:
    """Fit the vocabulary and the classifier on the training split of ``prepared``."""
    train = prepared.where(F.col("split") == "train")
    docs = tokenize(train).select("filtered", "label_index").persist(StorageLevel.MEMORY_AND_DISK)
    features = None
    try:
        counter = vectorizer(docs)
        # The optimizer passes over the count vectors many times; keep them.
        features = counter.transform(docs).select("features", "label_index") \
            .persist(StorageLevel.MEMORY_AND_DISK)
        lr_model = classifier(reg_param).fit(features)
    finally:
        docs.unpersist()
        if features is not None:
            features.unpersist()
    cleaner = TextCleaner(inputCol="text", outputCol="clean_text", profile=profile)
    stages = [cleaner, tokenizer(), stop_word_remover(), counter, lr_model,
              IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)]
    return TrainedModel(PipelineModel(stages), labels, counter.vocabulary)


def cross_validate(prepared: DataFrame, reg_params: Sequence[float], folds: int = 3,
                   group: str = "tweet_id") -> dict[float, float]:
    """Mean accuracy of each regularization strength over ``folds`` of the training split.

    A fold is a hash of ``group``, so variants of one text are never on both sides.
    Vocabulary and classifier are fitted without the fold they are measured on. Folds
    without rows don't count.
    """
    fold = F.pmod(F.xxhash64(group), F.lit(folds))
    docs = tokenize(prepared.where(F.col("split") == "train")).select("filtered", "label_index", fold.alias("fold")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    found: dict[float, list[float]] = {r: [] for r in reg_params}
    try:
        for k in range(folds):
            counter = vectorizer(docs.where(F.col("fold") != k))
            rows = counter.transform(docs).select("features", "label_index", "fold").persist(StorageLevel.MEMORY_AND_DISK)
            base = classifier()
            models = base.fit(rows.where(F.col("fold") != k), [{base.regParam: r} for r in reg_params])
            for strength, model in zip(reg_params, models):
                right = model.transform(rows.where(F.col("fold") == k)).agg(
                    F.avg((F.col("prediction") == F.col("label_index")).cast("double"))).first()[0]
                if right is not None:
                    found[strength].append(right)
            rows.unpersist()
    finally:
        docs.unpersist()
    return {r: sum(a) / len(a) if a else 0.0 for r, a in found.items()}


def compare_models(prepared: DataFrame, trained: TrainedModel, seed: int = 7) -> list[tuple[str, DataFrame]]:
    """Predictions of the trained logistic regression, a decision tree and a random
    forest on the validation split, all on the same count features."""
    features = PipelineModel(trained.pipeline.stages[1:4])
    data = features.transform(prepared)
    train = data.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    valid = data.where(F.col("split") == "validation")
    out = [("logistic_regression", trained.classifier.transform(valid))]
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label_index", maxDepth=12,
                                  seed=seed).fit(train)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label_index", numTrees=40,
                                    maxDepth=12, seed=seed).fit(train)
    out.append(("decision_tree", tree.transform(valid)))
    out.append(("random_forest", forest.transform(valid)))
    train.unpersist()
    return out
