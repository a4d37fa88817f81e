"""Jobs over the labelled examples (``labelled_tweets``): data preparation,
vocabulary, training, evaluation, model storage and the example files.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandpulse.functions.text import clean_training
from brandpulse.models import evaluation, training
from brandpulse.models.stages import TextCleaner
from brandpulse.operators.messages import FORUM_COLUMNS, scored_mentions
from brandpulse.operators.reports import with_shares
from brandpulse.operators.scoring import add_prediction
from brandpulse.plans.topics import fixed_model, topic_records
from brandpulse.session import scratch_location, table_location
from brandpulse.sources import files
from brandpulse.sources.sinks import append_new_records, latest_folder, note_latest, read_if_exists, save_table
from brandpulse.sources.tables import read_table, table_path
from brandpulse.sources.topics import REDDITS, TWEETS, decode_forum, publish, to_message, topic_target

BACKFILL_N = 50
BACKFILL_CAP = 999
# Strengths of L2 regularization to choose from.
REG_PARAMS = (0.0, 0.001, 0.01, 0.1)


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "labelled_tweets")


def label_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows per split, product and label, with each label's share of its split and product."""
    counts = _labelled(spark, base).groupBy("split", "product", "label").agg(
        F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("split", "product"))
    return counts.withColumn("share", F.col("rows") / total)


def _cleaned_texts(spark: SparkSession, base: str) -> DataFrame:
    return _labelled(spark, base).where(F.col("text").isNotNull()) \
        .withColumn("clean_text", clean_training("text"))


def clean_training_text(spark: SparkSession, base: str) -> DataFrame:
    """Labelled texts cleaned with the training profile (null stays null)."""
    return _labelled(spark, base).select("tweet_id", "text", clean_training("text").alias("clean_text"))


def tokenize_text(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned training texts split by the model's tokenizer."""
    return training.tokenizer().transform(_cleaned_texts(spark, base)) \
        .select("tweet_id", "clean_text", "tokens")


def remove_stop_words(spark: SparkSession, base: str) -> DataFrame:
    """Token lists without the model's 198 stop words."""
    return training.tokenize(_cleaned_texts(spark, base)).select(
        "tweet_id", "tokens", "filtered")


def index_labels(spark: SparkSession, base: str) -> DataFrame:
    """The label-to-index mapping fitted on the training split, with its counts."""
    rows = _labelled(spark, base).where(F.col("text").isNotNull())
    return training.label_counts(rows)


def _csv_sets(spark: SparkSession, base: str) -> DataFrame:
    """The labelled sets written as headerless CSV per split and read back by
    declared column names, with the split taken from the folder read."""
    folders = files.write_labelled_sets(_labelled(spark, base), scratch_location(spark, "labelled_csv"))
    parts = [files.read_labelled_set(spark, path).withColumn("split", F.lit(split))
             for split, path in folders.items()]
    return parts[0].unionByName(parts[1])


def labelled_csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """Headerless training and validation CSVs read with declared column names."""
    return _csv_sets(spark, base).select("Id", "Product", "Label", "Text", "split")


def headered_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Labelled examples stored as a headered CSV and read back by column name."""
    labelled = _labelled(spark, base).select("tweet_id", "product", "label", "text", "split")
    path = scratch_location(spark, "labelled_headered_csv")
    files.write_csv(labelled, path, header=True)
    return files.read_csv(spark, path, labelled.schema, header=True)


def prepare_training_sets(spark: SparkSession, base: str) -> DataFrame:
    """Training and validation sets read from CSV, null text dropped, labels indexed
    on the training split, text cleaned; stored with the label mapping."""
    sets = _csv_sets(spark, base).select(
        "split", F.col("Id").alias("tweet_id"), F.col("Product").alias("product"),
        F.col("Label").alias("label"), F.col("Text").alias("text"))
    prepared, labels = training.prepare_sets(sets)
    folder = scratch_location(spark, "prepared_sets")
    spark.createDataFrame([(i, name) for i, name in enumerate(labels)], "label_index int, label string") \
        .coalesce(1).write.parquet(f"{folder}/labels")
    return save_table(prepared, f"{folder}/rows")


def _prepared(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    return training.prepare_sets(_labelled(spark, base))


def fit_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """The model vocabulary fitted on the training documents."""
    prepared, _ = _prepared(spark, base)
    docs = training.tokenize(prepared.where(F.col("split") == "train"))
    return training.fit_vocabulary(docs)


def top_terms_per_class(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The most frequent terms of each label in the training split."""
    prepared, _ = _prepared(spark, base)
    docs = training.tokenize(prepared.where(F.col("split") == "train"))
    terms = docs.select("label", F.explode("filtered").alias("term")).where(F.col("term") != "")
    counts = terms.groupBy("label", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("label").orderBy(F.desc("occurrences"), "term")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("label", F.col("rank").cast("int").alias("rank"), "term", "occurrences"))


def model_location(spark: SparkSession, base: str, name: str = "sentiment_model") -> str | None:
    """The folder of the model last trained on ``base`` and saved as ``name``, if any."""
    return latest_folder(spark, name, base)


def save_model(spark: SparkSession, base: str, trained: training.TrainedModel, name: str = "sentiment_model") -> str:
    """Save the pipeline, which holds labels and cleaning profile, and the exported weights in a new folder."""
    folder = scratch_location(spark, name)
    trained.pipeline.write().save(f"{folder}/pipeline")
    trained.weights(spark).write.parquet(f"{folder}/weights")
    note_latest(spark, name, base, folder)
    return folder


def train_and_save(spark: SparkSession, base: str) -> str:
    """Train on the training split and save the pipeline, labels, profile and weights; returns their folder."""
    prepared, labels = _prepared(spark, base)
    return save_model(spark, base, training.train_model(prepared, labels))


def tune_sentiment_model(spark: SparkSession, base: str, reg_params: tuple[float, ...] = REG_PARAMS) -> DataFrame:
    """Choose the regularization by cross-validation, then fit, measure and save the model with the best one."""
    prepared, labels = _prepared(spark, base)
    accuracy = training.cross_validate(prepared, reg_params)
    best = max(sorted(accuracy), key=accuracy.get)
    trained = training.train_model(prepared, labels, reg_param=best)
    save_model(spark, base, trained, "tuned_sentiment_model")
    measured = _accuracy(_predicted(trained, prepared))
    rows = [(r, a, r == best, measured if r == best else None) for r, a in accuracy.items()]
    return spark.createDataFrame(
        rows, "reg_param double, mean_accuracy double, selected boolean, validation_accuracy double")


def load_model(spark: SparkSession, base: str) -> PipelineModel:
    """The saved model for ``base``, trained first if none is saved yet."""
    folder = model_location(spark, base) or train_and_save(spark, base)
    return PipelineModel.load(f"{folder}/pipeline")


def train_sentiment_model(spark: SparkSession, base: str) -> DataFrame:
    """Train and save the sentiment model; returns its exported weights table."""
    return spark.read.parquet(f"{train_and_save(spark, base)}/weights")


def _accuracy(scored: DataFrame) -> float | None:
    """Share of rows whose ``prediction`` is their ``label``; null without rows."""
    return {r.metric: r.value for r in evaluation.metrics(evaluation.confusion_matrix(scored)).collect()}["accuracy"]


def _predicted(trained: training.TrainedModel, prepared: DataFrame) -> DataFrame:
    """True and predicted label of the validation split."""
    valid = prepared.where(F.col("split") == "validation")
    stages = PipelineModel(trained.pipeline.stages[1:])
    return stages.transform(valid).select("label", F.col("predicted_label").alias("prediction"))


def _validation_scored(spark: SparkSession, base: str) -> DataFrame:
    prepared, labels = _prepared(spark, base)
    return _predicted(training.train_model(prepared, labels), prepared)


def evaluate_sentiment_model(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of the trained model on validation."""
    return evaluation.metrics(evaluation.confusion_matrix(_validation_scored(spark, base)))


def _fixed_validation(spark: SparkSession, base: str) -> DataFrame:
    rows = _labelled(spark, base).where((F.col("split") == "validation") & F.col("text").isNotNull())
    return add_prediction(rows, fixed_model(spark, base), "text", "tweet")


def confusion_matrix_fixed(spark: SparkSession, base: str) -> DataFrame:
    """Confusion matrix of the fixed scoring model on the validation split."""
    return evaluation.confusion_matrix(_fixed_validation(spark, base))


def evaluate_fixed_model(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of the fixed model on validation."""
    return evaluation.metrics(evaluation.confusion_matrix(_fixed_validation(spark, base)))


def model_switch_report(spark: SparkSession, base: str) -> DataFrame:
    """Train a new model and count, per product, the stored messages by what both models say of them.

    The new model is saved. It is marked as the one to use (see ``weights_in_use``) only if it
    is more accurate on the validation rows than the fixed one.
    """
    prepared, labels = _prepared(spark, base)
    trained = training.train_model(prepared, labels)
    folder = save_model(spark, base, trained, "candidate_model")
    new, current = _accuracy(_predicted(trained, prepared)), _accuracy(_fixed_validation(spark, base))
    better = new is not None and new > (current or 0.0)
    decision = spark.createDataFrame(
        [(folder, new, current, f"{folder}/weights" if better else table_path(base, "sentiment_weights"))],
        "candidate string, candidate_accuracy double, current_accuracy double, weights_in_use string")
    decision.withColumn("decided_at", F.current_timestamp()).coalesce(1) \
        .write.mode("append").parquet(table_location(spark, "model_decisions", base))
    messages = scored_mentions(topic_records(spark, base), fixed_model(spark, base), with_text=True).select(
        "product", F.col("prediction").alias("current_prediction"), F.coalesce("text", F.lit("")).alias("text"))
    judged = trained.pipeline.transform(messages).withColumnRenamed("predicted_label", "new_prediction")
    counts = judged.groupBy("product", "current_prediction", "new_prediction").agg(F.count(F.lit(1)).alias("mentions"))
    return with_shares(counts, ["product", "current_prediction"], "mentions")


def weights_in_use(spark: SparkSession, base: str) -> DataFrame:
    """The weight table of the model last marked for use; the fixed one before any decision."""
    decisions = read_if_exists(spark, table_location(spark, "model_decisions", base))
    last = None if decisions is None else decisions.orderBy(F.desc("decided_at")).first()
    return spark.read.parquet(last.weights_in_use if last else table_path(base, "sentiment_weights"))


def compare_classifiers(spark: SparkSession, base: str) -> DataFrame:
    """Logistic regression, a decision tree and a random forest on the same features."""
    prepared, labels = _prepared(spark, base)
    trained = training.train_model(prepared, labels)
    results = []
    for name, scored in training.compare_models(prepared, trained):
        m = evaluation.metrics(evaluation.confusion_matrix(scored, "label_index", "prediction"))
        results.append(m.groupBy().pivot("metric", evaluation.METRICS).agg(F.first("value"))
                       .select(F.lit(name).alias("model"), "accuracy",
                               F.col("weightedF1").alias("weighted_f1")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def save_and_reload_model(spark: SparkSession, base: str) -> DataFrame:
    """Score validation texts with the trained model and with its saved-and-reloaded copy."""
    prepared, labels = _prepared(spark, base)
    trained = training.train_model(prepared, labels)
    path = scratch_location(spark, "saved_model")
    trained.pipeline.write().save(path)
    reloaded = PipelineModel.load(path)
    rows = _labelled(spark, base).where((F.col("split") == "validation") & F.col("text").isNotNull()) \
        .select("tweet_id", "text", F.monotonically_increasing_id().alias("row_id"))
    rows = save_table(rows, f"{path}-rows")
    before = trained.pipeline.transform(rows).select("row_id", F.col("predicted_label").alias("prediction"))
    after = reloaded.transform(rows).select("row_id", F.col("predicted_label").alias("reloaded_prediction"))
    return rows.join(before, "row_id").join(after, "row_id").select(
        "tweet_id", "text", "prediction", "reloaded_prediction")


def score_forum_with_trained_model(spark: SparkSession, base: str) -> DataFrame:
    """Score the reddits topic with the saved trained model and store the result."""
    model = load_model(spark, base)
    decoded = decode_forum(topic_records(spark, base, REDDITS))
    scored = model.transform(decoded).withColumn("prediction", F.col("predicted_label"))
    stored = append_new_records(scored.select(*FORUM_COLUMNS),
                                table_location(spark, f"scored_forum_trained-{model.uid}", base))
    return stored.select(*FORUM_COLUMNS)


def persist_cleaning_stage(spark: SparkSession, base: str) -> DataFrame:
    """Save a forum cleaning stage, load it back and clean every comment fetch with it."""
    path = scratch_location(spark, "cleaning_stage")
    TextCleaner(inputCol="body", outputCol="clean_text", profile="forum").save(path)
    stage = TextCleaner.load(path)
    fetches = read_table(spark, base, "forum_comments").dropDuplicates(["comment_id", "fetched_at"])
    return stage.transform(fetches).select("comment_id", "fetched_at",
                                           F.lit(stage.getProfile()).alias("profile"), "clean_text")


def backfill_tweet_topic(spark: SparkSession, base: str, n: int = BACKFILL_N,
                         cap: int = BACKFILL_CAP) -> DataFrame:
    """Replay the first validation examples into the tweets topic as {product, text} messages."""
    rows = _labelled(spark, base).where(F.col("split") == "validation")
    first = rows.orderBy("tweet_id", F.asc_nulls_first("text"), F.asc_nulls_first("product")) \
        .limit(min(n, cap))
    # At most min(n, cap) rows remain; numbering them in one partition is bounded.
    w = Window.orderBy("tweet_id", F.asc_nulls_first("text"), F.asc_nulls_first("product"))
    messages = first.select(F.row_number().over(w).cast("int").alias("seq"),
                            F.lit(TWEETS).alias("topic"), to_message("product", "text").alias("value"))
    stored = save_table(messages, scratch_location(spark, "backfill"))
    publish(stored.orderBy("seq").coalesce(1), topic=TWEETS, **topic_target(spark, TWEETS))
    return stored

