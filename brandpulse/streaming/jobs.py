"""Structured Streaming jobs over the message log and the stored pages.

Sources are either Kafka (``fmt="kafka"``) or a folder of stored files with
the same columns, read as a file stream filtered by a glob. Every job keeps
its progress in a checkpoint folder, so stopping and restarting resumes at the
next unprocessed input and never repeats or skips a record:

* scoring streams append to a file sink, whose commit log makes the sink
  exactly-once; reading the sink folder back gives only committed files;
* aggregation streams run in update mode and append every changed total,
  tagged with its micro-batch id, to a changelog table; the current value of
  a key is its row from the latest batch, so a replayed batch after a failure
  writes the same rows again and changes nothing;
* deduplicating streams keep one state entry per key only while it is within
  the watermark delay, so state stays bounded on an endless stream.

``run_until_caught_up`` drives a query with ``availableNow``: it processes
everything present at start (in as many micro-batches as the source limits
allow) and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from brandpulse.operators.messages import score_forum_records, score_tweet_records, scored_mentions
from brandpulse.operators.scoring import LinearModel, StoredModel
from brandpulse.functions.text import parse_day
from brandpulse.sources.topics import KAFKA_SCHEMA

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])


def file_stream(spark: SparkSession, folder: str, glob: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``glob``.

    A table stored as a folder of part files is streamed from that folder.
    """
    table = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{glob.replace('*', '')}")
    files = table.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files.exists(table) and files.getFileStatus(table).isDirectory():
        folder = table.toString()
    else:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_stream(spark: SparkSession, servers: str, topics: str,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A stream of Kafka records (key, value, topic, partition, offset, timestamp, ...)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def topic_stream(spark: SparkSession, folder: str, glob: str = "topic_records*.parquet") -> DataFrame:
    return file_stream(spark, folder, glob, KAFKA_SCHEMA)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` with its checkpoint, process all available input, and stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def score_tweets_stream(records: DataFrame, model: LinearModel) -> DataFrame:
    return score_tweet_records(records, model)


def score_forum_stream(records: DataFrame, model: LinearModel) -> DataFrame:
    scored = score_forum_records(records, model)
    return scored.withColumn("created_day", parse_day("created"))


def append_to_files(stream: DataFrame, sink: str, checkpoint: str,
                    partition_by: list[str] | None = None) -> StreamingQuery:
    """Exactly-once append of a stream to a Parquet file sink."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", sink)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_until_caught_up(writer, checkpoint)


def score_to_files(source: DataFrame, model: LinearModel | StoredModel, score: Callable[[DataFrame], DataFrame],
                   sink: str, checkpoint: str, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append ``score(source)`` to a Parquet sink, every message once.

    A model that joins with its weights scores one micro-batch at a time. Each has its
    own folder, which a repeated batch writes anew.
    """
    if model.per_row:
        return append_to_files(score(source), sink, checkpoint, partition_by)

    def write(batch: DataFrame, batch_id: int) -> None:
        score(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return run_until_caught_up(source.writeStream.foreachBatch(write), checkpoint)


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("append").parquet(path)
    return write


def update_changelog(aggregated: DataFrame, changelog: str, checkpoint: str) -> StreamingQuery:
    """Run an aggregation in update mode, appending changed rows per micro-batch."""
    writer = aggregated.writeStream.outputMode("update").foreachBatch(_changelog_writer(changelog))
    return run_until_caught_up(writer, checkpoint)


def current_values(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The latest value of every key in a changelog (its row of the greatest batch id)."""
    rest = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    latest = F.max(F.struct("batch_id", *rest)).alias("v")
    return changelog.groupBy(*keys).agg(latest).select(*keys, *[F.col("v")[c].alias(c) for c in rest])


def scored_products(records: DataFrame, model: LinearModel, keep: list[str]) -> DataFrame:
    """Both topics scored, with the normalized product; blank products dropped."""
    return scored_mentions(records, model, keep)


def product_totals(scored: DataFrame) -> DataFrame:
    """Running mentions per product and class."""
    return scored.groupBy("product", "prediction") \
        .agg(F.count(F.lit(1)).alias("mentions"))


def hourly_counts(scored: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Mentions per tumbling UTC hour of producer time, product and class."""
    return (scored.withWatermark("timestamp", lateness)
            .groupBy(F.window("timestamp", "1 hour"), "product", "prediction")
            .agg(F.count(F.lit(1)).alias("mentions"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "product", "prediction", "mentions"))


def dedup_messages(records: DataFrame, delay: str = "4 days") -> DataFrame:
    """Records without re-sent copies of the same (topic, value) within ``delay``.

    ``delay`` must cover how late records may arrive: the operator drops what is
    older than the watermark. Records with a null value are never duplicates and
    pass beside it, however late.
    """
    columns = ["topic", "partition", "offset", "timestamp", "value"]
    unique = (records.where(F.col("value").isNotNull()).withWatermark("timestamp", delay)
              .dropDuplicatesWithinWatermark(["topic", "value"]).select(*columns))
    return unique.unionByName(records.where(F.col("value").isNull()).select(*columns))


def dedup_cards(cards: DataFrame, delay: str = "7 days") -> DataFrame:
    """Cards without repeats of the same tweet id seen within ``delay`` of page fetch time;
    cards without an id pass once each."""
    key = F.when(F.col("tweet_id") != "", F.concat(F.lit("id:"), F.col("tweet_id"))) \
        .otherwise(F.concat(F.lit("card:"), F.col("page_id").cast("string"), F.lit(":"),
                            F.col("position").cast("string")))
    return (cards.withColumn("__key", key).withWatermark("fetched_at", delay)
            .dropDuplicatesWithinWatermark(["__key"])
            .select("page_id", "position", "tweet_id", "fetched_at"))
