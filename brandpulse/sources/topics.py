"""Message topics: Kafka's record columns, JSON payload decoding and publishing.

A topic is read either live from Kafka (``format="kafka"``) or from a stored
copy with the same columns (``key, value, topic, partition, offset, timestamp,
timestampType``). Decoding uses ``from_json`` with a declared schema, so bad
payloads become null fields instead of failing the job, and everything stays a
native expression that the scan, decode, clean and score stages fuse into one
stage with no shuffle.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandpulse.functions.text import parse_day
from brandpulse.session import brokers, topic_location
from brandpulse.sources.sinks import read_if_exists
from brandpulse.sources.tables import spread

TWEETS = "tweets"
REDDITS = "reddits"
KEY_COLUMNS = ["topic", "partition", "offset"]

KAFKA_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TWEET_FIELDS = ["product", "text"]
FORUM_FIELDS = ["product", "text", "author", "score", "created"]

# Strict JSON: a bare NaN makes the whole payload unreadable instead of a string.
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])


def read_topic(spark: SparkSession, source: str, topic: str | None = None,
               fmt: str = "parquet", options: dict[str, str] | None = None,
               since: datetime | None = None) -> DataFrame:
    """Bounded read of a topic.

    ``fmt="kafka"`` reads from brokers (``source`` is the bootstrap servers; without
    ``topic``, both topics); otherwise ``source`` is a stored copy with Kafka's columns and
    the topic filter is pushed into the scan. ``since`` leaves out older messages
    and adds the column ``headers``.
    """
    if fmt == "kafka":
        reader = (spark.read.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("subscribe", topic or f"{TWEETS},{REDDITS}")
                  .option("endingOffsets", "latest"))
        if since is None:
            reader = reader.option("startingOffsets", "earliest")
        else:
            reader = (reader.option("startingTimestamp", str(int(since.timestamp() * 1000)))
                      .option("startingOffsetsByTimestampStrategy", "latest").option("includeHeaders", "true"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.read.format(fmt).options(**(options or {}))
    if since is not None:
        reader = reader.schema(T.StructType([*KAFKA_SCHEMA, T.StructField("headers", T.ArrayType(HEADER))]))
    df = spread(reader.load(source))
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df if since is None else df.where(F.col("timestamp") >= F.lit(since))


def payload_text(value: Column | str = "value") -> Column:
    """The payload bytes read as UTF-8 text; invalid byte sequences become U+FFFD."""
    c = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(c.cast("string"))


def json_fields(fields: list[str]) -> Column:
    """``fields`` of the payload with the JSON types they have; null unless it is one whole JSON object.

    The payload is read as the only element of an array, so text after the object makes
    it unreadable instead of being ignored. Only a payload that closes the array itself
    could pass, so one with a bracket has to be readable as a member of an object, too.
    A key that is repeated has its last value.
    """
    text, schema = payload_text(), f"struct<{', '.join(f'{f}: variant' for f in fields)}>"
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", JSON_OPTIONS)
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"struct<v: {schema}>", JSON_OPTIONS)
    whole = ~F.contains(text, F.lit("]")) | member["v"].isNotNull()
    return F.when(F.size(listed) == 1, F.when(whole, F.get(listed, F.lit(0))))


def json_string(value: Column) -> Column:
    """The text of a JSON string; null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def _json_int(value: Column) -> Column:
    """A JSON integer of 32 bits; null for a quoted, fractional or larger number and any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def parse_messages(records: DataFrame, keep: list[str], fields: list[str]) -> DataFrame:
    """``keep`` and ``message``, a struct of the payload's ``fields`` as JSON values. Every payload is parsed once."""
    return records.select(*keep, json_fields(fields).alias("message"))


def _decoded(records: DataFrame, keep: list[str], fields: list[str]) -> DataFrame:
    return parse_messages(records, keep, fields).select(*keep, *(
        (_json_int if f == "score" else json_string)(F.col("message")[f]).alias(f) for f in fields))


def decode_tweets(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``product`` and ``text`` of each tweets-topic record; bad rows stay as nulls."""
    return _decoded(records, keep if keep is not None else KEY_COLUMNS, TWEET_FIELDS)


def decode_forum(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The five forum fields of each reddits-topic record.

    A quoted, fractional or out-of-range score nulls only the score; a payload
    that is not JSON nulls all five fields.
    """
    return _decoded(records, keep if keep is not None else KEY_COLUMNS, FORUM_FIELDS)


def message_errors(records: DataFrame) -> DataFrame:
    """Records that a consumer cannot use, with the first failing check as ``reason``.

    Checks, in order: ``null_value``; ``bad_json`` (not a JSON object, truncated,
    or non-standard such as a bare NaN); ``missing_text`` (``text`` absent, null
    or not a string); and for the reddits topic ``bad_score`` (present but not a
    32-bit JSON integer) and ``bad_created`` (present but not ``yyyy-MM-dd``).
    Payloads are read as for decoding.
    """
    message = F.col("message")
    read = parse_messages(records, [*KEY_COLUMNS, "value"], ["text", "score", "created"]).select(
        *KEY_COLUMNS, "value", message.isNull().alias("bad"), json_string(message["text"]).isNull().alias("no_text"),
        (_present(message["score"]) & _json_int(message["score"]).isNull()).alias("bad_score"),
        (_present(message["created"]) & parse_day(json_string(message["created"])).isNull()).alias("bad_created"))
    forum = F.col("topic") == REDDITS
    reason = (F.when(F.col("value").isNull(), F.lit("null_value")).when(F.col("bad"), F.lit("bad_json"))
              .when(F.col("no_text"), F.lit("missing_text")).when(forum & F.col("bad_score"), F.lit("bad_score"))
              .when(forum & F.col("bad_created"), F.lit("bad_created")))
    # A filter on the reason would be moved to the scan and parse the payload again for every check in it.
    return read.select(*KEY_COLUMNS, F.explode(F.array_compact(F.array(reason))).alias("reason"),
                       payload_text().alias("value_text"))


def _present(value: Column) -> Column:
    """Whether a key is there with a value other than null."""
    return F.coalesce(F.schema_of_variant(value) != "VOID", F.lit(False))


def to_message(*fields: str) -> Column:
    """A JSON object of ``fields`` in order, nulls written as JSON null."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def publish(messages: DataFrame, target: str, topic: str, fmt: str = "parquet",
            options: dict[str, str] | None = None) -> None:
    """Append keyless messages (a ``value`` string column, and ``headers`` if there are any) to a topic.

    With ``fmt="kafka"``, ``target`` is the bootstrap servers. Otherwise the
    messages are appended to a stored topic folder that ``read_topic`` reads: every
    task writes a topic partition, with offsets above all that are stored.
    """
    out = messages.select(F.lit(None).cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"),
                          F.lit(topic).alias("topic"), *(c for c in messages.columns if c == "headers"))
    if fmt == "kafka":
        (out.write.format("kafka").option("kafka.bootstrap.servers", target)
         .option("topic", topic).options(**(options or {})).save())
        return
    stored = read_if_exists(messages.sparkSession, target, fmt)
    last = stored.agg(F.max("offset")).first()[0] if stored is not None else None
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    out = (out.withColumn("partition", F.spark_partition_id())
           .withColumn("offset", row_in_task + F.lit(-1 if last is None else last) + 1)
           .withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(0)))
    out.write.mode("append").format(fmt).options(**(options or {})).save(target)


def topic_target(spark: SparkSession, topic: str) -> dict[str, str]:
    """Where messages of ``topic`` go, and the format: the live topic if the session names brokers, else its stored copy."""
    servers = brokers(spark)
    return {"target": servers, "fmt": "kafka"} if servers else {"target": topic_location(spark, topic), "fmt": "parquet"}


def send(messages: DataFrame, topic: str, labels: list[str]) -> DataFrame:
    """Publish stored ``messages`` and return them as read back from the topic, with their ``labels``.

    The topic is live if the session names brokers, else its stored copy. A message's
    value has no room for what it belongs to, so headers carry the run, a number and the
    labels: only this run's messages are returned, each once, even if a retried task
    sent it twice. ``messages`` must give the same rows whenever it is read.
    """
    spark, run = messages.sparkSession, uuid.uuid4().hex
    place = topic_target(spark, topic)
    # Clocks of brokers may be behind; the run's name is what counts.
    started = datetime.now(timezone.utc) - timedelta(hours=1)
    named = {"run": F.lit(run), "number": F.monotonically_increasing_id(), **{c: F.col(c) for c in labels}}
    headers = F.array(*(F.struct(F.lit(k).alias("key"), v.cast("string").cast("binary").alias("value"))
                        for k, v in named.items()))
    publish(messages.withColumn("headers", headers), topic=topic, **place)
    records = read_topic(spark, place["target"], topic, place["fmt"], since=started)

    def header(name: str) -> Column:
        found = F.filter("headers", lambda h: h["key"] == name)
        return F.get(found, F.lit(0))["value"].cast("string")

    types = dict(messages.dtypes)
    return (records.where(header("run") == run).withColumn("_number", header("number")).dropDuplicates(["_number"])
            .select(*records.columns, *(header(c).cast(types[c]).alias(c) for c in labels)).drop("headers"))
