"""CSV exchange files: exports, labelled example sets and their round trips.

Texts carry commas, quotes, newlines, edge spaces and non-ASCII characters, so
every CSV is written with doubled-quote escaping and no white-space trimming,
and read with ``multiLine``. The writer leaves a null field empty and writes an
empty string as ``""``; the reader maps only the unquoted empty field to null
(its null marker is a NUL character, which the parser never produces for an
unquoted empty field), so null and '' stay distinct.

Multi-line CSV files cannot be split by readers, so exports keep many part
files (one or more per task) rather than a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
READ_OPTIONS = {"escape": '"', "multiLine": "true", "nullValue": "\u0000",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "encoding": "UTF-8", "mode": "FAILFAST"}

FORUM_CSV_SCHEMA = T.StructType([
    T.StructField("Author", T.StringType()),
    T.StructField("Title", T.StringType()),
    T.StructField("Score", T.IntegerType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Product", T.StringType()),
])

LABELLED_COLUMNS = T.StructType([
    T.StructField("Id", T.LongType()),
    T.StructField("Product", T.StringType()),
    T.StructField("Label", T.StringType()),
    T.StructField("Text", T.StringType()),
])


def write_csv(df: DataFrame, path: str, header: bool = True,
              partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists").options(header=str(header).lower(), **WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read CSV with declared column names and types (no inference, no ``_c0`` names).

    With ``header`` the file's header line must name the declared columns.
    """
    reader = spark.read.schema(schema).options(header=str(header).lower(), **READ_OPTIONS)
    if header:
        reader = reader.option("enforceSchema", "false")
    return reader.csv(path)


def forum_csv_export(mentions: DataFrame, path: str) -> None:
    """Write collected mentions as ``Author, Title, Score, Date, Product`` with a header,
    one folder per request (``request_id=<id>``); requests without rows get none."""
    out = mentions.select("request_id", F.col("author").alias("Author"), F.col("text").alias("Title"),
                          F.col("score").alias("Score"), F.col("created").alias("Date"),
                          F.col("product").alias("Product"))
    write_csv(out, path, header=True, partition_by=["request_id"])


def forum_csv_roundtrip(mentions: DataFrame, path: str) -> DataFrame:
    """Export mentions and read every request folder back, with its request_id."""
    forum_csv_export(mentions, path)
    spark = mentions.sparkSession
    schema = T.StructType(FORUM_CSV_SCHEMA.fields + [T.StructField("request_id", T.LongType())])
    back = spark.read.schema(schema).options(header="true", **READ_OPTIONS).csv(path)
    return back.select("request_id", *FORUM_CSV_SCHEMA.fieldNames())


def write_labelled_sets(labelled: DataFrame, path: str) -> dict[str, str]:
    """Headerless CSV folders per split with columns tweet_id, product, label, text."""
    out = labelled.select("tweet_id", "product", "label", "text", "split")
    write_csv(out, path, header=False, partition_by=["split"])
    return {s: f"{path}/split={s}" for s in ("train", "validation")}


def read_labelled_set(spark: SparkSession, path: str) -> DataFrame:
    """A headerless labelled CSV read with the declared names Id, Product, Label, Text."""
    return read_csv(spark, path, LABELLED_COLUMNS, header=False)


# Export headers of the tweet table, in order; the last three only with author details.
TWEET_CSV_COLUMNS = [
    ("Name", "user"), ("Handle", "handle"), ("Timestamp", "date_time"), ("Verified", "verified"),
    ("Content", "content"), ("Comments", "reply_cnt"), ("Retweets", "retweet_cnt"),
    ("Likes", "like_cnt"), ("Analytics", "analytics_cnt"), ("Tags", "tags"), ("Mentions", "mentions"),
    ("Emojis", "emojis"), ("Profile Image", "profile_img"), ("Tweet Link", "tweet_link"),
    ("Tweet ID", "tweet_id"),
]
TWEET_DETAIL_COLUMNS = [("Tweeter ID", "user_id"), ("Following", "following_cnt"),
                        ("Followers", "followers_cnt")]


def tweet_csv_frame(tweets: DataFrame, details: bool = False) -> DataFrame:
    """The tweet table as export columns: arrays as JSON, ids prefixed, a missing user id null."""
    cols = []
    for header, source in TWEET_CSV_COLUMNS + (TWEET_DETAIL_COLUMNS if details else []):
        c = F.col(source)
        if source in ("tags", "mentions", "emojis"):
            c = F.to_json(c)
        elif source == "tweet_id":
            c = F.concat(F.lit("tweet_id:"), c)
        elif source == "user_id":
            c = F.concat(F.lit("user_id:"), c)
        elif source == "verified":
            c = c.cast("string")
        cols.append(c.alias(header))
    return tweets.select(*cols)


def tweet_csv_export(tweets: DataFrame, path: str, details: bool = False) -> DataFrame:
    """Write the tweet table as a headered CSV folder at ``path`` and read it back."""
    frame = tweet_csv_frame(tweets, details)
    write_csv(frame, path, header=True)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in frame.columns])
    return read_csv(tweets.sparkSession, path, schema, header=True)
