"""Idempotent table writers.

Parquet has no upsert, so idempotence is built from an anti-join on the key:
an append stores only keys the table does not hold yet, and a merge replaces
the stored rows whose key a batch carries. Topic results are stored
partitioned by topic, topic partition and offset block, so a load touches only
the blocks its offsets fall in: the append reads keys from those blocks alone,
and the merge rewrites only those partitions (dynamic partition overwrite).
Tables of current rows are stored by a hash of their key instead.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.session import STORE_CONF, STORE_TABLE_CONF, checkpoint_root, store_options, table_location


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException:
        return None


def note_latest(spark: SparkSession, name: str, source: str, folder: str) -> None:
    """Note that ``folder`` holds the newest ``name`` made from ``source``; older ones stay as they are."""
    noted = spark.range(1).select(F.current_timestamp().alias("noted_at"), F.lit(folder).alias("folder"))
    noted.coalesce(1).write.mode("append").parquet(table_location(spark, name, source))


def latest_folder(spark: SparkSession, name: str, source: str) -> str | None:
    """The folder last noted for ``name``, if any."""
    noted = read_if_exists(spark, table_location(spark, name, source))
    last = None if noted is None else noted.orderBy(F.desc("noted_at")).first()
    return last.folder if last else None


OFFSET_BLOCK = 1_000_000
KEY_BLOCKS = 16
BLOCK_COLUMNS = ["topic", "partition", "offset_block"]


def with_offset_block(df: DataFrame) -> DataFrame:
    """Add the storage block of each record's offset."""
    return df.withColumn("offset_block", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)).cast("long"))


def _touched(df: DataFrame, partition_by: list[str]) -> Column:
    """The stored partitions that ``df`` falls in, as ranges of the last partition column.

    Literals prune partitions before the table is read, whatever join follows. One row
    for each value of the other partition columns (topic partitions) reaches the driver.
    """
    *lead, last = partition_by
    ranges = df.groupBy(*lead).agg(F.min(last).alias("low"), F.max(last).alias("high")).collect()
    return reduce(or_, (reduce(and_, (F.col(c).eqNullSafe(F.lit(r[c])) for c in lead),
                               F.col(last).between(r.low, r.high)) for r in ranges), F.lit(False))


def append_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Append the rows of ``df`` whose key the table at ``path`` lacks; return the table.

    Running the same load again appends nothing, so a rerun over the same
    offsets never duplicates a stored row. With ``partition_by``, only the
    stored partitions that the load touches are read for the key check.
    """
    spark = df.sparkSession
    stored = read_if_exists(spark, path, fmt)
    fresh = df
    if stored is not None:
        existing = stored
        if partition_by:
            existing = stored.where(_touched(df, partition_by))
        fresh = df.join(existing.select(*keys), keys, "left_anti")
    writer = fresh.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return spark.read.format(fmt).load(path)


def append_new_records(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """``append_new`` for topic records keyed by (topic, partition, offset), stored by block."""
    stored = append_new(with_offset_block(df), path, ["topic", "partition", "offset"],
                        BLOCK_COLUMNS, fmt)
    return stored.drop("offset_block")


def store_records(df: DataFrame, name: str, base: str) -> DataFrame:
    """Add topic records to the session's result store; return the stored table.

    Without settings the store is a Parquet table derived from ``name`` and the input
    folder ``base``. Otherwise any Spark connector does: its format and options come from the session,
    and the table is named by the option that the settings say, or else by path.
    """
    spark = df.sparkSession
    fmt = spark.conf.get(STORE_CONF, None)
    if not fmt:
        return append_new_records(df, table_location(spark, name, base))
    options, table_option = store_options(spark), spark.conf.get(STORE_TABLE_CONF, None)
    if table_option:
        return append_through_connector(df, fmt, options | {table_option: name.replace("-", "_")})
    return append_through_connector(df, fmt, options | {"path": table_location(spark, name, base)})


def append_through_connector(df: DataFrame, fmt: str, options: dict[str, str]) -> DataFrame:
    """``append_new_records`` for a table that a connector reads and appends to.

    The offsets that the load covers are given as literal ranges, which connectors hand
    on to the database. A table without the key columns is taken as empty, and so is a
    missing one if the connector reports it when it is loaded.
    """
    spark, keys = df.sparkSession, ["topic", "partition", "offset"]

    def stored() -> DataFrame:
        table = spark.read.format(fmt).options(**options).load()
        return table.select(*(F.col(c).cast(t).alias(c) for c, t in df.dtypes if c in table.columns))

    try:
        known = stored()
    except AnalysisException:
        known = None
    fresh = df
    if known is not None and set(keys) <= set(known.columns):
        fresh = df.join(known.where(_touched(df, keys)).select(*keys), keys, "left_anti").select(*df.columns)
    fresh.write.mode("append").format(fmt).options(**options).save()
    return stored()


def merge_rows(batch: DataFrame, path: str, keys: list[str], partition_by: list[str],
               fmt: str = "parquet") -> DataFrame:
    """Merge ``batch`` into the table at ``path`` by ``keys``; return the table.

    Stored rows whose key the batch carries are replaced and new keys are
    added. Only the stored partitions that the batch touches are read and
    overwritten; the merged rows are checkpointed first so the overwrite never
    reads the files it replaces. The batch must hold at most one row per key.
    """
    spark = batch.sparkSession
    stored = read_if_exists(spark, path, fmt)
    merged = batch
    if stored is not None:
        touched = batch.select(*partition_by).distinct()
        kept = (stored.where(_touched(batch, partition_by)).join(touched, partition_by, "left_semi")
                .join(batch.select(*keys), keys, "left_anti"))
        merged = kept.unionByName(batch)
    checkpoint_root(spark)
    merged = merged.checkpoint(eager=True).hint("rebalance", *(F.col(c) for c in partition_by))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))
    return spark.read.format(fmt).load(path)


def merge_records(batch: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """``merge_rows`` for topic records keyed by (topic, partition, offset), stored by block."""
    return merge_rows(with_offset_block(batch), path, ["topic", "partition", "offset"], BLOCK_COLUMNS,
                      fmt).drop("offset_block")


def upsert_current(rows: DataFrame, path: str, key: str, fmt: str = "parquet") -> DataFrame:
    """``merge_rows`` for a table with one current row per ``key``, stored by a hash of the key."""
    blocked = rows.withColumn("key_block", F.pmod(F.xxhash64(key), F.lit(KEY_BLOCKS)).cast("int"))
    return merge_rows(blocked, path, [key], ["key_block"], fmt).select(*rows.columns)


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a new table at ``path`` and return the stored table.

    Reading the written table back also cuts the lineage of long plans.
    """
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)
