"""Readers for the stored tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer splits than the cluster has slots.

    A small table stored as one file scans as a single task, which would leave
    every other core idle during the CPU-heavy text work that follows. Large
    tables already scan as many splits and are returned unchanged, so no
    shuffle is added where the data is big.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, base_dir: str, name: str, spread_out: bool = True) -> DataFrame:
    """Read the table ``name`` stored under ``base_dir``, spread over the cores.

    Column selection and filters applied later are pushed into the Parquet scan
    by the optimizer, so callers select only what they need. Small
    configuration tables (weights, requests) are read with ``spread_out=False``.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    return spread(df) if spread_out else df
