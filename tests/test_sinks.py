"""Lasting tables and topics: what a second run changes and what it reads."""

from __future__ import annotations

from pyspark.sql import functions as F

from brandpulse.sources import sinks
from brandpulse.sources.topics import decode_tweets, publish, read_topic, to_message


def test_current_rows_are_replaced_by_key(spark, tmp_path):
    path, schema = str(tmp_path / "current"), "post_id string, score int"
    sinks.upsert_current(spark.createDataFrame([("a", 1), ("b", 2)], schema), path, "post_id")
    table = sinks.upsert_current(spark.createDataFrame([("b", 3), ("c", 4)], schema), path, "post_id")
    assert sorted(map(tuple, table.collect())) == [("a", 1), ("b", 3), ("c", 4)]


def test_published_messages_read_back_with_unique_offsets(spark, tmp_path):
    path = str(tmp_path / "topic")
    for first in (0, 5):
        rows = spark.range(first, first + 5, numPartitions=2).select(
            F.lit("Nimbus").alias("product"), F.col("id").cast("string").alias("text"))
        publish(rows.select(to_message("product", "text").alias("value")), path, "tweets")
    stored = read_topic(spark, path, "tweets")
    assert stored.select("partition", "offset").distinct().count() == 10
    assert {r.text for r in decode_tweets(stored).collect()} == {str(i) for i in range(10)}


def test_the_key_check_reads_only_touched_blocks(spark, tmp_path):
    path, schema = str(tmp_path / "scored"), "topic string, partition int, offset long, prediction string"
    block = sinks.OFFSET_BLOCK
    sinks.append_new_records(spark.createDataFrame([("t", 0, i * block, "x") for i in range(4)], schema), path)
    load = sinks.with_offset_block(spark.createDataFrame([("t", 0, 3 * block, "y"), ("t", 0, 3 * block + 1, "y")], schema))
    read = spark.read.parquet(path).where(sinks._touched(load, sinks.BLOCK_COLUMNS))
    assert len(read.inputFiles()) >= 1 and {r.offset for r in read.collect()} == {3 * block}
    filters = read._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert "offset_block" in filters
    table = sinks.append_new_records(load.drop("offset_block"), path)
    assert table.count() == 5 and table.where("prediction = 'y'").count() == 1
