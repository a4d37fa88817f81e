"""Inputs that once lost data without an error: long names, part files, late records, loose JSON."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from brandpulse.operators.scoring import LinearModel
from brandpulse.plans import forum
from brandpulse.functions.counts import display_count
from brandpulse.session import table_location
from brandpulse.sources.topics import KAFKA_SCHEMA, decode_tweets, message_errors
from brandpulse.streaming import jobs


def _records(spark, rows):
    """Made-up records: (offset, timestamp, value)."""
    return spark.createDataFrame([(None, None if v is None else bytearray(v.encode()), "tweets", 0, o, t, 0) for o, t, v in rows],
                                 KAFKA_SCHEMA)


def test_product_names_of_any_length(spark):
    # Invented names and comments.
    names = spark.createDataFrame([("nimbus x2 ultra travel edition", "nimbus"), ("nimbus", "nimbus")],
                                  "name string, word string")
    rows = spark.createDataFrame([(1, "My Nimbus-X2 Ultra travel edition!"), (2, "nimbus x2 ultra"), (3, None)],
                                 "id int, body string")
    found = {tuple(r) for r in forum._name_mentions(rows, ["id"], "body", names).collect()}
    assert found == {(1, "nimbus x2 ultra travel edition"), (1, "nimbus"), (2, "nimbus")}


def test_late_records_survive_three_triggers_over_part_files(spark, tmp_path):
    day = dt.datetime(2024, 1, 10)
    table = tmp_path / "topic_records.parquet"
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    late = day - dt.timedelta(hours=30)
    for rows in ([(0, day, "a"), (1, day, "a")], [(2, late, "b"), (3, late, None)], [(4, late, "b"), (5, day, "c")]):
        _records(spark, rows).coalesce(1).write.mode("append").parquet(str(table))
        jobs.append_to_files(jobs.dedup_messages(jobs.topic_stream(spark, str(tmp_path))), sink, checkpoint)
    values = [r.value and bytes(r.value).decode() for r in spark.read.parquet(sink).collect()]
    assert sorted(map(str, values)) == ["None", "a", "b", "c"]


def test_json_must_be_one_standard_object(spark):
    now = dt.datetime(2024, 1, 1)
    good = '{"product": "p", "text": "t"}'
    rows = _records(spark, [(0, now, good), (1, now, "{'product': 'p', 'text': 't'}"), (2, now, good + " xyz"),
                            (3, now, good + "," + good), (4, now, "")])
    assert {r.offset for r in decode_tweets(rows).where("text is not null").collect()} == {0}
    errors = {r.offset: r.reason for r in message_errors(rows).collect()}
    assert errors == {1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "bad_json"}


def test_models_and_remote_paths_name_their_own_tables(spark, monkeypatch, tmp_path):
    one = LinearModel(("A", "B"), (0.0, 1.0), ({"x": 1.0}, {}))
    two = LinearModel(("A", "B"), (0.0, 1.0), ({"x": 2.0}, {}))
    assert one.fingerprint != two.fingerprint
    here = table_location(spark, "t", "s3a://bucket/x")
    monkeypatch.chdir(tmp_path)
    assert table_location(spark, "t", "s3a://bucket/x") == here


def test_count_followed_by_a_line_break_is_no_count(spark):
    rows = spark.createDataFrame([("87",), ("87\n",), ("1.2K\n",)], "c string")
    assert [r.n for r in rows.select(display_count("c").alias("n")).collect()] == [87, None, None]
    assert rows.where(F.col("c").isNull()).count() == 0
