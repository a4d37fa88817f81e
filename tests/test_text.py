"""Cleaning profiles, the relevance rule and day conversion on worked-out cases."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brandpulse.functions.counts import display_count
from brandpulse.functions.text import (
    clean_forum, clean_training, clean_tweet, is_relevant, parse_day, utc_day_string)

NBSP = " "
# Input, tweet profile, forum profile, training profile, kept by the relevance rule.
GOLDEN = [
    ("Love my iPhone 15!! https://t.co/x #apple @bob", "love my iphone", "love my iphone",
     "love my iphone    ", False),
    ("see shop.com/deal now", "see shop now", "see shopcomdeal now", "see shopcomdeal now", True),
    ("ASUS.com/x ok", "asus ok", "asuscomx ok", "asu ok", True),
    ("bob@mail.com hi", "bobcom hi", "bobcom hi", "bobcom hi", True),
    ("HTTP://X.IO", "httpxio", "httpxio", "httpxio", True),
    ("[deleted]", "deleted", "", "deleted", False),
    ("[removed]", "removed", "removed", "removed", True),
    ("![gif](giphy|abc)", "gifgiphyabc", "giphyabc", "gifgiphyabc", False),
    ("#cafés good", "good", "good", "s good", True),
    (f"a{NBSP}b", "a b", "a b", "ab", True),
    ("@a\U0001F600b c", "b c", "c", "b c", False),
    ("❤ it", "it", "it", " it", True),
    ("Don't buy", "dont buy", "dont buy", "dont buy", True),
    (None, "", "", None, False),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(i, g[0]) for i, g in enumerate(GOLDEN)]
    df = spark.createDataFrame(rows, "i int, text string")
    out = df.select("i", clean_tweet("text").alias("t1"), clean_forum("text").alias("t2"),
                    clean_training("text").alias("t3"), is_relevant("text").alias("keep"))
    return {r.i: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(GOLDEN)))
def test_golden_cases(golden, i):
    _, t1, t2, t3, keep = GOLDEN[i]
    row = golden[i]
    assert (row.t1, row.t2, row.t3, row.keep) == (t1, t2, t3, keep)


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(0.0,), (86399.999,), (86400.0,), (-0.5,), (1704067199.9,)], "s double")
    expected = ["1970-01-01", "1970-01-01", "1970-01-02", "1969-12-31", "2023-12-31"]
    for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(utc_day_string("s")).collect()]
        assert got == expected
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_day_is_strict(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), ("2024-2-01",), ("x",), (None,)], "d string")
    got = [r[0] for r in df.select(parse_day("d").cast("string")).collect()]
    assert got == ["2024-02-29", None, None, None, None]


def test_display_counts(spark):
    cases = [("", 0), ("87", 87), ("3,401", 3401), ("1.2K", 1200), ("15K", 15000), ("2.3M", 2300000),
             ("1.25k", 1250), ("0.0005K", 1), ("1,2", None), ("abc", None), ("1.2B", None),
             ("12,345,678", 12345678), (" 7", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    got = [r[0] for r in df.select(display_count("c")).collect()]
    assert got == [v for _, v in cases]


# Made-up text for property tests: letters, digits, punctuation, spaces of several
# kinds, emoji and markers the cleaners look for.
_ALPHABET = st.sampled_from(list("aZé9_@#.:/!?[]() \t\n") + [NBSP, " ", "\U0001F600", "ß"])
_TEXTS = st.lists(st.one_of(_ALPHABET, st.sampled_from(
    ["http://", "www.", ".com", "youtu.be/", "![gif]", "[deleted]", "SS.com"])), max_size=30).map("".join)


@settings(max_examples=40, deadline=None)
@given(st.lists(_TEXTS, min_size=1, max_size=20))
def test_scoring_profiles_are_idempotent_and_plain(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for fn in (clean_tweet, clean_forum):
        once = df.select(fn("text").alias("c"))
        rows = once.select("c", fn("c").alias("cc")).collect()
        for r in rows:
            assert r.c == r.cc
            assert all(ch.islower() and ch.isascii() or ch == " " for ch in r.c)
            assert "  " not in r.c and r.c == r.c.strip()
