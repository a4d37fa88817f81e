"""BPE against the tiktoken library, and token totals under revisions."""

from __future__ import annotations

import os
import random

import pytest
import regex
import tiktoken

from brandpulse.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, decode, encode, encode_word, read_ranks
from brandpulse.llm.token_counts import TokenTotals, count_tokens


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_round_trip_and_ids(spark, docs, ranks, library):
    rows = encode(docs, ranks).withColumn("bytes", decode("ids", ranks, spark)).collect()
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or "") and bytes(r.bytes).decode() == (r.text or "")
    assert encode(docs.limit(0), ranks).count() == 0


def test_any_characters(ranks, library):
    dice = random.Random(2)
    pool = [chr(c) for c in range(0x300)] + list("  \n\n aaab'sé日😀") * 30
    split = regex.compile(SPLIT_PATTERN)
    for n in [3, 30, 400] * 60:
        text = "".join(dice.choices(pool, k=n)) + "".join(dice.choices("abx", k=n))
        assert [i for w in split.findall(text) for i in encode_word(w.encode(), ranks)] == library.encode_ordinary(text)


def test_totals_follow_changes_and_commit_once(spark, tmp_path):
    schema = "doc_id long, source string, lang string, tokenizer string, tokens long, deleted boolean"
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    assert totals.totals().count() == 0
    first = spark.createDataFrame([(1, "a", "en", "v1", 5, False), (2, "a", "en", "v1", 7, None),
                                   (2, "a", "en", "v1", 7, None), (None, "a", None, "v1", 1, False)], schema)
    assert totals.commit("1", first) and not totals.commit("1", first)
    second = spark.createDataFrame([(1, "a", "en", "v1", None, True), (2, "b", "en", "v1", 9, False),
                                    (2, "b", "en", "v2", 4, False), (8, "z", "en", "v1", 4, True)], schema)
    assert totals.commit("2", second)
    assert {tuple(r) for r in totals.totals().collect()} == {
        ("a", None, "v1", 1, 1), ("b", "en", "v1", 1, 9), ("b", "en", "v2", 1, 4)}
    with pytest.raises(ValueError):
        totals.commit("0", first)


def test_counts(docs, ranks, library, texts):
    found = sum(r.tokens for r in count_tokens(docs, ranks, "v").collect())
    assert found == sum(len(library.encode_ordinary(t or "")) for _, t in texts)


def test_long_runs_are_counted(spark, ranks):
    # A made-up text whose white space is too deep for the library's own split.
    rows = spark.createDataFrame([(1, " " * 1_000_000 + "x", None, None)], "doc_id long, text string, lang string, source string")
    assert count_tokens(rows, ranks, "v").first().tokens == encode(rows, ranks).selectExpr("size(ids)").first()[0]
