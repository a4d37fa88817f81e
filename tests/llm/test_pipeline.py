"""The corpus stages on made-up documents with known copies, passages and benchmark items."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from brandpulse.llm import language

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string"


def words(dice: random.Random, n: int, letters: str = "abcdefghijklmnop") -> str:
    return " ".join("".join(dice.choices(letters, k=dice.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Texts by id, made up, and the folder that holds them with one benchmark item."""
    dice = random.Random(4)
    item, passage = words(dice, 25), words(dice, 60)
    texts = {i: words(dice, 80) for i in range(10, 40)}
    texts[1] = f"{words(dice, 50)} {passage} {item}"     # goes, as it holds the item
    texts[2] = f"{words(dice, 50)} {passage}"            # has the last clean copy of the passage
    texts[3] = f"{passage} {words(dice, 50)}"            # loses the passage to document 2
    texts[50] = texts[10]                                # a copy
    texts[60], texts[61] = "12 34 ❤️", None               # no language
    rows = [(i, t, None if i == 12 else "xx", "s", len(t or ""), 0.5, "mine") for i, t in texts.items()]
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return texts, passage, str(folder)


def test_stages_keep_what_is_clean(spark, corpus):
    texts, passage, folder = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert docs.columns == before.columns, name
        assert all((r.score, r.kept) == (0.5, "mine") for r in docs.collect()), name
        if name == "language":
            assert {r.doc_id for r in docs.collect()} == set(texts) - {60, 61}
            assert docs.where("lang = 'xx'").count() == docs.count()
        if name == "near_duplicates":
            assert {r.doc_id for r in docs.collect()} == set(texts) - {50, 60, 61}
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == set(texts) - {1, 50, 60, 61}
    assert passage in kept[2] and passage not in kept[3]
    assert all(kept[i] == texts[i] for i in range(10, 40))


def test_run_gives_tokens(spark, corpus):
    texts, _, folder = corpus
    found = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in found} == set(texts) - {1, 50, 60, 61} and all(r.round_trip and r.n_tokens for r in found)


def test_empty_table(spark, corpus):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus[2]).count() == 0


def test_no_letters_no_language(spark):
    rows = spark.createDataFrame([(1, "❤️ 123"), (2, "a b")], "doc_id long, text string")
    told = {r.doc_id: r.lang_pred for r in language.identify(rows, {"xx": b"a b c"}).collect()}
    assert told == {1: "und", 2: "xx"}
