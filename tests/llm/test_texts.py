"""Digests, languages, licenses, benchmark leaks and toxicity on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from brandpulse.llm import language, toxicity
from brandpulse.llm.decontamination import find_benchmark_passages
from brandpulse.llm.digests import compare_with_next, difference, digest, likeness
from brandpulse.llm.licenses import document_licenses, rules_by_stem, scan_licenses, signature_rules
from corpus_pipeline import without_benchmarks


def test_edited_copies(docs, texts, empty):
    order = sorted(texts, key=lambda r: (r[0] if r[0] is not None else 1 << 62, r[1] or ""))
    wanted = []
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[:len(text) - half] + (after or "")[:half]
        wanted.append((str(i), len(text), hashlib.sha256(edited.encode()).hexdigest(), digest(text.encode())))
    rows = compare_with_next(docs).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256, r.fingerprint) for r in rows) == sorted(wanted)
    assert all(0 <= x <= 1 for r in rows for x in (r.near_edited, r.near_next))
    assert compare_with_next(empty).count() == 0


def test_difference_is_bounded():
    dice = random.Random(1)
    marks = [digest(bytes(dice.choices(range(n), k=500))) for n in (2, 30, 256)]
    assert all(0 <= difference(a, b) <= 1 and difference(a, b) == difference(b, a) for a in marks for b in marks)
    assert likeness(marks[0], marks[0]) == 1


def test_languages(spark, docs, empty):
    dice = random.Random(4)
    words = {"aa": ["the", "and", "thing", "with", "other"], "bb": ["und", "nicht", "eine", "schön", "über"]}
    rows = [(k, " ".join(dice.choices(v, k=40))) for k, v in words.items() for _ in range(30)]
    known = language.learn(spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string"))
    odd = [("aa", "THING with the other and the thing"), ("bb", "Über eine nicht schön und"), ("und", None),
           ("und", ""), ("und", "12 !?")]
    told = language.identify(spark.createDataFrame(odd, "lang string, text string"), known).collect()
    assert [r.lang_pred for r in told] == [r.lang for r in told]
    assert [r.rejected for r in told] == [False, False, True, True, True]
    assert language.identify(empty, known).count() == 0
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}


def test_close_calls_are_rejected_at_any_length(spark):
    # Made-up languages of 300 words each, and texts that mix them word by word.
    dice = random.Random(8)
    words = {k: ["".join(dice.choices(k, k=7)) for _ in range(300)] for k in ("abcdefgh", "mnopqrst")}
    rows = [(k, " ".join(dice.choices(v, k=40))) for k, v in words.items() for _ in range(60)]
    known = language.learn(spark.createDataFrame(rows, "lang string, text string"))
    one, other = words.values()
    texts = [text for n in (40, 400, 20_000) for text in (
        " ".join(dice.choices(one, k=n)), " ".join(w for pair in zip(dice.choices(one, k=n), dice.choices(other, k=n)) for w in pair))]
    told = language.identify(spark.createDataFrame([(t,) for t in texts], "text string"), known, min_lead=0.1).collect()
    assert [r.rejected for r in told] == [False, True] * 3


def test_licenses(spark, tmp_path):
    assert len(signature_rules()) > 200
    lines = ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: GPL-3.0-or-later",
             "MIT License mit-license", "cc by CC-BY", "summit license", None, ""]
    rows = scan_licenses(spark.createDataFrame([(x, 1) for x in lines], "text string, words int")).collect()
    assert [[d.label for d in r.detections] for r in rows] == [
        ["apache-2.0"], ["gpl-3.0"], ["mit", "mit"], ["cc-by", "cc-by"], [], [], []]
    spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
           for r in document_licenses(spark, str(tmp_path)).collect()}
    assert got[0] == (8, 1, 3, 3, "apache") and got[2] == (4, 2, 0, 2, "mit") and got[3] == (4, 2, 0, 2, "cc-by")
    assert got[4] == (2, 0, None, None, "") and got[5] == got[6] == (0, 0, None, None, "")


def test_license_keywords_that_overlap(spark):
    rules = signature_rules()
    groups = rules_by_stem(rules)
    assert sorted(map(str, rules)) == sorted(str(r) for group in groups.values() for r in group["rules"])
    assert not any(a != b and b.startswith(a) for a in groups for b in groups)
    # Made-up rules whose keywords begin with each other or share a word; the last one lacks its keyword.
    rules = [{"priority": 1, "label": word, "keyword": f" {word}", "pattern": f"(?<= ){word}(?= )"} for word in ("one", "one two", "two three")]
    rules.append({"priority": 1, "label": "four", "keyword": " five", "pattern": "(?<= )four(?= )"})
    texts = ["one two three four", "ones", "one", "One, one", "two three", "", None, "one", "none two"]
    found = scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), rules).collect()
    assert [[d.label for d in r.detections] for r in found] == [
        ["one two", "two three"], [], ["one"], ["one", "one"], ["two three"], [], [], ["one"], []]


def test_copies_leave_room_in_a_dictionary(spark):
    # 30 groups of copies, each larger than a sample: whichever comes first, all 30 texts are learned.
    rows = spark.range(30 * (language.SAMPLE_TEXTS + 1)).selectExpr(
        "'aa' as lang", "concat('text ', translate(cast(id % 30 as string), '0123456789', 'abcdefghij')) as text")
    wanted = {r.text for r in rows.distinct().collect()}
    learned = language.learn(rows)["aa"].decode()
    assert sorted(learned.replace(" text", "\ntext").split("\n")) == sorted(wanted)


def variants(pattern: str) -> set[str]:
    """Texts made from a rule's pattern, with each of its alternatives and with and without each optional part."""
    pattern = re.sub(r"\[(.)-?(.)\]", r"(?:\1|\2)", pattern).replace(".{0,60}?", "by someone")
    parts = iter(re.findall(r"\(\?:|\)\??|\||.\??", pattern))

    def branches() -> tuple[list[str], str]:
        done, texts = [], [""]
        for part in parts:
            if part[0] == ")":
                return done + texts, part
            if part == "|":
                done, texts = done + texts, [""]
                continue
            inner, end = branches() if part == "(?:" else ([part[0]], part)
            texts = [t + i for t in texts for i in inner + [""] * end.endswith("?")]
        return done + texts, ""

    return {" ".join(t.split()) for t in branches()[0]}


def test_every_alternative_of_a_license_rule_is_found(spark):
    rows = {(r["label"], text) for r in signature_rules()
            for text in variants(r["pattern"].removeprefix("(?<= )").removesuffix("(?= )"))}
    assert {("gpl-3.0", "licensed under gpl 3 0"), ("bsd-2-clause", "freebsd license")} < rows
    found = scan_licenses(spark.createDataFrame(sorted(rows), "label string, text string").repartition(8))
    assert not found.where("not exists(detections, d -> d.label = label)").select("label", "text").take(20)


def test_benchmark_leaks(spark, docs, empty):
    dice = random.Random(6)
    names = [f"w{n}" for n in range(400)]
    item = dice.choices(names, k=40)
    edited = [w if n % 9 else "other" for n, w in enumerate(item)]
    del edited[20]

    def filler() -> list[str]:
        return [f"f{dice.randint(0, 900)}" for _ in range(60)]

    rows = [(1, filler() + item + filler()), (2, filler() + edited + filler()), (3, filler()), (4, item[:12] + filler())]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in rows] + [(5, None), (6, "")], "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_benchmark_passages(rows, tests).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert found[1, 7].score == 1 and (found[1, 7].first_word, found[1, 7].last_word) == (60, 99)
    assert 0.5 < found[2, 7].score < 1
    assert find_benchmark_passages(empty, tests).count() == 0 and find_benchmark_passages(docs, tests.limit(0)).count() == 0


def test_short_benchmark_items(spark):
    rows = spark.createDataFrame([(1, "the answer is forty two of course"), (2, "two forty"), (3, "forty, two"), (4, "yes"),
                                  (5, "eyes")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, "Forty two"), (2, "yes"), (3, "what is the answer")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.score, r.first_word, r.last_word) for r in find_benchmark_passages(rows, tests).collect()}
    assert found == {(1, 1): (1, 3, 4), (3, 1): (1, 0, 1), (4, 2): (1, 0, 0)}


def test_edited_benchmark_copies_in_many_documents(spark):
    item = [f"w{n}" for n in range(20)]
    edited = ["other" if n in (3, 7, 11, 15) else w for n, w in enumerate(item)]
    one_seed = ["other" if n in (2, 5, 8, 11, 14, 16) else w for n, w in enumerate(item)]
    rows = [(i, " ".join([f"f{i}"] * 30 + (edited if i < 20 else one_seed) + [f"g{i}"] * 30)) for i in range(40)]
    # A common phrase of the item is no copy of it.
    rows += [(i, " ".join(item[:3] + [f"f{i}"] * 30)) for i in range(40, 60)]
    tests = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.score for r in find_benchmark_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), tests).collect()}
    assert found == {i: 0.7 if i < 20 else 0.55 for i in range(40)}


def test_benchmark_copies_without_an_id_are_removed(spark, tmp_path):
    item = " ".join(f"w{n}" for n in range(20))
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, item), (2, "clean"), (None, f"so {item}"), (None, "clean"), (None, None)]
    kept = without_benchmarks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {(2, "clean"), (None, "clean"), (None, None)} and len(kept) == 3


def test_toxicity_on_unseen_texts(spark, empty):
    # Invented examples: "grobb" and "frusk" stand for insults.
    dice = random.Random(8)
    plain = [f"word{chr(97 + n)}" for n in range(26)]
    rows = []
    for i in range(400):
        words, bad = dice.choices(plain, k=30), i % 5 == 0
        if bad:
            words[3:3] = dice.choices(["grobb", "frusk"], k=3)
        rows.append((i, " ".join(words), int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen = table.where("doc_id < 300")
    known = toxicity.learn(seen.select("doc_id", "text"), seen.select("doc_id", "toxic"), table)
    scored = toxicity.score_toxicity(table.where("doc_id >= 300"), known).collect()
    assert all((r.score >= 0.7) == bool(r.toxic) for r in scored)
    assert all(r.evidence for r in scored if r.toxic)
    assert toxicity.score_toxicity(empty, known).count() == 0
    for text in ("grobb frusk", "frusk grobb grobb worda"):
        at, weights = known.vector(re.findall(r"\w+", text))
        found, cosines = known.nearest(at, weights)
        exact = known.vectors[:, at] @ weights
        assert sorted(cosines.round(6)) == sorted(sorted(exact.round(6))[-len(found):])
    none = toxicity.learn(empty, seen.select("doc_id", "toxic"), empty)
    assert {r.score for r in toxicity.score_toxicity(table.limit(5), none).collect()} == {0.0}
    assert table.where(F.col("toxic") == 1).count() == 80
