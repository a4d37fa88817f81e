"""Manifest roots and proofs against a tree built in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from brandpulse.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, steps string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def expected(rows: list[tuple]) -> dict:
    """Leaf, part root, root and joined siblings by document id."""
    def field(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    parts: dict = {}
    for row in sorted(rows):
        parts.setdefault(row[2], []).append(row)
    names = sorted(parts, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: levels([digest(*map(field, row[:5])) for row in parts[n]]) for n in names}
    top = levels([trees[n][-1][0] for n in names])
    out = {}
    for k, name in enumerate(names):
        for i, row in enumerate(parts[name]):
            beside = []
            for tree, at in ((trees[name], i), (top, k)):
                for nodes in tree[:-1]:
                    beside += nodes[at ^ 1:(at ^ 1) + 1]
                    at >>= 1
            out[row[0]] = (trees[name][0][i], trees[name][-1][0], top[-1][0], "".join(beside))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up rows: one part with more leaves than a subtree, one with a single leaf, nulls and clashing columns."""
    langs = ["en"] * 600 + [None] * 5 + [""] * 2 + ["ß"] + ["de"] * 256
    return [(i * 3, None if i % 7 == 0 else f"s{i % 4}", lang, None if i % 5 == 0 else i,
             None if i % 11 == 0 else f"téxt {i % 9}", "mine", "mine") for i, lang in enumerate(langs)]


def test_proofs_match_a_tree_in_memory(spark, rows, tmp_path):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    proofs = manifest.prove(table.drop("digest", "steps"), str(tmp_path / "m")).withColumn(
        "beside", manifest.siblings("steps")).withColumn("folded", manifest.fold("leaf", "steps"))
    found = proofs.collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.beside) for r in found} == expected(rows)
    assert all(r.folded == r.root for r in found) and len(found) == len(rows)


def test_changed_leaf_does_not_fold_to_the_root(spark, rows, tmp_path):
    table = spark.createDataFrame(rows[:40], SCHEMA).drop("digest", "steps")
    table = table.withColumn("other", manifest.leaf_digest(*(F.lit("x") if c == "source" else F.col(c) for c in manifest.FIELDS)))
    proofs = manifest.prove(table, str(tmp_path / "m"))
    assert proofs.where(manifest.fold("other", "steps") == F.col("root")).count() == 0


def test_small_and_repeated_tables(spark, rows, tmp_path):
    table = spark.createDataFrame(rows, SCHEMA).drop("digest", "steps")
    assert manifest.prove(table.limit(0), str(tmp_path / "none")).count() == 0
    one = manifest.prove(table.where("doc_id = 3"), str(tmp_path / "one")).first()
    assert one.leaf == one.subroot == one.root and one.steps == []
    twice = manifest.prove(table.unionByName(table), str(tmp_path / "twice"))
    assert twice.where(manifest.fold("leaf", "steps") == F.col("root")).count() == 2 * len(rows)
