"""SimHash groups against all pairs, with cells small enough to be split."""

from __future__ import annotations

import random

import numpy as np
import pytest

from brandpulse.llm.components import component_of
from brandpulse.llm.simhash import fingerprints, near_duplicate_groups, near_links, simhash


def _components(prints: dict[int, int], distance: int) -> dict[int, int]:
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in ids}


@pytest.mark.parametrize("limit", [7, 16_384])
def test_links_connect_what_all_pairs_connect(spark, limit):
    dice = random.Random(3)
    middle = dice.getrandbits(64)
    prints = {i: dice.getrandbits(64) for i in range(60)}
    # A cloud of near copies around one fingerprint.
    prints |= {100 + i: middle ^ sum(1 << b for b in dice.sample(range(64), dice.randint(0, 4))) for i in range(60)}
    prints = {i: p for p, i in {p: i for i, p in prints.items()}.items()}
    nodes = spark.createDataFrame([(i, int(np.uint64(p).astype(np.int64))) for i, p in prints.items()],
                                  "node long, fingerprint long")
    found = {r.node: r.component for r in component_of(near_links(nodes, 4, limit)).collect()}
    assert {i: found.get(i, i) for i in prints} == _components(prints, 4)


def test_groups_of_documents(docs, texts, empty):
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts)
    named = {i: simhash((t or "").encode(), 4) for i, t in texts if i is not None}
    wanted = _components(named, 4)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == wanted
    # The text without an id is a copy of document 14; the null one of the wordless ones.
    assert {r.component_id for r in rows if r.doc_id is None} == {wanted[14], wanted[102]}
    assert near_duplicate_groups(empty).count() == 0 and fingerprints(empty).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(200).selectExpr("id as a", "id + 1 as b")
    assert {r.component for r in component_of(links).collect()} == {0}
