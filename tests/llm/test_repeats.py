"""Removal of repeated strings against a table of every window."""

from __future__ import annotations

from collections import Counter

from brandpulse.llm.substring_dedup import greedy_factors, remove_repeated_passages
from brandpulse.llm.suffix_dedup import remove_repeated_bytes

LAST = 1 << 62


def _kept(texts, split, window):
    """What stays of each text if every window of an earlier document is removed."""
    rows = sorted(((i if i is not None else LAST, i, split(t or "")) for i, t in texts), key=lambda r: r[0])
    first: dict = {}
    for key, _, symbols in rows:
        for at in range(len(symbols) - window + 1):
            first.setdefault(tuple(symbols[at:at + window]), key)
    out = []
    for key, doc_id, symbols in rows:
        gone = set()
        for at in range(len(symbols) - window + 1):
            if first[tuple(symbols[at:at + window])] < key:
                gone.update(range(at, at + window))
        out.append((doc_id, len(gone), tuple(s for i, s in enumerate(symbols) if i not in gone)))
    return Counter(out)


def test_bytes_match_brute_force(docs, texts):
    found = Counter((r.doc_id, r.n_removed, tuple(r.kept)) for r in remove_repeated_bytes(docs).collect())
    assert found == _kept(texts, lambda t: list(t.encode()), 50)


def test_words_match_brute_force(docs, texts):
    rows = remove_repeated_passages(docs).collect()
    assert Counter((r.doc_id, r.n_removed, tuple(r.kept.split())) for r in rows) == _kept(texts, str.split, 50)
    assert all(sum(f.end - f.start for f in r.factors) == r.n_removed for r in rows)


def test_empty_table_and_other_columns(docs, empty):
    assert remove_repeated_bytes(empty).count() == 0 and remove_repeated_passages(empty).count() == 0
    assert {"lang", "seed", "score"} <= set(remove_repeated_bytes(docs).columns)


def test_factors_reach_furthest_first():
    assert greedy_factors([(0, 5, 1), (0, 9, 2), (3, 12, 1), (20, 22, 4)]) == [(0, 9, 2), (9, 12, 1), (20, 22, 4)]
