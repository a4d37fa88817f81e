"""Token groups and links against a plain merge of both tokenizers' output."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brandpulse.llm import alignment


@pytest.fixture(scope="module")
def vocabularies() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, alignment.BYTE_VOCABULARY), os.path.join(folder, alignment.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def plain_tokens(vocabularies):
    """A text's tokens as (id, bytes) from both libraries' own encoding of the whole text."""
    a, b = Tokenizer.from_file(vocabularies[0]), sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    a.encode_special_tokens = True
    bytes_a = {i: t for t, i in alignment.read_byte_vocabulary(vocabularies[0]).items()}
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return lambda text: ([(i, bytes_a[i]) for i in a.encode(" " + text, add_special_tokens=False).ids],
                         [(i, bytes_b[i]) for i in b.encode(text)])


def groups_of(text: str | None, plain_tokens) -> list[tuple[list[int], list[int]]]:
    """Ids of both tokenizers, cut where both end, by walking along the text."""
    tokens = [side[::-1] for side in plain_tokens(text)] if text else ([], [])
    if text and any(b"".join(t for _, t in side[::-1]) != (" " + text).encode() for side in tokens):
        return []
    found, own, at = [], ([], []), [0, 0]
    while tokens[0] or tokens[1]:
        side = 0 if at[0] <= at[1] else 1
        i, token = tokens[side].pop()
        own[side].append(i)
        at[side] += len(token)
        if at[0] == at[1]:
            found.append(own)
            own = ([], [])
    return found


ODD = ["<|endoftext|> <s> a</s>", "a▁b", " leading", "trailing  ", "\t\n\n x", "日本語 ünïcode 🎉🎉", "a\x00b", "x" * 6000, " " * 3000 + "y",
       "é" * 700]


def expected(rows, plain_tokens) -> list[tuple]:
    groups = [groups_of(text, plain_tokens) for _, text in rows]
    links = [[(x, y) for a, b in own for x in a for y in b] for own in groups]
    in_documents = Counter(pair for own in links for pair in set(own))
    most: Counter = Counter()
    for (x, _), n in in_documents.items():
        most[x] = max(most[x], n)
    out = []
    for (doc_id, _), parts, own in zip(rows, groups, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in parts)
        out.append((doc_id, sum(len(a) for a, _ in parts), sum(len(b) for _, b in parts), len(parts), len(own),
                    sha256(written.encode()).hexdigest() if parts else "",
                    sum(in_documents[p] == most[p[0]] for p in own), sum(in_documents[p] for p in own)))
    return sorted(out, key=repr)


def test_counts_match_a_plain_merge(spark, texts, vocabularies, plain_tokens):
    rows = [*texts, *((200 + i, t) for i, t in enumerate(ODD))]
    want = expected(rows, plain_tokens)
    aligned = alignment.align(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), *vocabularies).persist()
    size = sentencepiece.SentencePieceProcessor(model_file=vocabularies[1]).get_piece_size()
    counts = alignment.pair_counts(aligned, size)
    # With two pairs broadcast, nearly all are joined.
    for frequent in (2, 1 << 20):
        strength = alignment.link_strength(aligned, counts, frequent)
        found = aligned.drop("pairs", "links").join(strength, "row", "left").fillna(0, ["n_best", "count_sum"]).drop("row")
        assert sorted(map(tuple, found.collect()), key=repr) == want
    aligned.unpersist()


def test_empty_table(empty, vocabularies):
    assert alignment.align(empty, *vocabularies).count() == 0


ENDS = st.sets(st.integers(1, 60), max_size=40)


@settings(max_examples=200, deadline=None)
@given(ENDS, ENDS, st.integers(1, 9))
def test_pieces_give_the_groups_of_one_merge(a, b, size):
    a, b = (np.array(sorted({*x, 61})) for x in (a, b))
    both = np.intersect1d(a, b)
    found = alignment.shared_groups(a, b, size)
    assert [x.tolist() for x in found] == [np.searchsorted(both, x).tolist() for x in (a, b)]
    work = np.diff(alignment.merge_path(a, b, size), axis=0).sum(axis=1)
    assert work.max() <= size + 1
