"""Small documents, invented for these tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, seed string"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, shared passages at any offset, repeats, ties, nulls and one long text."""
    dice = random.Random(5)
    syllables = ["ka", "lo", "mi", "ré", "tu", "ß", "ne", "so"]

    def word() -> str:
        return "".join(dice.choices(syllables, k=dice.randint(1, 4)))

    passage = " ".join(word() for _ in range(70))
    rows: list[tuple[int | None, str | None]] = []
    for i in range(0, 80, 2):
        body = [word() for _ in range(dice.randint(0, 160))]
        if i % 6 == 0:
            at, cut = dice.randint(0, len(body)), dice.randint(0, 150)
            body[at:at] = passage[cut:cut + dice.randint(40, 400)].split(" ")
        rows.append((i, " ".join(body)))
    rows += [(100, rows[3][1]), (101, rows[3][1]), (102, ""), (103, None), (104, "a" * 500), (105, "a" * 300),
             (106, " \n\t "), (107, passage + "\n" + passage), (108, " ".join([passage] * 40)),
             (109, rows[5][1]), (109, rows[5][1]), (None, rows[7][1]), (None, None)]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "xx", "s", 0, 0.5, "seed") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)
