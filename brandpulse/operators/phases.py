"""Division of a daily history into phases with a steady share.

A phase of ``m`` mentions, ``x`` of them negative, scores the log likelihood of its own
share less the log of all mentions of its product, the price of one more phase. The
division with the greatest sum wins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Sums closer than this are equal.
SAME = 1e-9


def _plogp(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part * np.log(np.where(part > 0, part, 1) / np.where(part > 0, whole, 1))


def split_phases(mentions: np.ndarray, negative: np.ndarray) -> list[int]:
    """First positions of the best phases over days in order, starting with 0.

    Among equal sums fewer phases win, then the earlier second phase, then the third.
    """
    days = len(mentions)
    m, x = np.concatenate([[0], np.cumsum(mentions)]), np.concatenate([[0], np.cumsum(negative)])
    price = np.log(m[-1])

    def scores(start: int) -> np.ndarray:
        """Of the phases from ``start`` to every later end."""
        size, hits = m[start + 1:] - m[start], x[start + 1:] - x[start]
        return _plogp(hits, size) + _plogp(size - hits, size) - price

    # The best sum from each day on, and how many phases reach it.
    best, phases = np.zeros(days + 1), np.zeros(days + 1, int)
    for i in range(days - 1, -1, -1):
        sums = scores(i) + best[i + 1:]
        at = int(sums.argmax())
        best[i], phases[i] = sums[at], phases[i + 1 + at] + 1
    # The same for every exact number of phases up to that: equal sums may need fewer.
    exact = np.full((phases[0] + 1, days + 1), -np.inf)
    exact[0, days] = 0.0
    for i in range(days - 1, -1, -1):
        exact[1:, i] = (scores(i) + exact[:-1, i + 1:]).max(axis=1)
    least = best[0] - SAME
    left = int(np.argmax(exact[:, 0] > least))
    starts, total = [0], 0.0
    while left > 1:
        own = scores(starts[-1])
        at = int(np.argmax(total + own + exact[left - 1, starts[-1] + 1:] > least))
        total += own[at]
        starts.append(starts[-1] + 1 + at)
        left -= 1
    return starts


def share_phases(daily: DataFrame) -> DataFrame:
    """``product, phase_start, phase_end, mentions, negative_share`` from one row per product and day
    (``product, day, mentions, negative``).

    A product's days are divided in one task: they are as many as its calendar days, however
    many mentions they count.
    """

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day", ignore_index=True)
        starts = split_phases(rows["mentions"].to_numpy(), rows["negative"].to_numpy())
        phase = np.searchsorted(starts, np.arange(len(rows)), side="right")
        out = rows.groupby(phase).agg(product=("product", "first"), phase_start=("day", "first"), phase_end=("day", "last"),
                                      mentions=("mentions", "sum"), negative=("negative", "sum"))
        out["negative_share"] = out["negative"] / out["mentions"]
        return out.drop(columns="negative")

    return daily.groupBy("product").applyInPandas(
        divide, "product string, phase_start date, phase_end date, mentions long, negative_share double")
