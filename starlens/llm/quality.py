"""Quality grades: ordinal cumulative-link regression over hashed text.

One set of weights gives each text a place on a line, and ordered thresholds
cut the line into grades: P(grade <= k) = logistic(threshold k - place). That
yields an expected grade and, for selection, the probability of reaching a
wanted grade.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.features import SLOT_BITS, Ftrl, form_slots, labelled_slots, passes, sums_of_weights, \
    train_in_one_task


def logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """Sparse weights, and the ordered thresholds between the grades 0, 1, 2 and so on."""

    slots: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grade(self, text: Column, wanted_grade: int = 1) -> Column:
        """A struct of ``expected_grade`` and ``p_wanted``, the probability of ``wanted_grade`` or better.

        Null and empty texts are judged by the thresholds alone.
        """
        slots, weights, thresholds = self.slots, self.weights, self.thresholds

        def of(texts: pd.Series) -> pd.DataFrame:
            dense = np.zeros(1 << SLOT_BITS, np.float32)
            dense[slots] = weights
            reached = logistic(sums_of_weights(texts, form_slots, dense)[:, None] - thresholds)
            return pd.DataFrame({"expected_grade": reached.sum(axis=1), "p_wanted": reached[:, wanted_grade - 1]})

        return F.pandas_udf(of, "expected_grade double, p_wanted double")(text)


def fit_quality(documents: DataFrame, ratings: DataFrame, grades: int, rating: str = "grade",
                max_rows: int = 12_000, epochs: int = 5, rate: float = 0.2, l1: float = 1.0,
                l2: float = 0.5) -> QualityModel:
    """Learn from documents rated 0 to ``grades`` - 1, from at most ``max_rows`` of them.

    A grade that no document has keeps an empty stretch of the line. Without
    any rated text every grade is as likely as its place in the order allows.
    """
    even = np.linspace(-1.0, 1.0, grades + 1)[1:-1]

    def train(rows: list[tuple[np.ndarray, int]]) -> pd.DataFrame:
        model, cuts, seen = Ftrl(rate, l1, l2), even, np.ones(grades - 1)
        for slots, y in passes(rows, epochs):
            w = model.weights(slots)
            below = np.concatenate([[0.0], logistic(cuts - w.sum()), [1.0]])  # P(grade < k) for k = 0 to grades
            share = max(below[y + 1] - below[y], 1e-9)
            model.update(slots, w, 1 - below[y + 1] - below[y])
            slope = below * (1 - below)
            push = np.zeros(grades + 1)
            push[y + 1], push[y] = slope[y + 1] / share, -slope[y] / share
            seen += push[1:-1] ** 2
            cuts = np.maximum.accumulate(cuts + push[1:-1] / np.sqrt(seen))
        w = model.weights()
        kept = np.flatnonzero(w)
        return pd.DataFrame({"slot": np.append(kept, -1 - np.arange(grades - 1)), "weight": np.append(w[kept], cuts)})

    learned = train_in_one_task(labelled_slots(documents, ratings, rating, form_slots, max_rows), train,
                                "slot int, weight double")
    slots, weights = np.array([r.slot for r in learned], int), np.array([r.weight for r in learned], float)
    return QualityModel(slots[slots >= 0], weights[slots >= 0], np.sort(weights[slots < 0]) if learned else even)
