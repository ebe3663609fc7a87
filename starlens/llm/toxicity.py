"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

L1 leaves a few thousand weights of the million slots, so the model travels
with each task; scoring reads every whole text once, without a shuffle.
"""

from __future__ import annotations

import dataclasses
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.features import SLOT_BITS, Ftrl, labelled_slots, ngram_slots, passes, sums_of_weights, \
    train_in_one_task


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """Sparse weights of the hashed slots, and the bias."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic; null and empty texts get what the bias says."""
        slots, weights, bias = self.slots, self.weights, self.bias

        def of(texts: pd.Series) -> pd.Series:
            dense = np.zeros(1 << SLOT_BITS, np.float32)
            dense[slots] = weights
            return pd.Series(1 / (1 + np.exp(-bias - sums_of_weights(texts, ngram_slots, dense))))

        return F.pandas_udf(of, "double")(text)


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000,
                 epochs: int = 5, rate: float = 0.5, l1: float = 3.0, l2: float = 0.5) -> ToxicityModel:
    """Learn from labelled documents (1 toxic, 0 not), from at most ``max_rows`` of them.

    Without any labelled text the model gives every text 0.5.
    """
    def train(rows: list[tuple[np.ndarray, int]]) -> pd.DataFrame:
        model, bias, seen = Ftrl(rate, l1, l2), 0.0, 1.0
        for slots, y in passes(rows, epochs):
            w = model.weights(slots)
            error = 1 / (1 + math.exp(-max(-35.0, min(35.0, bias + w.sum())))) - y
            model.update(slots, w, error)
            seen += error * error
            bias -= error / math.sqrt(seen)
        toxic = sum(y for _, y in rows)
        bias += math.log((len(rows) - toxic + 1) / (toxic + 1))  # as if both classes were equally common
        w = model.weights()
        kept = np.flatnonzero(w)
        return pd.DataFrame({"slot": np.append(kept, -1), "weight": np.append(w[kept], bias)})

    learned = train_in_one_task(labelled_slots(documents, labels, label, ngram_slots, max_rows), train,
                                "slot int, weight double")
    slots, weights = np.array([r.slot for r in learned], int), np.array([r.weight for r in learned], float)
    return ToxicityModel(slots[slots >= 0], weights[slots >= 0], float(weights[slots < 0].sum()))
