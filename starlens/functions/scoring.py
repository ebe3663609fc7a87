"""RFM scoring rules as Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment labels by the lowest score total that earns them, highest first.
SEGMENT_THRESHOLDS = [(12, "VIP"), (9, "Loyal"), (6, "Regular")]
LOWEST_SEGMENT = "At Risk"


def quintile_score(value: Column, cuts: Sequence, descending: bool = False) -> Column:
    """Score 1-5 by the first of ``value <= c1 .. c4`` that holds.

    Ascending scores give 1..4 for the four tests and 5 otherwise; descending
    scores (recency, where less is better) give 5..2 and 1 otherwise. A null
    value, or a null cut, fails its test. Cuts are numbers or columns. Equal values always get equal scores.
    """
    scores = [5, 4, 3, 2, 1] if descending else [1, 2, 3, 4, 5]
    expr = None
    for cut, score in zip(cuts, scores[:4]):
        if cut is None:
            continue
        test = value <= (cut if isinstance(cut, Column) else F.lit(float(cut)))
        expr = F.when(test, score) if expr is None else expr.when(test, score)
    last = F.lit(scores[4])
    return (last if expr is None else expr.otherwise(last)).cast("int")


def segment_label(score: Column) -> Column:
    """Label a total RFM score: 'VIP' 12+, 'Loyal' 9+, 'Regular' 6+, else 'At Risk'."""
    expr = None
    for threshold, label in SEGMENT_THRESHOLDS:
        expr = F.when(score >= threshold, label) if expr is None else expr.when(score >= threshold, label)
    return expr.otherwise(LOWEST_SEGMENT)
