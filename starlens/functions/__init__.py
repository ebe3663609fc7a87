"""Scalar Column functions: number and date parsing, keys and scoring rules."""

from starlens.functions.dates import (
    date_from_key,
    date_key,
    month_floor,
    month_from_key,
    parse_timestamp,
    to_timestamp_ntz,
    whole_days_between,
)
from starlens.functions.keys import default_key, product_code_from_id, product_id_from_code
from starlens.functions.numbers import exact_mean, exact_total, nan_to_null, parse_decimal_text, to_double
from starlens.functions.scoring import quintile_score, segment_label

__all__ = [
    "date_from_key", "date_key", "default_key", "exact_mean", "exact_total", "month_floor", "month_from_key",
    "nan_to_null", "parse_decimal_text", "parse_timestamp", "product_code_from_id",
    "product_id_from_code", "quintile_score", "segment_label", "to_double", "to_timestamp_ntz",
    "whole_days_between",
]
