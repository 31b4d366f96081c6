"""Column expressions shared by the operators."""

from adrank.functions.dates import day_text, iso_day, log_day, raw_day_filter
from adrank.functions.lists import concat_key, ordered_array, ordered_join, split_products
from adrank.functions.ratios import ctr

__all__ = [
    "concat_key",
    "ctr",
    "day_text",
    "iso_day",
    "log_day",
    "ordered_array",
    "ordered_join",
    "raw_day_filter",
    "split_products",
]
