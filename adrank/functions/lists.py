"""Aggregate expressions that build ordered product lists.

A recommendation list is small by construction (at most k products per day,
advertiser and model, plus any stored copies), so gathering one list into an
array inside its group is bounded. These helpers never gather a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_array(value: str, order: str) -> Column:
    """Aggregate: the group's ``value``s as an array in ascending ``order``.

    Repeated values are kept. ``order`` must be unique within the group for
    the result to be deterministic (a rank or a row index).
    """
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return F.transform(pairs, lambda p: p["v"])


def ordered_join(value: str, order: str, sep: str = ",") -> Column:
    """Aggregate: the group's ``value``s joined with ``sep`` in ``order``."""
    return F.array_join(ordered_array(value, order), sep)


def concat_key(left: str = "advertiser_id", right: str = "product_id") -> Column:
    """Two ids joined with no separator (the advertiser-product key)."""
    return F.concat(F.col(left), F.col(right))


def split_products(text: Column | str, sep: str = ",") -> Column:
    """A comma-joined product list turned back into an array."""
    text = F.col(text) if isinstance(text, str) else text
    return F.split(text, rf"\Q{sep}\E")
