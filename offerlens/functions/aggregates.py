"""Strict aggregates and their mergeable partial states.

The features follow "strict" semantics: a mean, sum or conditional count over
a group is NULL as soon as one value it covers is NULL, rather than skipping
NULLs the way SQL aggregates do.  Each rule lives here once.

For multi-level rollups (per customer and item, then per customer) the
partial state of a strict mean is (sum of values, count of non-NULL values,
count of rows).  States merge by summing, so a large table can be
pre-aggregated on a fine key before it is shuffled on a coarse one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_present(c: Column | str) -> Column:
    """True when no row of the group has ``c`` NULL."""
    return F.count(_col(c)) == F.count(F.lit(1))


def strict_avg(c: Column | str) -> Column:
    """Mean of ``c``; NULL if any value of the group is NULL."""
    return F.when(all_present(c), F.avg(_col(c)))


def strict_sum(c: Column | str) -> Column:
    """Sum of ``c``; NULL if any value of the group is NULL."""
    return F.when(all_present(c), F.sum(_col(c)))


def strict_count_if(condition: Column, c: Column | str) -> Column:
    """Rows meeting ``condition``; NULL if any value of ``c`` is NULL."""
    return F.when(all_present(c), F.count_if(condition))


def count_distinct_null_as_value(c: Column | str) -> Column:
    """Exact distinct count where NULL counts as one value."""
    c = _col(c)
    return F.count_distinct(c) + F.max(c.isNull().cast("long"))


def partial_state(c: str, prefix: str | None = None) -> list[Column]:
    """Sum and non-NULL count of ``c``: the mergeable state of a strict mean."""
    p = prefix or c
    return [F.sum(c).alias(f"{p}_sum"), F.count(c).alias(f"{p}_nn")]


def merge_state(prefix: str) -> list[Column]:
    """Merge partial states written by :func:`partial_state`."""
    return [F.sum(f"{prefix}_sum").alias(f"{prefix}_sum"),
            F.sum(f"{prefix}_nn").alias(f"{prefix}_nn")]


def strict_mean_from_state(prefix: str, rows: Column | str) -> Column:
    """Strict mean from a state and a row count: NULL if any value was NULL or no rows."""
    rows = _col(rows)
    return F.when((F.col(f"{prefix}_nn") == rows) & (rows > 0),
                  F.col(f"{prefix}_sum") / rows)


def strict_mean_of_sum_state(prefix: str, rows: Column | str) -> Column:
    """Like :func:`strict_mean_from_state` but aggregating states inside ``agg``."""
    rows = _col(rows)
    return F.when((F.sum(f"{prefix}_nn") == F.sum(rows)) & (F.sum(rows) > 0),
                  F.sum(f"{prefix}_sum") / F.sum(rows))
