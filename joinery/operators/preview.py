"""A repeatable preview of a table: the first ``n`` rows in a stated order.

``orderBy(...).limit(n)`` runs as a top-k: each task keeps its own best
``n`` rows and only those are merged, so the whole table is never sorted or
moved to one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS = 20


def preview(df: DataFrame, n: int = DEFAULT_ROWS, order_by: list[Column] | None = None,
            rank_col: str | None = None) -> DataFrame:
    """At most ``n`` rows of ``df``.

    Without ``order_by`` the rows are whichever Spark reaches first.  With
    it, they are the first ``n`` in that order, and ``rank_col`` (when
    given) numbers them from 1.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    if order_by is None:
        return df.limit(n)
    top = df.orderBy(*order_by).limit(n)
    if rank_col is None:
        return top
    # The window sees at most n rows: the limit has already run.
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    return ranked.select(rank_col, *df.columns)
