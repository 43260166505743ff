"""Rows as versions in time: what held at a moment, and what held together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(rows: DataFrame, key: str, time: str, columns: list[str], span: str = "hour") -> DataFrame:
    """Replace NULL in ``columns`` by the key's last value before, and add ``_next``, the key's next time.

    ``rows`` holds each pair of ``key`` and ``time`` once, neither NULL.  A key is worked through in pieces
    of one ``span`` (a unit of ``date_trunc``), so that no task sorts all rows of a hot key; each piece
    hands its last values on to the later ones.
    """
    rows = rows.withColumn("_piece", F.date_trunc(span, time))
    inside = Window.partitionBy(key, "_piece").orderBy(time)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = [c for c in rows.columns if c not in columns]
    within = rows.select(*rest, *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in columns], F.lead(time).over(inside).alias("_next"))

    pieces = rows.groupBy(key, "_piece").agg(F.min(time).alias("_first"), *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(time))).alias(c) for c in columns])
    by_piece = Window.partitionBy(key).orderBy("_piece")
    before = by_piece.rowsBetween(Window.unboundedPreceding, -1)
    around = pieces.select(key, "_piece", F.lead("_first").over(by_piece).alias("_later"),
                           *[F.last(c, ignorenulls=True).over(before).alias(f"_old_{c}") for c in columns])
    return within.join(around, [key, "_piece"]).select(
        *[c for c in rest if c != "_piece"], *[F.coalesce(c, f"_old_{c}").alias(c) for c in columns], F.coalesce("_next", "_later").alias("_next"))


def versions(rows: DataFrame, key: str, time: str) -> DataFrame:
    """One row (``_key``, ``_time``, ``rest``) for each key and time, neither NULL: the one with the
    smallest other columns, in column order and NULL first."""
    rest = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in (key, time)])
    known = F.col(f"`{key}`").isNotNull() & F.col(f"`{time}`").isNotNull()
    return rows.where(known).groupBy(F.col(f"`{key}`").alias("_key"), F.col(f"`{time}`").alias("_time")).agg(F.min(rest).alias("rest"))


def overlapping_versions(left: DataFrame, right: DataFrame, key: str, time: str, span: str = "day") -> DataFrame:
    """The versions of both tables that held at the same time, as (``key``, ``valid_from``, ``valid_to``, other columns).

    A row holds from its ``time`` until the next one of its key in its table; the last never ends
    (``valid_to`` NULL).  No pairs are formed: at each time at which either side changes, the
    current version of the other is carried forward, so m and n versions give at most m + n - 1 rows.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return versions(rows, key, time).withColumnRenamed("rest", name)

    changes = side(left, "_left").unionByName(side(right, "_right"), allowMissingColumns=True)
    changes = changes.groupBy("_key", "_time").agg(F.max("_left").alias("_left"), F.max("_right").alias("_right"))
    both = carry_forward(changes, "_key", "_time", ["_left", "_right"], span).where("_left is not null and _right is not null")

    def columns(rows: DataFrame, name: str) -> list[Column]:
        return [F.col(name)[c].alias(c) for c in rows.columns if c not in (key, time)]

    return both.select(F.col("_key").alias(key), F.col("_time").alias("valid_from"), F.col("_next").alias("valid_to"),
                       *columns(left, "_left"), *columns(right, "_right"))
