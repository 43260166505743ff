"""Joining each row to the latest earlier row of another table with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.operators.history import carry_forward, versions
from joinery.operators.joins import look_up, output_names


def as_of_join(left: DataFrame, right: DataFrame, key: str, time: str, *, suffixes: tuple[str, str] = ("_a", "_b"),
               span: str = "hour", hot_rows: int | None = None) -> DataFrame:
    """Each left row beside the right row of its ``key`` with the latest ``time`` not after its own.

    Of right rows with the same key and time, the one with the smallest other
    columns counts, in column order and NULL first.  A left row without such a
    row, or without a key or time, appears once, padded.

    No pairs are formed.  The distinct times of each key, of which a bulk load has one,
    are stacked with the right rows, and each takes the last right row before it (see
    ``carry_forward``).  The left rows then look up their key and time, where those that
    share both are dealt over tasks beyond ``hot_rows``.
    """
    row = F.struct(F.col("_key").alias("key"), F.col("_time").alias("time"), "rest")
    known = F.col(f"`{key}`").isNotNull() & F.col(f"`{time}`").isNotNull()
    asked = left.where(known).select(F.col(f"`{key}`").alias("_key"), F.col(f"`{time}`").alias("_time")).distinct()
    times = versions(right, key, time).select("_key", "_time", row.alias("_row")).unionByName(asked, allowMissingColumns=True)
    times = times.groupBy("_key", "_time").agg(F.max("_row").alias("_row"))
    answers = carry_forward(times, "_key", "_time", ["_row"], span).drop("_next")

    joined = look_up(left, answers, [(key, "_key"), (time, "_time")], hot_rows=hot_rows)
    places = {key: F.col("_row.key"), time: F.col("_row.time")} | {c: F.col("_row.rest")[c] for c in right.columns if c not in (key, time)}
    lnames, rnames = output_names(left.columns, right.columns, suffixes)
    return joined.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(left.columns, lnames)],
                         *[places[c].alias(n) for c, n in zip(right.columns, rnames)])
