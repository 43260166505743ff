"""The seven joins through the DataFrame API, safe on skewed keys.

``join`` is a drop-in for ``DataFrame.join`` with the behaviour a join
catalogue promises:

* both key columns are kept for two-sided results, left columns first,
  even when they share a name (``suffixes`` or ``prefixes`` rename them);
* the condition is always an equality of columns, so NULL keys never
  match, and inputs are aliased, so self-joins work;
* every spelling of ``how`` that Spark accepts is accepted and passed on;
* an equi-join salts its hot keys (see ``operators.skew``) when it has
  any, unless ``skew_safe=False``; semi and anti joins first reduce the
  right side to its distinct keys, since only existence matters;
* a cross join needs no condition and rejects one; its right side is
  broadcast only after a row count proves it small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joinery.kinds import CROSS, FULL, LEFT, LEFT_SEMI, ONE_SIDED, RIGHT, kind_of_how
from joinery.operators import skew
from joinery.session import (
    DEFAULT_SMALL_SIDE_BYTES,
    DEFAULT_SMALL_SIDE_ROWS,
    SMALL_SIDE_BYTES_CONF,
    SMALL_SIDE_ROWS_CONF,
    conf_int,
)

OUTER = (LEFT, RIGHT, FULL)
L_ALIAS = "_jn_l"
R_ALIAS = "_jn_r"

On = str | tuple[str, str] | Sequence[str | tuple[str, str]] | Column | None


def key_pairs(on: On, left: DataFrame, right: DataFrame) -> list[tuple[str, str]]:
    """Normalise ``on`` to a list of (left column, right column) pairs."""
    if on is None:
        raise ValueError("an equi-join needs `on`: a column name, a (left, right) pair or a list of them")
    items = [on] if isinstance(on, (str, tuple)) else list(on)
    if not items:
        raise ValueError("`on` names no column")
    pairs = []
    for item in items:
        lk, rk = (item, item) if isinstance(item, str) else item
        if lk not in left.columns:
            raise ValueError(f"left input has no column {lk!r}")
        if rk not in right.columns:
            raise ValueError(f"right input has no column {rk!r}")
        pairs.append((lk, rk))
    return pairs


def col_of(alias: str, name: str) -> Column:
    """A column of an aliased input, quoted so that any name works."""
    return F.col(f"{alias}.`{name.replace('`', '``')}`")


def output_names(left_cols: list[str], right_cols: list[str], suffixes=None, prefixes=None) -> tuple[list[str], list[str]]:
    """Output names of a two-sided result: prefixes apply to all columns,
    suffixes only to names found on both sides."""
    if prefixes is not None:
        return [prefixes[0] + c for c in left_cols], [prefixes[1] + c for c in right_cols]
    if suffixes is not None:
        clash = set(left_cols) & set(right_cols)
        return ([c + suffixes[0] if c in clash else c for c in left_cols],
                [c + suffixes[1] if c in clash else c for c in right_cols])
    return list(left_cols), list(right_cols)


def join(left: DataFrame, right: DataFrame, on: On = None, how: str = "inner", *,
         suffixes: tuple[str, str] | None = None, prefixes: tuple[str, str] | None = None,
         skew_safe: bool = True, hot_rows: int | None = None, hot_pairs: int | None = None,
         max_broadcast_rows: int | None = None) -> DataFrame:
    """Join ``left`` and ``right`` on equal keys with any spelling of ``how``.

    ``on`` is a shared column name, a ``(left_name, right_name)`` pair or a
    list of them; it must be None for a cross join.  Two-sided results hold
    all left columns, then all right columns.  Semi and anti results hold
    the left columns only, under their own names.

    ``on`` may also be any boolean ``Column`` over the two inputs, such as a
    range condition; it is handed to Spark unchanged, without hot-key
    salting, since it names no key to count.
    """
    kind = kind_of_how(how)
    if kind == CROSS:
        if on is not None:
            raise ValueError("a cross join takes no condition; use an inner join instead")
        return cross_join(left, right, suffixes=suffixes, prefixes=prefixes,
                          max_broadcast_rows=max_broadcast_rows)
    if isinstance(on, Column):
        joined = left.join(right, on, how)
        if kind in ONE_SIDED:
            return joined
        lnames, rnames = output_names(list(left.columns), list(right.columns), suffixes, prefixes)
        return joined.toDF(*(lnames + rnames))
    pairs = key_pairs(on, left, right)
    rin = right.select(*[F.col(f"`{rk}`") for _, rk in pairs]).distinct() if kind in ONE_SIDED else right
    salted = False
    if skew_safe:
        hot, most_pairs = skew.settings(left.sparkSession, hot_rows, hot_pairs)
        candidates = skew.hot_candidates(left, rin, pairs, kind, hot, most_pairs)
        salted = candidates.any_for(kind)
    lin, pad_filter = left, False
    if salted:
        s = skew.salt_inputs(left, rin, pairs, kind, hot, most_pairs, candidates)
        lin, rin, pad_filter = s.left, s.right, s.pad_filter
    return finish_join(lin, rin, pairs, how, kind, salted, pad_filter, list(left.columns), list(right.columns),
                       suffixes, prefixes)


def look_up(left: DataFrame, table: DataFrame, on: On, *, key_rows: DataFrame | None = None,
            suffixes: tuple[str, str] | None = None, hot_rows: int | None = None) -> DataFrame:
    """Left join to a table that holds each key once, such as a dimension table.

    Only left keys can be hot then, so only they are sampled and counted.  Where
    ``left`` is itself the result of joins, pass as ``key_rows`` a table with the same
    rows' keys that is cheaper to read; otherwise ``left`` runs once more for the sample.
    """
    pairs = key_pairs(on, left, table)
    hot, most_pairs = skew.settings(left.sparkSession, hot_rows, None)
    keys = left if key_rows is None else key_rows
    candidates = skew.hot_candidates(keys, table, pairs, LEFT_SEMI, hot, most_pairs)
    lin, rin, salted = left, table, candidates.any_for(LEFT)
    if salted:   # each left row has one cell, so no padded row is spurious
        s = skew.salt_inputs(left, table, pairs, LEFT_SEMI, hot, most_pairs, candidates, keys)
        lin, rin = s.left, s.right
    return finish_join(lin, rin, pairs, "left", LEFT, salted, False, list(left.columns), list(table.columns), suffixes)


def finish_join(lin: DataFrame, rin: DataFrame, pairs: list[tuple[str, str]], how: str, kind: str,
                salted: bool, pad_filter: bool, left_cols: list[str], right_cols: list[str],
                suffixes=None, prefixes=None) -> DataFrame:
    """Join prepared inputs on their keys (and salt) and shape the output.

    ``lin`` and ``rin`` are the inputs after any salting (``rin`` holds only
    distinct keys for semi and anti joins); ``left_cols`` and ``right_cols``
    are the original columns, which the result keeps.
    """
    lq, rq = lin.alias(L_ALIAS), rin.alias(R_ALIAS)
    conds = [col_of(L_ALIAS, lk) == col_of(R_ALIAS, rk) for lk, rk in pairs]
    if salted:
        conds.append(col_of(L_ALIAS, skew.SALT) == col_of(R_ALIAS, skew.SALT))
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    joined = lq.join(rq, cond, how)
    if pad_filter and kind in OUTER:
        joined = joined.where(~skew.spurious_pad(col_of(L_ALIAS, skew.SALT), col_of(R_ALIAS, skew.SALT),
                                                 col_of(L_ALIAS, skew.BOTH), col_of(R_ALIAS, skew.BOTH)))
    if kind in ONE_SIDED:
        return joined.select(*[col_of(L_ALIAS, c).alias(c) for c in left_cols])
    lnames, rnames = output_names(left_cols, right_cols, suffixes, prefixes)
    return joined.select(*[col_of(L_ALIAS, c).alias(n) for c, n in zip(left_cols, lnames)],
                         *[col_of(R_ALIAS, c).alias(n) for c, n in zip(right_cols, rnames)])


def small_side_fits(df: DataFrame, max_rows: int, max_bytes: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows whose size is at most
    ``max_bytes`` (the ``joinery.broadcast.maxBytes`` setting by default).

    Reads at most ``max_rows + 1`` rows.  A row's size counts the bytes of
    its string and binary values and 8 bytes for any other value.
    """
    if max_bytes is None:
        max_bytes = conf_int(df.sparkSession, SMALL_SIDE_BYTES_CONF, DEFAULT_SMALL_SIDE_BYTES)
    widths = [F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0))
              if isinstance(f.dataType, (T.StringType, T.BinaryType)) else F.lit(8)
              for f in df.schema.fields]
    row_bytes = sum(widths[1:], widths[0]) if widths else F.lit(0)
    got = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b")).first()
    return got["n"] <= max_rows and (got["b"] or 0) <= max_bytes


def cross_join(left: DataFrame, right: DataFrame, *, suffixes=None, prefixes=None,
               max_broadcast_rows: int | None = None) -> DataFrame:
    """Pair every left row with every right row.

    The right side is broadcast, so the left side is never shuffled, but
    only after a bounded count proves it small; a larger right side falls
    back to Spark's partitioned Cartesian product.
    """
    limit = max_broadcast_rows if max_broadcast_rows is not None else \
        conf_int(left.sparkSession, SMALL_SIDE_ROWS_CONF, DEFAULT_SMALL_SIDE_ROWS)
    rside = F.broadcast(right) if small_side_fits(right, limit) else right
    lq, rq = left.alias(L_ALIAS), rside.alias(R_ALIAS)
    lnames, rnames = output_names(list(left.columns), list(right.columns), suffixes, prefixes)
    return lq.crossJoin(rq).select(*[col_of(L_ALIAS, c).alias(n) for c, n in zip(left.columns, lnames)],
                                   *[col_of(R_ALIAS, c).alias(n) for c, n in zip(right.columns, rnames)])


def semi_join(left: DataFrame, right: DataFrame, on: On, **kw) -> DataFrame:
    """Left rows with at least one match, each once per copy of itself."""
    return join(left, right, on, "left_semi", **kw)


def anti_join(left: DataFrame, right: DataFrame, on: On, **kw) -> DataFrame:
    """Left rows with no match; rows with a NULL key are always kept."""
    return join(left, right, on, "left_anti", **kw)


def pad(df: DataFrame, other: DataFrame, df_first: bool, df_names=None, other_names=None) -> DataFrame:
    """Rows of ``df`` beside NULL columns shaped like ``other``'s, as an outer
    join pads an unmatched row."""
    df_names = df_names or df.columns
    other_names = other_names or other.columns
    mine = [F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, df_names)]
    nulls = [F.lit(None).cast(f.dataType).alias(n) for f, n in zip(other.schema.fields, other_names)]
    return df.select(*(mine + nulls if df_first else nulls + mine))

