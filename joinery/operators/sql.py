"""The joins written as SQL over named views: Spark SQL and portable SQL.

Each function takes the names of registered views, builds the statement
text and hands it to ``spark.sql``, so Catalyst parses, optimises and plans
it like any user query.  For equi-joins, the inputs are first salted as in
``operators.skew`` and registered as helper views, and the statement joins
on ``key`` *and* the salt column; an outer join adds a ``WHERE`` that drops
the spurious padded rows salting can create.  Without hot keys, or with
``skew_safe=False``, the statement is the plain one over the original views.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from joinery.kinds import CROSS, LEFT_ANTI, LEFT_SEMI, ONE_SIDED, kind_of_keywords
from joinery.operators import skew
from joinery.operators.joins import OUTER, key_pairs, output_names, pad, small_side_fits
from joinery.session import DEFAULT_SMALL_SIDE_ROWS, SMALL_SIDE_ROWS_CONF, conf_int


def ident(name: str) -> str:
    """Quote an identifier for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def _salted_views(spark: SparkSession, left: DataFrame, right: DataFrame, pairs, kind: str,
                  hot: int, most_pairs: int, candidates) -> tuple[str, str, bool]:
    salted = skew.salt_inputs(left, right, pairs, kind, hot, most_pairs, candidates)
    token = uuid.uuid4().hex[:10]
    lname, rname = f"_jn_salted_l_{token}", f"_jn_salted_r_{token}"
    salted.left.createOrReplaceTempView(lname)
    salted.right.createOrReplaceTempView(rname)
    return lname, rname, salted.pad_filter


def _on_clause(pairs, salted: bool) -> str:
    conds = [f"A.{ident(lk)} = B.{ident(rk)}" for lk, rk in pairs]
    if salted:
        conds.append(f"A.{ident(skew.SALT)} = B.{ident(skew.SALT)}")
    return " AND ".join(conds)


def _pad_where(salted_outer: bool) -> str:
    """The WHERE clause dropping padded rows that salting fabricated."""
    if not salted_outer:
        return ""
    s, b = ident(skew.SALT), ident(skew.BOTH)
    return f"\nWHERE NOT (coalesce(A.{b}, B.{b}, false) AND (A.{s} IS NULL OR B.{s} IS NULL))"


def _prepare(spark, left_view, right_view, on, kind, skew_safe, hot_rows, hot_pairs, distinct_right):
    left, right = spark.table(left_view), spark.table(right_view)
    pairs = key_pairs(on, left, right)
    if distinct_right:
        keys = ", ".join(ident(rk) for _, rk in pairs)
        right = spark.sql(f"SELECT DISTINCT {keys} FROM {ident(right_view)}")
    if skew_safe:
        hot, most_pairs = skew.settings(spark, hot_rows, hot_pairs)
        candidates = skew.hot_candidates(left, right, pairs, kind, hot, most_pairs)
        skew_safe = candidates.any_for(kind)
    if skew_safe:
        lname, rname, drop_pads = _salted_views(spark, left, right, pairs, kind, hot, most_pairs, candidates)
        return left, spark.table(right_view), pairs, ident(lname), ident(rname), drop_pads, True
    if distinct_right:
        keys = ", ".join(ident(rk) for _, rk in pairs)
        distinct = f"(SELECT DISTINCT {keys} FROM {ident(right_view)})"
        return left, spark.table(right_view), pairs, ident(left_view), distinct, False, False
    return left, right, pairs, ident(left_view), ident(right_view), False, False


def _two_sided_cols(left_cols, right_cols, suffixes, prefixes) -> str:
    lnames, rnames = output_names(left_cols, right_cols, suffixes, prefixes)
    return ", ".join([f"A.{ident(c)} AS {ident(n)}" for c, n in zip(left_cols, lnames)]
                     + [f"B.{ident(c)} AS {ident(n)}" for c, n in zip(right_cols, rnames)])


def _join_text(kw: str, kind: str, left_cols, right_cols, lsrc: str, rsrc: str, pairs, salted: bool,
               drop_pads: bool, suffixes, prefixes) -> str:
    if kind in ONE_SIDED:
        cols = ", ".join(f"A.{ident(c)}" for c in left_cols)
    else:
        cols = _two_sided_cols(left_cols, right_cols, suffixes, prefixes)
    return (f"SELECT {cols}\nFROM {lsrc} A\n{kw} JOIN {rsrc} B\nON {_on_clause(pairs, salted)}"
            + _pad_where(drop_pads and kind in OUTER))


def _anti_text(left_cols, lsrc, rsrc, pairs, salted) -> str:
    cols = ", ".join(f"A.{ident(c)}" for c in left_cols)
    return (f"SELECT {cols}\nFROM {lsrc} A\nLEFT JOIN {rsrc} B\nON {_on_clause(pairs, salted)}\n"
            f"WHERE B.{ident(pairs[0][1])} IS NULL")


def _semi_text(left_cols, lsrc, rsrc, pairs, salted) -> str:
    cols = ", ".join(f"A.{ident(c)}" for c in left_cols)
    return (f"SELECT {cols}\nFROM {lsrc} A\nWHERE EXISTS (SELECT 1 FROM {rsrc} B\n"
            f"              WHERE {_on_clause(pairs, salted)})")


def sql_join(spark: SparkSession, left_view: str, right_view: str, on, keywords: str = "INNER", *,
             suffixes=None, prefixes=None, skew_safe: bool = True, hot_rows: int | None = None,
             hot_pairs: int | None = None, max_broadcast_rows: int | None = None) -> DataFrame:
    """``SELECT ... FROM left A <keywords> JOIN right B ON A.k = B.k`` over two views.

    ``keywords`` is any spelling Spark accepts before JOIN (``LEFT OUTER``,
    ``ANTI``, ...).  Two-sided results list A's columns, then B's; semi and
    anti results list A's columns under their own names.
    """
    kind = kind_of_keywords(keywords)
    kw = " ".join(keywords.upper().split())
    if kind == CROSS:
        if on is not None:
            raise ValueError("a cross join takes no condition")
        return sql_cross_join(spark, left_view, right_view, suffixes=suffixes, prefixes=prefixes,
                              max_broadcast_rows=max_broadcast_rows)
    left, right, pairs, lsrc, rsrc, drop_pads, salted = _prepare(spark, left_view, right_view, on, kind, skew_safe,
                                                                 hot_rows, hot_pairs, kind in ONE_SIDED)
    return spark.sql(_join_text(kw, kind, left.columns, right.columns, lsrc, rsrc, pairs, salted, drop_pads,
                                suffixes, prefixes))


def sql_join_pair(spark: SparkSession, pair, keywords: str = "INNER", *, suffixes=None, prefixes=None) -> DataFrame:
    """``sql_join`` over a ``JoinPair``'s prepared sides, registered as views."""
    kind = kind_of_keywords(keywords)
    if kind == CROSS:
        raise ValueError("a join pair has keys; use sql_cross_join for a cross join")
    lname, rname, p = pair.views(kind)
    kw = " ".join(keywords.upper().split())
    return spark.sql(_join_text(kw, kind, pair.left.columns, pair.right.columns, ident(lname), ident(rname),
                                pair.pairs, p.salted, p.pad_filter, suffixes, prefixes))


def anti_via_left_join_pair(spark: SparkSession, pair) -> DataFrame:
    """``anti_via_left_join`` over a ``JoinPair``'s prepared sides."""
    lname, rname, p = pair.views(LEFT_ANTI)
    return spark.sql(_anti_text(pair.left.columns, ident(lname), ident(rname), pair.pairs, p.salted))


def semi_via_exists_pair(spark: SparkSession, pair) -> DataFrame:
    """``semi_via_exists`` over a ``JoinPair``'s prepared sides."""
    lname, rname, p = pair.views(LEFT_SEMI)
    return spark.sql(_semi_text(pair.left.columns, ident(lname), ident(rname), pair.pairs, p.salted))


def sql_cross_join(spark: SparkSession, left_view: str, right_view: str, *, suffixes=None, prefixes=None,
                   max_broadcast_rows: int | None = None) -> DataFrame:
    """``SELECT ... FROM left A CROSS JOIN right C``; the right view is
    broadcast only after a bounded count shows it small."""
    left, right = spark.table(left_view), spark.table(right_view)
    limit = max_broadcast_rows if max_broadcast_rows is not None else \
        conf_int(spark, SMALL_SIDE_ROWS_CONF, DEFAULT_SMALL_SIDE_ROWS)
    hint = "/*+ BROADCAST(C) */ " if small_side_fits(right, limit) else ""
    lnames, rnames = output_names(left.columns, right.columns, suffixes, prefixes)
    cols = ", ".join([f"A.{ident(c)} AS {ident(n)}" for c, n in zip(left.columns, lnames)]
                     + [f"C.{ident(c)} AS {ident(n)}" for c, n in zip(right.columns, rnames)])
    return spark.sql(f"SELECT {hint}{cols}\nFROM {ident(left_view)} A\nCROSS JOIN {ident(right_view)} C")


def anti_via_left_join(spark: SparkSession, left_view: str, right_view: str, on, *, skew_safe: bool = True,
                       hot_rows: int | None = None, hot_pairs: int | None = None) -> DataFrame:
    """The anti join in portable SQL: a left join that keeps padded rows.

    ``SELECT A.* FROM A LEFT JOIN B ON A.k = B.k WHERE B.k IS NULL``.  The
    test is on B's key, which is non-NULL in every matched row; a B payload
    could be NULL in a matched row.  B is read as its distinct keys, which
    gives the same rows without first forming every matching pair.
    """
    left, _, pairs, lsrc, rsrc, _, salted = _prepare(spark, left_view, right_view, on, LEFT_ANTI, skew_safe,
                                                     hot_rows, hot_pairs, True)
    return spark.sql(_anti_text(left.columns, lsrc, rsrc, pairs, salted))


def semi_via_exists(spark: SparkSession, left_view: str, right_view: str, on, *, skew_safe: bool = True,
                    hot_rows: int | None = None, hot_pairs: int | None = None) -> DataFrame:
    """The semi join in portable SQL: a correlated ``EXISTS`` subquery.

    ``SELECT A.* FROM A WHERE EXISTS (SELECT 1 FROM B WHERE B.k = A.k)``;
    Catalyst rewrites the subquery into a left semi join.
    """
    left, _, pairs, lsrc, rsrc, _, salted = _prepare(spark, left_view, right_view, on, LEFT_SEMI, skew_safe,
                                                     hot_rows, hot_pairs, True)
    return spark.sql(_semi_text(left.columns, lsrc, rsrc, pairs, salted))


def cross_via_full_join(spark: SparkSession, left_view: str, right_view: str, *, suffixes=None, prefixes=None,
                        max_broadcast_rows: int | None = None) -> DataFrame:
    """The cross join in portable SQL: ``A FULL JOIN C ON TRUE``.

    With rows on both sides this is the cross product; with exactly one side
    empty it returns the other side's rows, padded.  Spark would run the full
    join as a nested loop that passes over A once more to find unmatched rows.
    Since a row can only be unmatched if the other side is empty, that is
    tested first, and the statement is then the plain product.
    """
    left, right = spark.table(left_view), spark.table(right_view)
    lnames, rnames = output_names(left.columns, right.columns, suffixes, prefixes)
    left_empty = left.isEmpty()
    if not left_empty and not right.isEmpty():
        return sql_cross_join(spark, left_view, right_view, suffixes=suffixes, prefixes=prefixes,
                              max_broadcast_rows=max_broadcast_rows)
    # At most one side has rows: those rows come out once each, padded.
    if left_empty:
        return pad(right, left, False, rnames, lnames)
    return pad(left, right, True, lnames, rnames)
