"""Hot-key statistics and salting, so that no join key lands in one task.

A shuffle join sends every row of a key to one task.  When a key holds a
large share of a table (a catch-all account, a default value, NULL), or is
frequent on both sides and so forms very many pairs, that task does most of
the work.  This module spreads such keys:

1. **Statistics.**  A seeded sample of the key columns names the keys that
   may be hot (``hot_candidates``).  Inside the join's plan those candidates
   are then counted exactly on both sides: a broadcast semi join keeps only
   their rows, map-side, so the count shuffles almost nothing.  If there are
   too many to list, every key is counted instead.  A key is *hot* if a side
   has ``hot_rows`` rows of it, or if it forms ``hot_pairs`` pairs.
2. **Salting.**  Every row gets a salt and the join runs on ``(key, salt)``.
   Cold keys have salt 0, so they shuffle exactly as before.  The salts of a
   hot key are the cells of a grid: its left rows are dealt over the grid's
   rows and copied to each cell there, its right rows are dealt over the
   columns likewise.  Each pair meets in exactly one cell, and no cell holds
   much more than ``hot_rows`` rows of a side or ``hot_pairs`` pairs.
3. **NULL keys** never match, but a table with many of them would still
   hash them to one task.  They get a spread salt as well.
4. **Outer joins.**  A row copied to a cell without rows of the other side
   would come out padded although its key does match.  The statistics know
   which hot keys have rows on both sides; padded rows of those keys are
   spurious and are filtered out after the join.

Semi and anti joins only ask whether a key exists on the right, so their
right side is reduced to distinct keys first, which removes its skew; only
the left side is then split.

When the sample finds no candidate, none of this is needed and the join
takes Spark's plain plan.  A key that the sample misses, or a stale cached
list of candidates, never changes the rows, since both plans are exact.
The counts that salting relies on are always computed inside the join's own
plan, so they describe the data being joined.

Rows are dealt by position (``monotonically_increasing_id``).  The rows to be
dealt are first sorted within their partitions by hashes of key and content, so
positions depend only on a partition's contents, never on the order a shuffle
delivered them: a task recomputed after an executor is lost deals every row
the same salt.  Rows of cold keys all tie in that sort.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joinery.kinds import INNER, KEEPS_LEFT, KEEPS_RIGHT, LEFT_ANTI, ONE_SIDED
from joinery.session import (
    DEFAULT_HOT_KEY_PAIRS,
    DEFAULT_HOT_KEY_ROWS,
    HOT_KEY_PAIRS_CONF,
    HOT_KEY_ROWS_CONF,
    conf_int,
)

SALT = "_jn_salt"
BOTH = "_jn_both"
COPIED = "_jn_copied"
# Salts dealt to rows whose key is NULL.  Such rows match nothing, so any
# number of salts is safe; this many spreads them over every shuffle
# partition even on a very large cluster.
NULL_SPREAD = 1 << 20
# Candidates listed on the driver and broadcast; beyond it every key is counted.
MOST_LISTED = 100_000

# Expected sample hits of a key at the threshold (see hot_candidates).
SAMPLE_HITS = 64

_NA, _NB, _ROW = "_jn_na", "_jn_nb", "_jn_row"
# Parts over which the left and the right rows of a hot key are dealt.
_LEFT_PARTS, _RIGHT_PARTS = "_jn_left_parts", "_jn_right_parts"


@dataclass
class Salted:
    """Both join inputs with a salt column, and how to finish the join."""

    left: DataFrame
    right: DataFrame
    pad_filter: bool  # drop spurious padded rows of hot keys after the join


def settings(spark, hot_rows: int | None, hot_pairs: int | None) -> tuple[int, int]:
    rows = hot_rows if hot_rows is not None else conf_int(spark, HOT_KEY_ROWS_CONF, DEFAULT_HOT_KEY_ROWS)
    pairs = hot_pairs if hot_pairs is not None else conf_int(spark, HOT_KEY_PAIRS_CONF, DEFAULT_HOT_KEY_PAIRS)
    if rows < 1 or pairs < 1:
        raise ValueError("hot_rows and hot_pairs must be positive")
    return rows, pairs


def _knames(n: int) -> list[str]:
    return [f"_jn_k{i}" for i in range(n)]


def _keys_of(df: DataFrame, cols: list[str], in_left: bool, keep_nulls: bool = False) -> DataFrame:
    names = _knames(len(cols))
    if not keep_nulls:
        df = df.where(_all([F.col(_q(c)).isNotNull() for c in cols]))
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    return df.select(*[F.col(_q(c)).alias(k) for c, k in zip(cols, names)],
                     (one if in_left else zero).alias(_NA),
                     (zero if in_left else one).alias(_NB))


def _counts(left_keys: DataFrame, right_keys: DataFrame | None, n: int) -> DataFrame:
    keys = left_keys if right_keys is None else left_keys.unionAll(right_keys)
    return keys.groupBy(*_knames(n)).agg(F.sum(_NA).alias(_NA), F.sum(_NB).alias(_NB))


def _is_hot(rows: float, pairs: float, slack: int = 0) -> Column:
    """Whether a key's counts reach a number of rows on a side, or of pairs."""
    na, nb = (F.col(c).cast("double") + slack for c in (_NA, _NB))
    return (F.greatest(F.col(_NA), F.col(_NB)) >= F.lit(rows)) | (na * nb >= F.lit(float(pairs)))


@dataclass(frozen=True)
class Candidates:
    """Keys that may be hot, found on a sample."""

    keys: tuple[tuple, ...] | None   # non-NULL candidate keys; None if there are too many to list
    nulls_left: bool                 # NULL keys are numerous on the left side
    nulls_right: bool                # ... and on the right side

    def any_for(self, kind: str) -> bool:
        """Whether a join of this kind needs salting: a hot key, or many NULL
        keys on a side whose unmatched rows it keeps."""
        return (self.keys != () or (self.nulls_left and kind in KEEPS_LEFT + (LEFT_ANTI,))
                or (self.nulls_right and kind in KEEPS_RIGHT))


_CANDIDATES: dict[tuple, Candidates] = {}
_CANDIDATES_KEPT = 512


def hot_candidates(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]], kind: str,
                   hot_rows: int, hot_pairs: int) -> Candidates:
    """Keys that may reach ``hot_rows`` rows on a side or form ``hot_pairs`` pairs, from a sample.

    A key that forms ``hot_pairs`` pairs has at least their square root in
    rows on one side.  Rows are sampled so that a key of that many rows, or
    of ``hot_rows``, shows about ``SAMPLE_HITS`` times, and keys are flagged
    from half the thresholds.  Only key columns are read and only sampled
    keys are shuffled.  A missed key is joined on the plain path, which is
    exact; a key flagged by chance is counted exactly later and dropped if
    it is not hot.  NULL keys form one group per side.  The answer is cached
    for the same inputs, keys and settings, and shared by all two-sided join
    kinds.
    """
    one_sided = kind in ONE_SIDED
    cache_key = (id(left.sparkSession), left.semanticHash(), None if one_sided else right.semanticHash(),
                 tuple(pairs), one_sided, hot_rows, hot_pairs)
    if cache_key in _CANDIDATES:
        return _CANDIDATES[cache_key]
    fraction = SAMPLE_HITS / (hot_rows if one_sided else min(hot_rows, sqrt(hot_pairs)))
    if fraction >= 1:
        many, flagged = hot_rows, _is_hot(hot_rows, hot_pairs)
    else:
        many = hot_rows * fraction / 2
        # Against distinct right keys no key forms more pairs than it has rows.  Otherwise
        # the slack allows for a side too small to show in the sample.
        flagged = (F.col(_NA) >= F.lit(many)) if one_sided else \
            _is_hot(many, hot_pairs * fraction**2 / 2, slack=SAMPLE_HITS // 8)

    def sampled(df: DataFrame, cols: list[str], in_left: bool, seed: int) -> DataFrame:
        keys = _keys_of(df, cols, in_left, keep_nulls=True)
        return keys if fraction >= 1 else keys.sample(fraction=fraction, seed=seed)

    names = _knames(len(pairs))
    lk = sampled(left, [lk for lk, _ in pairs], True, 17)
    rk = None if one_sided else sampled(right, [rk for _, rk in pairs], False, 29)
    # A key with a NULL in any column never matches: it only counts as the NULL group.
    no_match = _any([F.col(k).isNull() for k in names])
    counts = _counts(lk, rk, len(pairs)).select(*[F.when(~no_match, F.col(k)).alias(k) for k in names], _NA, _NB)
    rows = counts.where(flagged).orderBy(F.col(names[0]).asc_nulls_first()).limit(MOST_LISTED + 1).collect()
    nulls = [r for r in rows if r[names[0]] is None]
    keys = tuple(tuple(r[k] for k in names) for r in rows if r[names[0]] is not None)
    found = Candidates(keys if len(rows) <= MOST_LISTED else None,
                       any(r[_NA] >= many for r in nulls), any(r[_NB] >= many for r in nulls))
    if len(_CANDIDATES) >= _CANDIDATES_KEPT:
        _CANDIDATES.pop(next(iter(_CANDIDATES)))
    _CANDIDATES[cache_key] = found
    return found


def _only_candidates(df: DataFrame, cols: list[str], cands: DataFrame) -> DataFrame:
    cond = _all([F.col(_q(c)) == F.col(k) for c, k in zip(cols, _knames(len(cols)))])
    return df.join(F.broadcast(cands), cond, "left_semi")


def hot_keys(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]], kind: str,
             hot_rows: int, hot_pairs: int, candidates: Candidates | None = None) -> DataFrame:
    """The table of hot keys with exact row counts and the parts each side is dealt over.

    With listed ``candidates``, only rows whose key is a candidate are
    counted: a broadcast semi join filters the key columns map-side, so the
    count shuffles a few rows per candidate and task.  Without, every key is
    counted.  Columns: ``_jn_k0..``, ``_jn_na``, ``_jn_nb``,
    ``_jn_left_parts``, ``_jn_right_parts`` and ``_jn_both`` (the key has
    rows on both sides).
    """
    names = _knames(len(pairs))
    lcols, rcols = [lk for lk, _ in pairs], [rk for _, rk in pairs]
    listed = candidates is not None and candidates.keys is not None
    if listed:
        spark = left.sparkSession
        key_fields = [T.StructField(k, left.schema[c].dataType, True) for c, k in zip(lcols, names)]
        cands = spark.createDataFrame(list(candidates.keys), T.StructType(key_fields))
        left = _only_candidates(left, lcols, cands)
        right = right if kind in ONE_SIDED else _only_candidates(right, rcols, cands)
    counts = _counts(_keys_of(left, lcols, True), None if kind in ONE_SIDED else _keys_of(right, rcols, False),
                     len(pairs))

    def parts(own: str, other: str) -> Column:
        # Cells are square where both sides are long; a short side stays whole.
        by_pairs = F.col(own) * F.least(F.col(other).cast("double"), F.lit(sqrt(hot_pairs))) / F.lit(float(hot_pairs))
        return F.greatest(F.lit(1), F.ceil(F.greatest(F.col(own) / F.lit(hot_rows), by_pairs))).cast("long")

    hot = counts.where(_is_hot(hot_rows, hot_pairs)).select(
        *names, _NA, _NB, parts(_NA, _NB).alias(_LEFT_PARTS), parts(_NB, _NA).alias(_RIGHT_PARTS),
        ((F.col(_NA) > 0) & (F.col(_NB) > 0)).alias(BOTH))
    return F.broadcast(hot) if listed else hot


def hot_key_report(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]], hot_rows: int,
                   hot_pairs: int) -> DataFrame:
    """The keys an equi-join of ``left`` and ``right`` would split: the key
    columns (under the left names), rows per side, and the parts over which
    each side's rows are dealt.  Every key is counted exactly."""
    hot = hot_keys(left, right, pairs, "inner", hot_rows, hot_pairs)
    return hot.select(*[F.col(k).alias(lk) for k, (lk, _) in zip(_knames(len(pairs)), pairs)],
                      F.col(_NA).alias("n_left"), F.col(_NB).alias("n_right"),
                      F.col(_LEFT_PARTS).alias("parts_left"), F.col(_RIGHT_PARTS).alias("parts_right"))


def _orderable(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return False
    if isinstance(dt, T.ArrayType):
        return _orderable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(_orderable(f.dataType) for f in dt.fields)
    return True


def _numbered(df: DataFrame, keys: list[str], dealt: Column) -> DataFrame:
    """Number the rows of each partition, those to be ``dealt`` in an order that a repeated task finds again.

    The output of a shuffle arrives in any order.  Sorted by hashes of key and
    content, equal contents give equal places (rows that tie are identical), and
    the rows of one key get consecutive numbers, so they are dealt evenly.  The
    numbers are taken right above the sort: Spark drops a sort whose order
    nothing but a join reads.
    """
    cols = [F.col(_q(f.name)) for f in df.schema.fields if _orderable(f.dataType)]
    ordered = df.sortWithinPartitions(F.when(dealt, F.xxhash64(*[F.col(_q(k)) for k in keys])), F.when(dealt, F.xxhash64(*cols)))
    return ordered.withColumn(_ROW, F.monotonically_increasing_id())


def _cells(number: Column, is_left: bool) -> Column:
    """The salts of a hot key's row: the cells in its row (left) or column (right) of the grid."""
    rows, columns = F.col(_LEFT_PARTS), F.col(_RIGHT_PARTS)
    if is_left:
        first = F.pmod(number, rows) * columns
        return F.sequence(first, first + columns - 1)
    first = F.pmod(number, columns)
    return F.sequence(first, first + (rows - 1) * columns, columns)


def _tag(df: DataFrame, keys: list[str], hot: DataFrame, is_left: bool, keep_both: bool) -> DataFrame:
    """Add the salt column to one join input, with a copy of a hot key's row for each of its cells."""
    cond = _all([F.col(_q(c)) == F.col(k) for c, k in zip(keys, _knames(len(keys)))])
    any_null = _any([F.col(_q(c)).isNull() for c in keys])
    tagged = _numbered(df.join(hot, cond, "left"), keys, any_null | F.col(_LEFT_PARTS).isNotNull())
    salts = (F.when(any_null, F.array(F.pmod(F.col(_ROW), F.lit(NULL_SPREAD))))
              .when(F.col(_LEFT_PARTS).isNotNull(), _cells(F.col(_ROW), is_left))
              .otherwise(F.array(F.lit(0).cast("long"))))
    out = [F.col(_q(c)) for c in df.columns] + [F.explode(salts).alias(SALT)]
    if keep_both:
        out.append(F.col(BOTH))
    return tagged.select(*out)


def salt_inputs(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]], kind: str,
                hot_rows: int, hot_pairs: int, candidates: Candidates | None = None,
                key_rows: DataFrame | None = None) -> Salted:
    """Salt both inputs of an equi-join of the given kind.

    ``right`` must already be reduced to its distinct keys for semi and
    anti joins.  The result joins on the key pairs plus ``SALT = SALT``.
    The left keys are counted in ``key_rows``, if given.
    """
    hot = hot_keys(left if key_rows is None else key_rows, right, pairs, kind, hot_rows, hot_pairs, candidates)
    outer = kind in KEEPS_LEFT or kind in KEEPS_RIGHT
    lt = _tag(left, [lk for lk, _ in pairs], hot, True, outer)
    rt = _tag(right, [rk for _, rk in pairs], hot, False, outer)
    return Salted(lt, rt, outer)


def _fixed(hot: DataFrame, folder: str) -> DataFrame | None:
    """A table of hot keys written to ``folder``, so that it stays the same while a stream
    runs; None when no key is hot."""
    hot.write.parquet(folder)
    written = hot.sparkSession.read.schema(hot.schema).parquet(folder)
    n = written.count()
    return None if n == 0 else F.broadcast(written) if n <= MOST_LISTED else written


def static_hot_keys(static: DataFrame, keys: list[str], hot_rows: int, folder: str) -> DataFrame | None:
    """The hot keys of a table that stays fixed while a stream joins it.

    Counted exactly, once, and written to ``folder``.  Returned in the
    layout of ``hot_keys`` (the fixed table is the left, split side), or
    None when no key is hot.
    """
    one = F.lit(1).cast("long")
    hot = (_counts(_keys_of(static, keys, True), None, len(keys)).where(F.col(_NA) >= F.lit(hot_rows))
           .select(*_knames(len(keys)), _NA, _NB, F.ceil(F.col(_NA) / F.lit(hot_rows)).cast("long").alias(_LEFT_PARTS),
                   one.alias(_RIGHT_PARTS), F.lit(True).alias(BOTH)))
    return _fixed(hot, folder)


def arrived_hot_keys(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]], hot_rows: int, hot_pairs: int,
                     folder: str) -> DataFrame | None:
    """The hot keys of what two streams have delivered when their join starts, in the layout
    of ``hot_keys``, or None.  Any other list would give the same joined rows."""
    return _fixed(hot_keys(left, right, pairs, INNER, hot_rows, hot_pairs), folder)


def split_static(static: DataFrame, keys: list[str], hot: DataFrame) -> DataFrame:
    """Deal the hot keys' rows of a fixed table over their salts (see
    ``static_hot_keys``); other rows get salt 0."""
    return _tag(static, keys, hot, True, True)


def replicate_stream(stream: DataFrame, keys: list[str], hot: DataFrame) -> DataFrame:
    """Copy each arriving row of a hot key once per salt of the fixed table;
    other rows get salt 0.  Uses no row positions, so it works on a stream."""
    cond = _all([F.col(_q(c)) == F.col(k) for c, k in zip(keys, _knames(len(keys)))])
    tagged = stream.join(hot, cond, "left")
    zero = F.lit(0).cast("long")
    salts = F.when(F.col(_LEFT_PARTS).isNotNull(), _cells(zero, False)).otherwise(F.array(zero))
    return tagged.select(*[F.col(_q(c)) for c in stream.columns], F.explode(salts).alias(SALT), F.col(BOTH))


def deal_stream(stream: DataFrame, keys: list[str], hot: DataFrame, is_left: bool) -> DataFrame:
    """Give each arriving row of a hot key the salts of its row (left) or column (right) of the
    key's grid, with a copy for each; other rows get salt 0.

    A row's place follows from its content, so a repeated batch deals it the same salts.
    ``COPIED`` tells which rows have several copies."""
    cond = _all([F.col(_q(c)) == F.col(k) for c, k in zip(keys, _knames(len(keys)))])
    place = F.xxhash64(*[F.col(_q(f.name)) for f in stream.schema.fields if _orderable(f.dataType)])
    salts = F.when(F.col(_LEFT_PARTS).isNotNull(), _cells(place, is_left)).otherwise(F.array(F.lit(0).cast("long")))
    copied = F.coalesce(F.col(_RIGHT_PARTS if is_left else _LEFT_PARTS) > 1, F.lit(False))
    return stream.join(hot, cond, "left").select(*[F.col(_q(c)) for c in stream.columns], F.explode(salts).alias(SALT), copied.alias(COPIED))


def spurious_pad(l_salt: Column, r_salt: Column, l_both: Column, r_both: Column) -> Column:
    """True for a padded row whose key has rows on both sides (an artefact of salting)."""
    return F.coalesce(l_both, r_both, F.lit(False)) & (l_salt.isNull() | r_salt.isNull())


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
