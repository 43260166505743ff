"""Per-key statistics of two join inputs, and what they predict.

``key_profile`` counts the rows of each key on both sides in one
aggregation over the union of the two key columns (partial counts are taken
map-side).  From ``n_a`` and ``n_b`` alone follow the row counts every join
kind would produce, for each key and in total, without forming any pair.
NULL keys are one group of their own: they never match, so they add only
padded rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinery.kinds import FULL, INNER, LEFT, LEFT_ANTI, LEFT_SEMI, RIGHT

KEY, N_A, N_B = "key", "n_a", "n_b"


def key_profile(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """One row per distinct key of either side (NULL included): key, n_a, n_b."""
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    keys = (left.select(F.col(f"`{left_key}`").alias(KEY), one.alias(N_A), zero.alias(N_B))
            .unionAll(right.select(F.col(f"`{right_key}`").alias(KEY), zero.alias(N_A), one.alias(N_B))))
    return keys.groupBy(KEY).agg(F.sum(N_A).alias(N_A), F.sum(N_B).alias(N_B))


def rows_by_kind(n_a: Column, n_b: Column, key: Column) -> dict[str, Column]:
    """Row counts each join kind produces for one key with n_a and n_b rows."""
    matched = key.isNotNull() & (n_a > 0) & (n_b > 0)
    zero = F.lit(0).cast("long")
    return {
        INNER: F.when(matched, n_a * n_b).otherwise(zero),
        LEFT: F.when(matched, n_a * n_b).otherwise(n_a),
        RIGHT: F.when(matched, n_a * n_b).otherwise(n_b),
        FULL: F.when(matched, n_a * n_b).otherwise(n_a + n_b),
        LEFT_ANTI: F.when(matched, zero).otherwise(n_a),
        LEFT_SEMI: F.when(matched, n_a).otherwise(zero),
    }


def join_sizes(profile: DataFrame) -> DataFrame:
    """One row with the total row count of every equi-join kind."""
    per_kind = rows_by_kind(F.col(N_A), F.col(N_B), F.col(KEY))
    return profile.agg(*[F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(k) for k, c in per_kind.items()],
                       F.coalesce(F.sum(N_A), F.lit(0).cast("long")).alias("rows_a"))


def key_overlap(profile: DataFrame) -> DataFrame:
    """One row: distinct non-NULL keys of A, of B, of both and of either."""
    k = F.col(KEY).isNotNull()
    in_a, in_b = k & (F.col(N_A) > 0), k & (F.col(N_B) > 0)
    return profile.agg(F.count_if(in_a).alias("keys_a"), F.count_if(in_b).alias("keys_b"),
                       F.count_if(in_a & in_b).alias("keys_both"), F.count_if(in_a | in_b).alias("keys_either"))
