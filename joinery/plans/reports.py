"""Reports on a join before and around running it: per-key profile, skew,
predicted sizes, key overlap and the unmatched rows of both sides.

All sizes come from ``operators.profile.key_profile``: one aggregation of
the two key columns, which shuffles at most one partial count per key and
task and never forms a pair, so it stays cheap where the join itself
would be large or skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joinery import kinds
from joinery.operators import skew
from joinery.operators.joins import anti_join, pad
from joinery.operators.profile import KEY, N_A, N_B, join_sizes, key_overlap, key_profile, rows_by_kind
from joinery.plans.sides import SUFFIXES, sides
from joinery.sources.tables import read_table


def _profile(spark: SparkSession, base_dir: str) -> DataFrame:
    a, b, _ = sides(spark, base_dir)
    return key_profile(a, b, "key", "key")


def join_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key (NULL as one key): rows on each side and rows of each join kind."""
    p = _profile(spark, base_dir)
    per = rows_by_kind(F.col(N_A), F.col(N_B), F.col(KEY))
    names = {kinds.INNER: "inner_rows", kinds.LEFT: "left_rows", kinds.RIGHT: "right_rows",
             kinds.FULL: "full_rows", kinds.LEFT_ANTI: "anti_rows", kinds.LEFT_SEMI: "semi_rows"}
    return p.select(KEY, N_A, N_B, *[per[k].alias(n) for k, n in names.items()])


def join_output_skew_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten keys with the most inner-join rows (ties: smaller key first)."""
    p = _profile(spark, base_dir).where(F.col(KEY).isNotNull() & (F.col(N_A) > 0) & (F.col(N_B) > 0))
    p = p.withColumn("inner_rows", F.col(N_A) * F.col(N_B))
    order = [F.col("inner_rows").desc(), F.col(KEY).asc()]
    top = p.orderBy(*order).limit(10)
    # The window sees the ten rows left by the top-k, nothing more.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), KEY, N_A, N_B, "inner_rows")


def approx_join_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count each join kind will return, predicted from key counts.

    The prediction is exact: it sums, per key, the rows each kind produces
    from n_a and n_b (cross: |A| times |C|), without running any join.
    """
    _, _, c = sides(spark, base_dir)
    sizes = join_sizes(_profile(spark, base_dir))
    rows_c = c.agg(F.count(F.lit(1))).scalar()  # a scalar subquery, one value
    entries = [(k, F.col(k)) for k in (kinds.INNER, kinds.LEFT, kinds.RIGHT, kinds.FULL,
                                       kinds.LEFT_ANTI, kinds.LEFT_SEMI)]
    entries.append((kinds.CROSS, F.col("rows_a") * rows_c))
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), v.cast("double").alias("est_rows"))
                                  for k, v in entries]))
    return sizes.select(stacked.alias("e")).select("e.kind", "e.est_rows")


def approx_key_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-NULL keys in A, in B, in both and in either.

    Counted exactly from the key profile, which costs one shuffle of
    partial counts; that is within any error a sketch would allow.
    """
    ov = key_overlap(_profile(spark, base_dir))
    return ov.select(*[F.col(c).cast("double").alias(c) for c in ("keys_a", "keys_b", "keys_both", "keys_either")])


def hot_join_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keys that the skew-aware join of side_a and side_b splits, at the
    session's thresholds (``joinery.skew.hotKeyRows`` and ``hotKeyPairs``):
    rows on each side, and over how many parts each side's rows are dealt."""
    a, b, _ = sides(spark, base_dir)
    report = skew.hot_key_report(a, b, [("key", "key")], *skew.settings(spark, None, None))
    return report.toDF("key", "n_a", "n_b", "parts_a", "parts_b")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of side_a and side_b that occur more than once, with how often.

    Every join repeats each copy, so these rows multiply join output.  The
    count is aggregated map-side first, so even a copy that makes up much of
    a table reaches the shuffle as one row per task.
    """
    a, b, _ = sides(spark, base_dir)
    cols = ["key", "col1", "col2", "loaded_at"]

    def copies(df: DataFrame, side: str, c1: str, c2: str) -> DataFrame:
        return (df.groupBy("key", c1, c2, "loaded_at").agg(F.count(F.lit(1)).alias("copies"))
                  .where(F.col("copies") > 1)
                  .select(F.lit(side).alias("side"), "key", F.col(c1).alias("col1"), F.col(c2).alias("col2"),
                          "loaded_at", "copies"))

    return copies(a, "a", "col1_a", "col2_a").unionAll(copies(b, "b", "col1_b", "col2_b")).select(
        "side", *cols, "copies")


def unmatched_both_sides(spark: SparkSession, base_dir: str) -> DataFrame:
    """The padded rows of the full join: unmatched A rows, then unmatched B rows.

    Two anti joins (each against the other side's distinct keys) give them
    without forming the matched pairs.
    """
    a, b, _ = sides(spark, base_dir)
    a_names = ["key" + SUFFIXES[0], "col1_a", "col2_a", "loaded_at" + SUFFIXES[0]]
    b_names = ["key" + SUFFIXES[1], "col1_b", "col2_b", "loaded_at" + SUFFIXES[1]]
    only_a = pad(anti_join(a, b, "key"), b, True, a_names, b_names)
    only_b = pad(anti_join(b, a, "key"), a, False, b_names, a_names)
    return only_a.unionAll(only_b)


# Which column refers to which table, by the table's first column.
REFERENCES = {
    "orders.o_custkey": "customer",
    "events.user_id": "customer",
    "lineitem.l_orderkey": "orders",
    "lineitem.l_partkey": "part",
    "lineitem.l_suppkey": "supplier",
    "customer.c_nationkey": "nation",
    "supplier.s_nationkey": "nation",
    "nation.n_regionkey": "region",
    "labels.doc_id": "documents",
}


def foreign_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reference between the shared tables: its rows, those with NULL, those that name no
    parent row, and the parent rows that none names.

    An inner join on the reference loses the second and third, a full join adds the last.
    Values are counted map-side before they are shuffled, so frequent ones do no harm."""
    counts = spark.createDataFrame([(c, p, None, 0, 0) for c, p in REFERENCES.items()],
                                   "child_column string, parent_table string, value long, n_child long, n_parent long")
    for child, parent in REFERENCES.items():
        table, column = child.split(".")
        rows, parents = read_table(spark, base_dir, table), read_table(spark, base_dir, parent)
        for values, own in ((rows.select(column), (1, 0)), (parents.select(parents.columns[0]), (0, 1))):
            counts = counts.unionAll(values.select(F.lit(child), F.lit(parent), F.col(values.columns[0]).cast("long"),
                                                   *[F.lit(n).cast("long") for n in own]))
    by_value = counts.groupBy("child_column", "parent_table", "value").agg(F.sum("n_child").alias("n_child"), F.sum("n_parent").alias("n_parent"))
    null = F.col("value").isNull()

    def total(column: str, condition) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return by_value.groupBy("child_column", "parent_table").agg(
        F.sum("n_child").alias("n_rows"), total("n_child", null).alias("n_null"),
        total("n_child", ~null & (F.col("n_parent") == 0)).alias("n_unknown"),
        total("n_parent", null | (F.col("n_child") == 0)).alias("n_unused"))


# What each query returns, as DuckDB SQL over side_a, side_b and side_c.

_PROFILE = """
WITH k AS (SELECT key, 1 AS a, 0 AS b FROM side_a UNION ALL SELECT key, 0 AS a, 1 AS b FROM side_b),
p AS (SELECT key, CAST(sum(a) AS BIGINT) AS n_a, CAST(sum(b) AS BIGINT) AS n_b FROM k GROUP BY key),
q AS (SELECT *, key IS NOT NULL AND n_a > 0 AND n_b > 0 AS m FROM p)
"""
KEY_PROFILE_SQL = _PROFILE + """
SELECT key, n_a, n_b,
  CASE WHEN m THEN n_a * n_b ELSE 0 END AS inner_rows,
  CASE WHEN m THEN n_a * n_b ELSE n_a END AS left_rows,
  CASE WHEN m THEN n_a * n_b ELSE n_b END AS right_rows,
  CASE WHEN m THEN n_a * n_b ELSE n_a + n_b END AS full_rows,
  CASE WHEN m THEN 0 ELSE n_a END AS anti_rows,
  CASE WHEN m THEN n_a ELSE 0 END AS semi_rows
FROM q"""
TOP10_INNER_KEYS_SQL = _PROFILE + """
SELECT CAST(row_number() OVER (ORDER BY n_a * n_b DESC, key) AS INTEGER) AS rank, key, n_a, n_b,
       n_a * n_b AS inner_rows
FROM q WHERE m ORDER BY rank LIMIT 10"""
JOIN_SIZES_SQL = _PROFILE + """
SELECT 'inner' AS kind, CAST(sum(CASE WHEN m THEN n_a * n_b ELSE 0 END) AS DOUBLE) AS est_rows FROM q
UNION ALL SELECT 'left', CAST(sum(CASE WHEN m THEN n_a * n_b ELSE n_a END) AS DOUBLE) FROM q
UNION ALL SELECT 'right', CAST(sum(CASE WHEN m THEN n_a * n_b ELSE n_b END) AS DOUBLE) FROM q
UNION ALL SELECT 'full', CAST(sum(CASE WHEN m THEN n_a * n_b ELSE n_a + n_b END) AS DOUBLE) FROM q
UNION ALL SELECT 'left_anti', CAST(sum(CASE WHEN m THEN 0 ELSE n_a END) AS DOUBLE) FROM q
UNION ALL SELECT 'left_semi', CAST(sum(CASE WHEN m THEN n_a ELSE 0 END) AS DOUBLE) FROM q
UNION ALL SELECT 'cross', CAST((SELECT count(*) FROM side_a) * (SELECT count(*) FROM side_c) AS DOUBLE)"""
KEY_OVERLAP_SQL = _PROFILE + """
SELECT CAST(count(*) FILTER (WHERE key IS NOT NULL AND n_a > 0) AS DOUBLE) AS keys_a,
       CAST(count(*) FILTER (WHERE key IS NOT NULL AND n_b > 0) AS DOUBLE) AS keys_b,
       CAST(count(*) FILTER (WHERE key IS NOT NULL AND n_a > 0 AND n_b > 0) AS DOUBLE) AS keys_both,
       CAST(count(*) FILTER (WHERE key IS NOT NULL) AS DOUBLE) AS keys_either
FROM q"""
UNMATCHED_ROWS_SQL = """
SELECT a.key AS key_a, a.col1_a, a.col2_a, a.loaded_at AS loaded_at_a,
       b.key AS key_b, b.col1_b, b.col2_b, b.loaded_at AS loaded_at_b
FROM side_a a FULL JOIN side_b b ON a.key = b.key
WHERE a.key IS NULL OR b.key IS NULL OR NOT (a.key = b.key)"""
HOT_KEYS_AT_DEFAULT_THRESHOLD_SQL = _PROFILE + """
SELECT key, n_a, n_b,
       CAST(greatest(1, ceil(greatest(n_a / 1e6, n_a * least(n_b, 1e4) / 1e8))) AS BIGINT) AS parts_a,
       CAST(greatest(1, ceil(greatest(n_b / 1e6, n_b * least(n_a, 1e4) / 1e8))) AS BIGINT) AS parts_b
FROM p WHERE key IS NOT NULL AND (greatest(n_a, n_b) >= 1000000 OR n_a * n_b >= 100000000)"""
EXACT_COPIES_SQL = """
SELECT 'a' AS side, key, col1_a AS col1, col2_a AS col2, loaded_at, count(*) AS copies
FROM side_a GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'b' AS side, key, col1_b AS col1, col2_b AS col2, loaded_at, count(*) AS copies
FROM side_b GROUP BY ALL HAVING count(*) > 1"""
_PARENT_KEYS = {"customer": "c_custkey", "orders": "o_orderkey", "part": "p_partkey", "supplier": "s_suppkey",
                "nation": "n_nationkey", "region": "r_regionkey", "documents": "doc_id"}
REFERENCE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_column, '{parent}' AS parent_table, (SELECT count(*) FROM {table}) AS n_rows, "
    f"(SELECT count(*) FROM {table} WHERE {column} IS NULL) AS n_null, "
    f"(SELECT count(*) FROM {table} c WHERE {column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{_PARENT_KEYS[parent]} = c.{column})) AS n_unknown, "
    f"(SELECT count(*) FROM {parent} p WHERE NOT EXISTS "
    f"(SELECT 1 FROM {table} c WHERE p.{_PARENT_KEYS[parent]} = c.{column})) AS n_unused"
    for child, parent in REFERENCES.items() for table, column in [child.split(".")])
