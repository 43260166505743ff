"""The whole join catalogue: 17 statements in three styles, run, written,
counted and cross-checked.

* ``join_catalogue`` writes each statement's full result to its own folder
  of the run's folder and reports each written row count.
* ``join_forms_agree`` checks that the forms of each kind give equal bags.
* ``join_identity_checks`` checks the identities that define outer joins.

Bag equality is checked with order-free fingerprints
(``functions.fingerprint``): one map-side aggregation per result instead of
shuffling every row of every result.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joinery import kinds
from joinery.functions.fingerprint import H1, H2, N, fingerprint
from joinery.operators.joins import anti_join, pad
from joinery.operators.pair import JoinPair
from joinery.operators.sql import anti_via_left_join_pair, semi_via_exists_pair, sql_join_pair
from joinery.plans import sides as S
from joinery.session import folder_exists, publish, run_folder

log = logging.getLogger("joinery")

DATAFRAME, SPARK_SQL, STANDARD_SQL = "dataframe", "spark_sql", "standard_sql"
CONCURRENT_WRITES = 4

Build = Callable[[SparkSession, str, JoinPair], DataFrame]


def _dataframe(how: str) -> Build:
    def build(spark: SparkSession, base_dir: str, pair: JoinPair) -> DataFrame:
        return pair.join(how, suffixes=S.SUFFIXES)
    return build


def _spark_sql(keywords: str) -> Build:
    def build(spark: SparkSession, base_dir: str, pair: JoinPair) -> DataFrame:
        return sql_join_pair(spark, pair, keywords, suffixes=S.SUFFIXES)
    return build


def _own(query: Callable[[SparkSession, str], DataFrame]) -> Build:
    def build(spark: SparkSession, base_dir: str, pair: JoinPair) -> DataFrame:
        return query(spark, base_dir)
    return build


def _anti_via_left_join(spark: SparkSession, base_dir: str, pair: JoinPair) -> DataFrame:
    return anti_via_left_join_pair(spark, pair)


def _semi_via_exists(spark: SparkSession, base_dir: str, pair: JoinPair) -> DataFrame:
    return semi_via_exists_pair(spark, pair)


# (statement, style, kind, build) for the 17 statements of the catalogue.
# Equi-joins read one prepared pair of sides; cross joins read side_c as is.
STATEMENTS: list[tuple[str, str, str, Build]] = [
    ("join_inner", DATAFRAME, kinds.INNER, _dataframe("inner")),
    ("join_left", DATAFRAME, kinds.LEFT, _dataframe("left")),
    ("join_right", DATAFRAME, kinds.RIGHT, _dataframe("right")),
    ("join_full", DATAFRAME, kinds.FULL, _dataframe("full")),
    ("join_anti", DATAFRAME, kinds.LEFT_ANTI, _dataframe("left_anti")),
    ("join_semi", DATAFRAME, kinds.LEFT_SEMI, _dataframe("left_semi")),
    ("join_cross", DATAFRAME, kinds.CROSS, _own(S.join_cross)),
    ("sql_join_inner", SPARK_SQL, kinds.INNER, _spark_sql("INNER")),
    ("sql_join_left", SPARK_SQL, kinds.LEFT, _spark_sql("LEFT")),
    ("sql_join_right", SPARK_SQL, kinds.RIGHT, _spark_sql("RIGHT")),
    ("sql_join_full", SPARK_SQL, kinds.FULL, _spark_sql("FULL")),
    ("sql_join_anti", SPARK_SQL, kinds.LEFT_ANTI, _spark_sql("LEFT ANTI")),
    ("sql_join_semi", SPARK_SQL, kinds.LEFT_SEMI, _spark_sql("LEFT SEMI")),
    ("sql_join_cross", SPARK_SQL, kinds.CROSS, _own(S.sql_join_cross)),
    ("std_anti_via_left_join", STANDARD_SQL, kinds.LEFT_ANTI, _anti_via_left_join),
    ("std_semi_via_exists", STANDARD_SQL, kinds.LEFT_SEMI, _semi_via_exists),
    ("std_cross_via_full_join", STANDARD_SQL, kinds.CROSS, _own(S.std_cross_via_full_join)),
]

REPORT_SCHEMA = T.StructType([
    T.StructField("statement", T.StringType(), False),
    T.StructField("style", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("n_rows", T.LongType(), False),
])


def join_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all 17 statements, write each full result, report written sizes.

    Each result is written to a staging folder and gets its own name in the
    run's folder only when it is complete, so no statement's folder ever
    holds doubled or partial output.  A stopped run that is started again
    under the same name (``session.run_folder``) writes only the statements
    that are missing.  The report itself is written last.

    side_a and side_b are prepared once (salted where keys are hot, and
    written as tables bucketed on key into the run folder), so the fourteen
    equi-join statements shuffle neither side again.
    """
    run = run_folder(spark, "join_catalogue")
    staging = f"{run}/_staging/{uuid.uuid4().hex[:12]}"
    S.register_sides(spark, base_dir)
    pair = S.side_pair(spark, base_dir, persist=True, folder=f"{staging}/_prepared")
    statements = [(name, style, kind, None if folder_exists(spark, f"{run}/{name}") else build(spark, base_dir, pair))
                  for name, style, kind, build in STATEMENTS]

    def write(item):
        name, style, kind, df = item
        folder = f"{run}/{name}"
        if df is not None:
            # The results repeat the rows of both sides many times; a stronger codec keeps them small.
            df.write.option("compression", "zstd").parquet(f"{staging}/{name}")
            publish(spark, f"{staging}/{name}", folder)
        n = spark.read.parquet(folder).count()  # parquet footers answer this
        log.info("join_catalogue %s: %d rows in %s", name, n, folder)
        return name, style, kind, n

    # The statements are independent Spark jobs; running a few at once
    # keeps the cluster busy while one job waits on its last tasks.
    try:
        with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
            rows = list(pool.map(write, statements))
    finally:
        pair.release()
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    if not folder_exists(spark, f"{run}/_report"):
        report.coalesce(1).write.parquet(f"{staging}/_report")
        publish(spark, f"{staging}/_report", f"{run}/_report")
    return spark.read.parquet(f"{run}/_report")


def join_forms_agree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kind: how many forms it has, the DataFrame form's row count, and
    whether all its forms return the same bag of rows."""
    S.register_sides(spark, base_dir)
    pair = S.side_pair(spark, base_dir)
    prints = [fingerprint(build(spark, base_dir, pair))
              .select(F.lit(name).alias("statement"), F.lit(style).alias("style"), F.lit(kind).alias("kind"),
                      N, H1, H2)
              for name, style, kind, build in STATEMENTS]
    allp = prints[0]
    for p in prints[1:]:
        allp = allp.unionAll(p)
    return (allp.groupBy("kind")
                .agg(F.count(F.lit(1)).cast("int").alias("n_forms"),
                     F.max(F.when(F.col("style") == DATAFRAME, F.col(N))).alias("n_rows"),
                     (F.count_distinct(N, H1, H2) == 1).alias("agree")))


def join_identity_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three identities of outer joins, checked on fingerprints:
    left = inner + unmatched A; right = inner + unmatched B;
    full = left + unmatched B (each unmatched row padded)."""
    a, b, _ = S.sides(spark, base_dir)
    a_names = ["key_a", "col1_a", "col2_a", "loaded_at_a"]
    b_names = ["key_b", "col1_b", "col2_b", "loaded_at_b"]
    pair = S.side_pair(spark, base_dir)
    only_a = pad(pair.join("left_anti"), b, True, a_names, b_names)
    only_b = pad(anti_join(b, a, "key"), a, False, b_names, a_names)
    parts = (("inner", pair.join("inner", suffixes=S.SUFFIXES)), ("left", pair.join("left", suffixes=S.SUFFIXES)),
             ("right", pair.join("right", suffixes=S.SUFFIXES)), ("full", pair.join("full", suffixes=S.SUFFIXES)),
             ("only_a", only_a), ("only_b", only_b))
    prints = None
    for name, df in parts:
        p = fingerprint(df).select(F.lit(name).alias("part"), N, H1, H2)
        prints = p if prints is None else prints.unionAll(p)
    # One row holding every part's fingerprint.
    wide = prints.agg(*[F.max(F.when(F.col("part") == name, F.col(c))).alias(f"{name}_{c}")
                        for name, _ in parts for c in (N, H1, H2)])

    def identity(label: str, lhs: str, rhs: tuple[str, str]):
        total = {c: F.col(f"{rhs[0]}_{c}") + F.col(f"{rhs[1]}_{c}") for c in (N, H1, H2)}
        holds = F.lit(True)
        for c in (N, H1, H2):
            holds = holds & (F.col(f"{lhs}_{c}") == total[c])
        return F.struct(F.lit(label).alias("identity"), F.col(f"{lhs}_{N}").alias("n_lhs"),
                        total[N].cast("long").alias("n_rhs"), holds.alias("holds"))

    checks = F.array(identity("left_is_inner_plus_unmatched_left", "left", ("inner", "only_a")),
                     identity("right_is_inner_plus_unmatched_right", "right", ("inner", "only_b")),
                     identity("full_is_left_plus_unmatched_right", "full", ("left", "only_b")))
    return wide.select(F.explode(checks).alias("c")).select("c.identity", "c.n_lhs", "c.n_rhs", "c.holds")


# What each query returns, as DuckDB SQL over side_a, side_b and side_c.

def _count_sql(kind: str) -> str:
    return {kinds.INNER: S.INNER_PAIRS_SQL, kinds.LEFT: S.LEFT_PAIRS_SQL, kinds.RIGHT: S.RIGHT_PAIRS_SQL,
            kinds.FULL: S.FULL_PAIRS_SQL, kinds.LEFT_ANTI: S.UNMATCHED_A_ROWS_SQL,
            kinds.LEFT_SEMI: S.MATCHED_A_ROWS_SQL, kinds.CROSS: S.A_CROSS_C_SQL}[kind]


STATEMENT_SIZES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS statement, '{style}' AS style, '{kind}' AS kind, "
    f"(SELECT count(*) FROM ({_count_sql(kind)})) AS n_rows"
    for name, style, kind, _ in STATEMENTS)

FORMS_PER_KIND_SQL = "\nUNION ALL\n".join(
    f"SELECT '{kind}' AS kind, CAST({n} AS INTEGER) AS n_forms, "
    f"(SELECT count(*) FROM ({_count_sql(kind)})) AS n_rows, true AS agree"
    for kind, n in ((kinds.INNER, 2), (kinds.LEFT, 2), (kinds.RIGHT, 2), (kinds.FULL, 2),
                    (kinds.LEFT_ANTI, 3), (kinds.LEFT_SEMI, 3), (kinds.CROSS, 3)))

OUTER_JOIN_IDENTITIES_SQL = f"""
WITH c AS (SELECT (SELECT count(*) FROM ({S.INNER_PAIRS_SQL})) AS n_inner,
                  (SELECT count(*) FROM ({S.LEFT_PAIRS_SQL})) AS n_left,
                  (SELECT count(*) FROM ({S.RIGHT_PAIRS_SQL})) AS n_right,
                  (SELECT count(*) FROM ({S.FULL_PAIRS_SQL})) AS n_full,
                  (SELECT count(*) FROM ({S.UNMATCHED_A_ROWS_SQL})) AS n_only_a,
                  (SELECT count(*) FROM side_b b WHERE NOT EXISTS
                      (SELECT 1 FROM side_a a WHERE a.key = b.key)) AS n_only_b)
SELECT 'left_is_inner_plus_unmatched_left' AS identity, n_left AS n_lhs, n_inner + n_only_a AS n_rhs,
       true AS holds FROM c
UNION ALL SELECT 'right_is_inner_plus_unmatched_right', n_right, n_inner + n_only_b, true FROM c
UNION ALL SELECT 'full_is_left_plus_unmatched_right', n_full, n_left + n_only_b, true FROM c"""
