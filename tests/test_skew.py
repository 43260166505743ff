"""Salted joins against the nested-loop definition, on tables where one key
holds a third of the rows, NULL keys are common and rows repeat."""

import random
from collections import Counter
from datetime import datetime

import pytest
from fixtures import brute_join
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joinery.operators import skew
from joinery.operators.as_of import as_of_join
from joinery.operators.joins import join, look_up

SCHEMA_L = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])
SCHEMA_R = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("w", T.StringType())])


def skewed_rows(seed, n, hot_share, null_share, prefix):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x = rnd.random()
        if x < hot_share:
            k = 7
        elif x < hot_share + null_share:
            k = None
        else:
            k = rnd.randint(0, 40)
        rows.append((k, f"{prefix}{rnd.randint(0, 3)}"))  # payloads repeat, so exact copies occur
    return rows


CASES = {
    "hot_left": (skewed_rows(1, 300, 0.34, 0.1, "a"), skewed_rows(2, 60, 0.02, 0.1, "b")),
    "hot_both": (skewed_rows(3, 200, 0.34, 0.05, "a"), skewed_rows(4, 150, 0.34, 0.05, "b")),
    "hot_right": (skewed_rows(5, 50, 0.0, 0.2, "a"), skewed_rows(6, 300, 0.34, 0.0, "b")),
    "hot_left_only": ([(7, "a")] * 120 + [(1, "x"), (None, "y")], [(1, "z"), (2, "q")]),
}


@pytest.mark.parametrize("case", list(CASES))
@pytest.mark.parametrize("kind", ["inner", "left", "right", "full", "left_anti", "left_semi"])
def test_salted_join_equals_definition(spark, case, kind):
    lrows, rrows = CASES[case]
    left, right = spark.createDataFrame(lrows, SCHEMA_L), spark.createDataFrame(rrows, SCHEMA_R)
    got = Counter(tuple(r) for r in join(left, right, "k", kind, hot_rows=8).collect())
    assert got == Counter(brute_join(lrows, rrows, kind))


def test_hot_key_is_spread_over_many_salts(spark):
    lrows, rrows = CASES["hot_left"]
    left, right = spark.createDataFrame(lrows, SCHEMA_L), spark.createDataFrame(rrows, SCHEMA_R)
    salted = skew.salt_inputs(left, right, [("k", "k")], "inner", hot_rows=8, hot_pairs=10**9)
    hot_left = salted.left.where(F.col("k") == 7)
    n_hot = hot_left.count()
    per_salt = [r["count"] for r in hot_left.groupBy(skew.SALT).count().collect()]
    assert len(per_salt) == -(-n_hot // 8)      # ceil(rows / hot_rows) salts
    assert max(per_salt) <= 8 + 1               # dealt evenly
    # every right row of the hot key is copied once per salt
    hot_right = salted.right.where(F.col("k") == 7)
    n_right = right.where(F.col("k") == 7).count()
    assert hot_right.count() == n_right * len(per_salt)


def test_more_hot_keys_than_can_be_listed_are_all_split(spark, monkeypatch):
    monkeypatch.setattr(skew, "MOST_LISTED", 3)
    lrows, rrows = CASES["hot_both"]
    left, right = spark.createDataFrame(lrows, SCHEMA_L), spark.createDataFrame(rrows, SCHEMA_R)
    cands = skew.hot_candidates(left, right, [("k", "k")], "full", 2, 10**9)
    assert cands.keys is None and cands.any_for("full")
    counts = Counter(k for k, _ in lrows), Counter(k for k, _ in rrows)
    hot = skew.hot_keys(left, right, [("k", "k")], "full", 2, 10**9, cands).collect()
    assert {r["_jn_k0"] for r in hot} == {k for c in counts for k, n in c.items() if k is not None and n >= 2}
    got = Counter(tuple(r) for r in join(left, right, "k", "full", hot_rows=2).collect())
    assert got == Counter(brute_join(lrows, rrows, "full"))


@pytest.mark.parametrize("kind", ["inner", "left", "right", "full"])
def test_key_frequent_on_both_sides_is_split_by_pairs(spark, kind):
    lrows = [(7, f"a{i}") for i in range(90)] + [(1, "x"), (None, "n")]
    rrows = [(7, f"b{i}") for i in range(80)] + [(2, "y"), (None, "m")]
    left, right = spark.createDataFrame(lrows, SCHEMA_L), spark.createDataFrame(rrows, SCHEMA_R)
    assert skew.hot_candidates(left, right, [("k", "k")], kind, 100, 400).keys == ((7,),)
    salted = skew.salt_inputs(left, right, [("k", "k")], kind, hot_rows=100, hot_pairs=400)
    cells = (salted.left.where("k = 7").groupBy(skew.SALT).agg(F.count("*").alias("l"))
             .join(salted.right.where("k = 7").groupBy(skew.SALT).agg(F.count("*").alias("r")), skew.SALT).collect())
    assert len(cells) == 5 * 4 and sum(c["l"] * c["r"] for c in cells) == 90 * 80
    assert max(c["l"] * c["r"] for c in cells) <= 2 * 400
    got = Counter(tuple(r) for r in join(left, right, "k", kind, hot_rows=100, hot_pairs=400).collect())
    assert got == Counter(brute_join(lrows, rrows, kind))


def test_null_keys_are_spread(spark):
    rows = [(None, "n")] * 500 + [(1, "x")]
    left = spark.createDataFrame(rows, SCHEMA_L)
    right = spark.createDataFrame([(1, "y")], SCHEMA_R)
    cands = skew.hot_candidates(left, right, [("k", "k")], "left", 100, 10**6)
    assert cands.keys == () and cands.nulls_left and cands.any_for("left") and not cands.any_for("inner")
    salted = skew.salt_inputs(left, right, [("k", "k")], "left", hot_rows=10**6, hot_pairs=10**9)
    assert salted.left.where(F.col("k").isNull()).select(skew.SALT).distinct().count() > 100
    assert join(left, right, "k", "left").count() == 501


def test_multi_column_keys(spark):
    left = spark.createDataFrame([("a", 1, "p"), ("a", 2, "q"), ("b", 1, "r"), ("a", 1, "s")], "s string, k int, v string")
    right = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), (None, 1, "z")], "s string, k int, w string")
    got = Counter(tuple(r) for r in join(left, right, ["s", "k"], "left", hot_rows=1).collect())
    assert got == Counter([("a", 1, "p", "a", 1, "x"), ("a", 1, "s", "a", 1, "x"),
                           ("a", 2, "q", None, None, None), ("b", 1, "r", None, None, None)])


def test_sampled_candidates_find_the_hot_key_and_stay_exact(spark):
    # 6000 rows of key 5, 100 rows each of 60 other keys, 400 NULL keys.
    lrows = [(5, f"h{i % 7}") for i in range(6000)] + [(k, "c") for k in range(100, 160) for _ in range(100)] \
        + [(None, "n")] * 400
    rrows = [(5, "r5"), (5, "r5"), (100, "r100"), (999, "r999")]
    left, right = spark.createDataFrame(lrows, SCHEMA_L), spark.createDataFrame(rrows, SCHEMA_R)
    cands = skew.hot_candidates(left, right, [("k", "k")], "full", 1000, 10**9)   # samples 6.4% of rows
    assert cands.keys == ((5,),) and not cands.nulls_left and not cands.nulls_right
    got = Counter(tuple(r) for r in join(left, right, "k", "full", hot_rows=1000).collect())
    assert got == Counter(brute_join(lrows, rrows, "full"))
    hot = skew.hot_keys(left, right, [("k", "k")], "full", 1000, 10**9, cands).collect()
    assert [(r["_jn_k0"], r["_jn_na"], r["_jn_nb"], r["_jn_left_parts"], r["_jn_right_parts"]) for r in hot] \
        == [(5, 6000, 2, 6, 1)]


def test_salts_do_not_depend_on_shuffle_order(spark):
    lrows, rrows = CASES["hot_left"]
    left = spark.createDataFrame(lrows, SCHEMA_L).repartition(5, "v")  # rows arrive in shuffle order
    right = spark.createDataFrame(rrows, SCHEMA_R)
    salted = skew.salt_inputs(left, right, [("k", "k")], "full", hot_rows=8, hot_pairs=10**9)
    assert "Sort [" in salted.left._jdf.queryExecution().optimizedPlan().toString()
    first = Counter(tuple(r) for r in salted.left.collect())
    second = Counter(tuple(r) for r in salted.left.collect())
    assert first == second


@pytest.mark.parametrize("hot_rows", [None, 8])
@pytest.mark.parametrize("case", list(CASES))
def test_look_up_is_a_left_join_to_unique_keys(spark, case, hot_rows):
    lrows, rrows = CASES[case][0], [(k, f"r{k}") for k in range(0, 41, 2)] + [(7, "hot"), (None, "n")]
    left, table = spark.createDataFrame(lrows, SCHEMA_L), spark.createDataFrame(rrows, SCHEMA_R)
    got = Counter(tuple(r) for r in look_up(left, table, "k", suffixes=("_l", "_r"), hot_rows=hot_rows).collect())
    assert got == Counter(brute_join(lrows, rrows, "left"))


def test_rows_of_one_key_and_time_are_dealt_over_tasks(spark):
    # a bulk load: one account, one load time; made up for this test
    loaded = datetime(2026, 6, 1, 12, 30)
    a = spark.createDataFrame([(7, f"a{i % 50}", loaded) for i in range(600)] + [(None, "n", loaded), (7, "early", datetime(2026, 1, 1))],
                              "k int, v string, at timestamp")
    b = spark.createDataFrame([(7, "old", datetime(2026, 5, 1)), (7, "now", loaded), (7, "now2", loaded), (7, "later", datetime(2026, 7, 1))],
                              "k int, w string, at timestamp")
    old = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        split, whole = (as_of_join(a, b, "k", "at", hot_rows=n) for n in (20, None))
        assert Counter(map(tuple, split.collect())) == Counter(map(tuple, whole.collect()))
        assert Counter(r["w"] for r in split.collect()) == {"now": 600, None: 2}
        per_task = [r["count"] for r in split.where("w = 'now'").groupBy(F.spark_partition_id()).count().collect()]
        assert len(per_task) >= 4 and max(per_task) < 400
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
