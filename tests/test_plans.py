"""The physical plans Spark chooses for the joins: no nested loops or
Cartesian products for equi-joins, no Python in the plan, filters pushed
into the parquet scan and only the needed columns read."""

import re

import pytest
from bags import assert_same_bag, duck_for

from joinery.operators import skew
from joinery.operators.pair import JoinPair
from joinery.plans import shared, sides


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("threshold", ["-1", "10485760"])
def test_results_do_not_depend_on_broadcasting(spark, sf_small, threshold):
    con = duck_for(sf_small)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        assert_same_bag(sides.join_full(spark, sf_small), con, sides.FULL_PAIRS_SQL)
        assert_same_bag(sides.std_anti_via_left_join(spark, sf_small), con, sides.UNMATCHED_A_ROWS_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_filters_and_columns_reach_the_scan(spark, sf_mid):
    text = plan_text(shared.flagship_large_order_purchases(spark, sf_mid))
    assert "PushedFilters: [IsNotNull(o_totalprice), GreaterThan(o_totalprice,450000.0)" in text or \
        "GreaterThan(o_totalprice,450000" in text
    assert "EqualTo(event_type,purchase)" in text
    assert "ReadSchema: struct<o_custkey:bigint,o_orderstatus:string,o_totalprice:double,o_orderpriority:string>" in text


def test_cross_join_broadcasts_the_checked_small_side(spark, sf_mid):
    text = plan_text(sides.join_cross(spark, sf_mid))
    assert "BroadcastNestedLoopJoin" in text and "BuildRight" in text
    assert "Exchange hashpartitioning" not in text.split("BroadcastExchange")[0]


@pytest.mark.parametrize("hot_rows", [None, 20])
def test_persisted_pair_joins_without_shuffles(spark, sf_small, hot_rows, tmp_path):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    a, b, _ = sides.sides(spark, sf_small)
    pair = JoinPair(a, b, "key", persist=True, hot_rows=hot_rows, folder=str(tmp_path / "pair"))
    try:
        for how in ("inner", "left", "right", "full", "left_anti", "left_semi"):
            df = pair.join(how, suffixes=("_a", "_b"))
            df.count()
            text = plan_text(df)
            # Both sides are bucketed scans of the written preparation: no shuffle at all.
            assert "SortMergeJoin" in text and "Bucketed: true" in text and "Exchange" not in text, how
    finally:
        pair.release()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("query", [sides.join_anti, sides.join_semi, sides.std_semi_via_exists, sides.std_anti_via_left_join],
                         ids=lambda q: q.__name__)
def test_semi_and_anti_joins_without_a_hot_key_are_plain(spark, data_root, query):
    text = plan_text(query(spark, f"{data_root}/sf0.1"))
    assert "_jn_salt" not in text and "Generate" not in text


def test_wide_lines_read_each_table_once(spark, sf_mid, monkeypatch):
    sampled = []
    found = skew.hot_candidates
    monkeypatch.setattr(skew, "hot_candidates", lambda left, *a: sampled.append(left) or found(left, *a))
    shared.enriched_order_lines(spark, sf_mid)
    assert len(sampled) == 7
    assert all("Join" not in df._jdf.queryExecution().analyzed().toString() for df in sampled)


def test_part_pairs_are_counted_in_more_tasks_on_a_larger_table(spark, sf_small, monkeypatch):
    monkeypatch.setattr(shared, "LINES_A_TASK", 100)
    plan = shared.parts_ordered_together(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    tasks = re.search(r"hashpartitioning\(part_1#\d+L, part_2#\d+L, (\d+)\)", plan)
    assert tasks and int(tasks[1]) == spark.read.parquet(f"{sf_small}/lineitem.parquet").count() // 100
