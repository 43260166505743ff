"""NULL keys, many-to-many keys, NULL payloads and empty inputs."""

import pytest
from fixtures import EDGE_CASES, EDGE_LEFT, EDGE_RIGHT

from joinery.operators.joins import join, small_side_fits
from joinery.operators.sql import cross_via_full_join, sql_join
from joinery.sources.tables import register_view

KIND_ORDER = ("inner", "left", "right", "full", "left_anti", "left_semi")


@pytest.mark.parametrize("case", list(EDGE_CASES))
@pytest.mark.parametrize("hot_rows", [None, 1])
def test_edge_case_counts(spark, case, hot_rows):
    lrows, rrows, want = EDGE_CASES[case]
    left = spark.createDataFrame(lrows, EDGE_LEFT)
    right = spark.createDataFrame(rrows, EDGE_RIGHT)
    for kind, n in zip(KIND_ORDER, want):
        assert join(left, right, "k", kind, hot_rows=hot_rows).count() == n, kind
    assert join(left, right, None, "cross").count() == want[6]
    register_view(left, f"edge_l_{case}")
    register_view(right, f"edge_r_{case}")
    for kind, kw, n in zip(KIND_ORDER, ("INNER", "LEFT", "RIGHT", "FULL", "ANTI", "SEMI"), want):
        assert sql_join(spark, f"edge_l_{case}", f"edge_r_{case}", "k", kw, hot_rows=hot_rows).count() == n, kw
    full_on_true = cross_via_full_join(spark, f"edge_l_{case}", f"edge_r_{case}")
    assert full_on_true.count() == want[7]


@pytest.mark.parametrize("max_rows", [0, 100])
def test_full_join_on_true_without_broadcast_keeps_its_meaning(spark, max_rows):
    for case in ("null_keys", "empty_right", "empty_left", "both_empty"):
        lrows, rrows, want = EDGE_CASES[case]
        register_view(spark.createDataFrame(lrows, EDGE_LEFT), "true_l")
        register_view(spark.createDataFrame(rrows, EDGE_RIGHT), "true_r")
        df = cross_via_full_join(spark, "true_l", "true_r", max_broadcast_rows=max_rows)
        assert df.count() == want[7], case
        assert df.columns == ["k", "a", "k", "b"]


def test_null_keys_never_match_even_each_other(spark):
    left = spark.createDataFrame([(None, "p")], EDGE_LEFT)
    right = spark.createDataFrame([(None, "q")], EDGE_RIGHT)
    assert join(left, right, "k", "inner").count() == 0
    assert join(left, right, "k", "anti").count() == 1
    assert join(left, right, "k", "full").count() == 2


def test_broadcast_check_bounds_rows_and_bytes(spark):
    df = spark.createDataFrame([(i, "x" * 100) for i in range(10)], "k int, s string")
    assert small_side_fits(df, 10, 10_000)
    assert not small_side_fits(df, 9, 10_000)          # too many rows
    assert not small_side_fits(df, 10, 500)            # 10 rows of 108 bytes each exceed 500
    assert small_side_fits(spark.createDataFrame([], "k int, s string"), 0, 0)
