"""Every join kind, in every form, on the small golden pair, against the
nested-loop definition; with salting off, on, and forced for every key."""

from collections import Counter
from itertools import product

import pytest
from fixtures import LEFT_ROWS, LEFT_SCHEMA, RIGHT_ROWS, RIGHT_SCHEMA, brute_join

from joinery import kinds
from joinery.operators.joins import join
from joinery.operators.sql import anti_via_left_join, cross_via_full_join, semi_via_exists, sql_join
from joinery.sources.tables import from_rows, register_view

SKEW_MODES = {"plain": dict(skew_safe=False), "default": dict(), "all_hot": dict(hot_rows=1)}


@pytest.fixture(scope="module")
def golden(spark):
    left = register_view(from_rows(spark, LEFT_ROWS, LEFT_SCHEMA), "golden_l")
    right = register_view(from_rows(spark, RIGHT_ROWS, RIGHT_SCHEMA), "golden_r")
    return left, right


def expected(kind):
    if kind == kinds.CROSS:
        return Counter(tuple(lr) + tuple(rr) for lr, rr in product(LEFT_ROWS, RIGHT_ROWS))
    return Counter(brute_join(LEFT_ROWS, RIGHT_ROWS, kind))


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("spelling,kind", kinds.all_how_spellings())
@pytest.mark.parametrize("mode", list(SKEW_MODES))
def test_dataframe_join_every_spelling(golden, spelling, kind, mode):
    left, right = golden
    on = None if kind == kinds.CROSS else "id"
    opts = {} if kind == kinds.CROSS else SKEW_MODES[mode]
    assert bag(join(left, right, on, spelling, **opts)) == expected(kind)


@pytest.mark.parametrize("keywords,kind", kinds.all_sql_keywords())
@pytest.mark.parametrize("mode", list(SKEW_MODES))
def test_sql_join_every_keyword(spark, golden, keywords, kind, mode):
    on = None if kind == kinds.CROSS else "id"
    opts = {} if kind == kinds.CROSS else SKEW_MODES[mode]
    assert bag(sql_join(spark, "golden_l", "golden_r", on, keywords, **opts)) == expected(kind)


@pytest.mark.parametrize("mode", list(SKEW_MODES))
def test_portable_sql_forms(spark, golden, mode):
    opts = SKEW_MODES[mode]
    assert bag(anti_via_left_join(spark, "golden_l", "golden_r", "id", **opts)) == expected(kinds.LEFT_ANTI)
    assert bag(semi_via_exists(spark, "golden_l", "golden_r", "id", **opts)) == expected(kinds.LEFT_SEMI)


def test_cross_via_full_join_is_the_product(spark, golden):
    assert bag(cross_via_full_join(spark, "golden_l", "golden_r")) == expected(kinds.CROSS)


def test_two_sided_results_keep_both_keys_left_first(golden):
    left, right = golden
    df = join(left, right, "id", "right")
    assert df.columns == ["id", "tree", "plot", "id", "bird", "nest"]
    fields = df.schema.fields
    assert fields[0].nullable and not fields[3].nullable  # the padded side becomes nullable


def test_suffixes_rename_clashing_names_only(golden):
    left, right = golden
    df = join(left, right, "id", "full", suffixes=("_l", "_r"))
    assert df.columns == ["id_l", "tree", "plot", "id_r", "bird", "nest"]


def test_semi_and_anti_return_left_columns_only(golden):
    left, right = golden
    assert join(left, right, "id", "semi").columns == ["id", "tree", "plot"]
    assert join(left, right, "id", "anti").columns == ["id", "tree", "plot"]


def test_invalid_arguments_are_rejected(golden):
    left, right = golden
    with pytest.raises(ValueError):
        join(left, right, None, "inner")
    with pytest.raises(ValueError):
        join(left, right, "id", "cross")
    with pytest.raises(ValueError):
        join(left, right, "missing", "inner")
    with pytest.raises(ValueError):
        join(left, right, "id", "sideways")


def test_declared_not_null_is_enforced_for_python_rows(spark):
    with pytest.raises(Exception):
        from_rows(spark, [(None, "x", "y")], LEFT_SCHEMA).collect()


@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "left_anti", "left_semi"])
def test_column_conditions_pass_through(golden, how):
    left, right = golden
    got = bag(join(left, right, left["id"] < right["id"], how, suffixes=("_l", "_r")))
    lw, rw = 3, 3
    pairs = [(lr, rr) for lr in LEFT_ROWS for rr in RIGHT_ROWS if lr[0] < rr[0]]
    if how == "left_semi":
        want = [lr for lr in LEFT_ROWS if any(lr[0] < rr[0] for rr in RIGHT_ROWS)]
    elif how == "left_anti":
        want = [lr for lr in LEFT_ROWS if not any(lr[0] < rr[0] for rr in RIGHT_ROWS)]
    else:
        want = [tuple(lr) + tuple(rr) for lr, rr in pairs]
        if how in ("left", "full"):
            want += [tuple(lr) + (None,) * rw for lr in LEFT_ROWS if not any(lr[0] < rr[0] for rr in RIGHT_ROWS)]
        if how in ("right", "full"):
            want += [(None,) * lw + tuple(rr) for rr in RIGHT_ROWS if not any(lr[0] < rr[0] for lr in LEFT_ROWS)]
    assert got == Counter(want)


def test_sql_aliases_match_regardless_of_case(spark, golden):
    df = spark.sql("SELECT l.id AS l_id, R.bird FROM golden_r r JOIN golden_l L ON L.id = r.id")
    assert sum(bag(df).values()) == sum(expected(kinds.INNER).values())
