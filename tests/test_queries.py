"""Every query over the test tables, compared as a bag with the SQL stated
beside it, run by DuckDB over the same parquet files."""

import os

import pytest
from bags import assert_same_bag, duck_for

from joinery.plans import  messages, sides


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    base = os.path.join(data_root, request.param)
    return base, duck_for(base)


def test_overlap_by_period_is_close_to_exact_counts(spark, tables):
    base, con = tables
    exact = {(r[0], r[1]): r[2:] for r in con.execute(messages.OVERLAP_BY_PERIOD_SQL).fetchall()}
    got = {(r[0], r[1]): r[2:] for r in messages.key_overlap_by_period(spark, base).collect()}
    assert got.keys() == exact.keys()
    for period, counts in exact.items():
        for k, (n, estimate) in enumerate(zip(counts, got[period])):
            assert abs(estimate - n) <= 0.05 * (counts[2] if k == 3 else n), period
