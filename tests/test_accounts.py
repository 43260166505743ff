"""Accounts brought up to date, and the same again after a stop."""

import uuid

import pytest

from joinery.plans import accounts
from joinery.sources.tables import read_table


def test_current_row_among_ties_and_missing_values(spark):
    # Made-up rows: the latest time counts, then the smallest payloads with NULL first.
    a = spark.sql("""SELECT * FROM VALUES (1, 'b', 'x', timestamp'2026-01-02'), (1, 'a', 'y', timestamp'2026-01-02'),
                     (1, 'a', NULL, timestamp'2026-01-02'), (1, NULL, 'z', timestamp'2026-01-01'),
                     (NULL, 'n', 'n', timestamp'2026-01-09') AS t(key, col1_a, col2_a, loaded_at)""")
    b = a.where("false")
    before = accounts.accounts_of_sides(a, b)
    assert [tuple(r) for r in before.collect()] == [(1, 4, "a", None, 0, None, None)]
    lines = spark.sql("""SELECT * FROM VALUES ('f1', 9L, 'b', 1, 'old', 'o'), ('f2', 2L, 'b', 1, 'last', NULL), ('f2', 1L, 'b', 1, 'z', 'z'),
                         ('f1', 1L, 'c', 5, 'no side', '') AS t(file_name, line_no, side, key, col1, col2)""")
    after = accounts.bring_up_to_date(before, accounts.accounts_of_lines(lines))
    assert [tuple(r) for r in after.collect()] == [(1, 4, "a", None, 3, "last", None)]
