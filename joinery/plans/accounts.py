"""One current record for each account, kept up to date as deliveries land."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery.plans.deliveries import without_repeated_files
from joinery.plans.lines import JUDGED_LINES_SQL, invalid_lines, judge_lines, valid_lines
from joinery.session import run_folder, write_once
from joinery.sources.tables import read_table

SIDES = ("a", "b")


def by_account(rows: DataFrame, pick: Callable[[Column], Column], *rank: Column) -> DataFrame:
    """One record for each non-NULL key of ``rows`` (``side``, ``key``, ``col1``, ``col2``).

    It holds the number of rows in each side and the payloads of that side's current row:
    the one that ``pick`` (``F.min`` or ``F.max``) takes by ``rank`` and then by its payloads.
    Both are partial aggregates, so a hot key sends one row from each task."""
    found, columns = [], []
    for side in SIDES:
        here = F.col("side") == side
        found += [F.count_if(here).alias(f"n_{side}"), pick(F.when(here, F.struct(*rank, "col1", "col2"))).alias(side)]
        columns += [f"n_{side}", *[F.col(side)[c].alias(f"{c}_{side}") for c in ("col1", "col2")]]
    return rows.where(F.col("key").isNotNull() & F.col("side").isin(*SIDES)).groupBy("key").agg(*found).select("key", *columns)


def accounts_of_sides(side_a: DataFrame, side_b: DataFrame) -> DataFrame:
    """The accounts of two sides (key, two payloads, time of loading), by the latest loaded row of each."""
    rows = side_a.toDF("key", "col1", "col2", "at").withColumn("side", F.lit("a")).unionByName(
        side_b.toDF("key", "col1", "col2", "at").withColumn("side", F.lit("b")))
    return by_account(rows, F.min, F.coalesce(-F.unix_micros("at"), F.lit(2**63 - 1)).alias("age"))


def accounts_of_lines(lines: DataFrame) -> DataFrame:
    """The accounts that typed lines name, by the last line of the last file."""
    return by_account(lines, F.max, F.col("file_name"), F.col("line_no"))


def bring_up_to_date(accounts: DataFrame, delivered: DataFrame) -> DataFrame:
    """``accounts`` with each side that ``delivered`` has lines for replaced by those.

    Everything else stays as it is, so the same delivery twice does what it does once."""
    columns = []
    for side in SIDES:
        new = F.coalesce(F.col(f"new.n_{side}"), F.lit(0)) > 0
        for c in (f"n_{side}", f"col1_{side}", f"col2_{side}"):
            value = F.when(new, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}"))
            columns.append((F.coalesce(value, F.lit(0)) if c.startswith("n_") else value).alias(c))
    return accounts.alias("old").join(delivered.alias("new"), "key", "full").select("key", *columns)


def current_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for each account: how many rows each side has of it, and the current one of each.

    The accounts are written as the sides have them, then brought up to date with the
    delivered lines; lines that can't be typed go to a quarantine with their reason.  Under
    ``joinery.run.name`` a stopped run continues after the last table it wrote whole."""
    folder = run_folder(spark, "current_accounts")
    judged = judge_lines(without_repeated_files(read_table(spark, base_dir, "landed_lines")))
    write_once(invalid_lines(judged), f"{folder}/quarantine")
    before = write_once(accounts_of_sides(*[read_table(spark, base_dir, f"side_{s}") for s in SIDES]), f"{folder}/before")
    return write_once(bring_up_to_date(before, accounts_of_lines(valid_lines(judged))), f"{folder}/accounts")


CURRENT_ACCOUNTS_SQL = JUDGED_LINES_SQL + r""",
delivered AS (
  SELECT side, CAST(val AS INTEGER) AS key, col1_text AS col1, col2_text AS col2, file_name, line_no FROM judged
  WHERE reason IS NULL AND side IN ('a', 'b') AND NOT (regexp_matches(file_name, '_resent\.csv$')
    AND regexp_replace(file_name, '_resent\.csv$', '.csv') IN (SELECT file_name FROM landed_lines))),
sides AS (SELECT 'a' AS side, key, col1_a AS col1, col2_a AS col2, loaded_at FROM side_a
          UNION ALL SELECT 'b', key, col1_b, col2_b, loaded_at FROM side_b),
now AS (
  SELECT *, NULL AS file_name, NULL AS line_no FROM sides s WHERE key IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM delivered d WHERE d.side = s.side AND d.key = s.key)
  UNION ALL SELECT side, key, col1, col2, NULL, file_name, line_no FROM delivered),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY side, key) AS n,
         row_number() OVER (PARTITION BY side, key ORDER BY file_name DESC, line_no DESC, loaded_at DESC,
                            col1 NULLS FIRST, col2 NULLS FIRST) AS place
  FROM now)
SELECT key, coalesce(a.n, 0) AS n_a, a.col1 AS col1_a, a.col2 AS col2_a,
       coalesce(b.n, 0) AS n_b, b.col1 AS col1_b, b.col2 AS col2_b
FROM (SELECT * FROM ranked WHERE side = 'a' AND place = 1) a
FULL JOIN (SELECT * FROM ranked WHERE side = 'b' AND place = 1) b USING (key)"""
