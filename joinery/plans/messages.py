"""Reports on the messages sent to accounts and received from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery.session import new_run_folder
from joinery.sources.tables import NOTICES_SCHEMA, REPLIES_SCHEMA, read_table

# A sketch holds 2**14 hashes at most; up to as many accounts it is exact, then within about 1% (2% at worst).
SKETCH_SIZE = 14
PERIODS = (1, 7, 28)


def daily_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """A mergeable sketch of each day's accounts: ``day``, ``notified`` and ``replied``, NULL on days without any."""
    def side(name: str, schema, written: str, column: str) -> DataFrame:
        rows = read_table(spark, base_dir, name, schema).groupBy(F.to_date(written).alias("day"))
        return rows.agg(F.theta_sketch_agg("account", SKETCH_SIZE).alias(column))

    return side("notices", NOTICES_SCHEMA, "sent_at", "notified").join(side("replies", REPLIES_SCHEMA, "replied_at", "replied"), "day", "full")


def overlap_by_period(days: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Estimated accounts for each day and the periods up to it, from daily sketches alone."""
    ends = F.explode(F.array(*[F.struct(F.lit(p).alias("days"), F.lit(back).alias("back")) for p in periods for back in range(p)])).alias("end")
    covered = days.select("*", ends).select(F.date_add("day", F.col("end.back")).alias("last_day"), "end.days", "notified", "replied")
    covered = covered.join(days.select(F.col("day").alias("last_day")), "last_day")
    merged = covered.groupBy("last_day", "days").agg(*[F.theta_union_agg(c, SKETCH_SIZE).alias(c) for c in ("notified", "replied")])

    def size(sketch: str | Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return merged.select("last_day", "days", size("notified").alias("accounts_notified"), size("replied").alias("accounts_replied"),
                         size(F.theta_union("notified", "replied", SKETCH_SIZE)).alias("accounts_either"),
                         size(F.theta_intersection("notified", "replied")).alias("accounts_both"))


def key_overlap_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each day and the week and four weeks up to it: accounts that got notices, that replied, and that did both.

    The daily sketches are written to the run's folder, from which any other period can be estimated without the tables."""
    folder = new_run_folder(spark, "key_overlap_by_period")
    days = daily_sketches(spark, base_dir)
    days.write.parquet(f"{folder}/days")
    return overlap_by_period(spark.read.schema(days.schema).parquet(f"{folder}/days"))


OVERLAP_BY_PERIOD_SQL = """
WITH m AS (SELECT account, CAST(sent_at AS DATE) AS day, true AS notice FROM notices
           UNION ALL SELECT account, CAST(replied_at AS DATE), false FROM replies),
ends AS (SELECT DISTINCT day AS last_day, days FROM m, (SELECT unnest([1, 7, 28]) AS days)),
per AS (SELECT last_day, days, account, bool_or(notice) AS notified, bool_or(NOT notice) AS replied
        FROM ends JOIN m ON m.day <= last_day AND m.day > last_day - CAST(days AS INTEGER) GROUP BY ALL)
SELECT last_day, days, count(*) FILTER (notified AND account IS NOT NULL), count(*) FILTER (replied AND account IS NOT NULL),
       count(account), count(*) FILTER (notified AND replied AND account IS NOT NULL) FROM per GROUP BY ALL"""
