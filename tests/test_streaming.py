"""Streaming joins over files the test writes: results equal the batch
definition, and a stop at any point followed by a restart writes every row
exactly once."""

import datetime as dt
import glob
import shutil
import time

import pytest
from bags import assert_same_bag, duck_for
from joinery.sources.tables import LANDED_LINES_SCHEMA, NOTICES_SCHEMA, REPLIES_SCHEMA, SIDE_A_SCHEMA, SIDE_B_SCHEMA
from joinery.streaming import latest
from joinery.streaming.lines import stream_typed_lines
from joinery.streaming.latest import latest_match_stream
from joinery.streaming.runner import StreamOutput, read_table_stream, run, start


def ts(day, minute=0):
    return dt.datetime(2026, 6, day, 0, minute)


# Made-up arrivals: four delivery files of side_a rows, with a hot key (100),
# a NULL key, exact copies and a row that arrives three days late.
A_FILES = [
    [(100, "x", "c1", ts(1)), (1, "p", None, ts(1, 5)), (None, "n", "c2", ts(1, 9))],
    [(100, "x", "c1", ts(2)), (100, "x", "c1", ts(2)), (2, "q", "c3", ts(2, 1))],
    [(3, "r", "c4", ts(3)), (1, "late", "c5", ts(1, 30))],
    [(100, "y", None, ts(4)), (4, "s", "c6", ts(4, 2))],
]
B_ROWS = [(100, "b1", "d1", ts(1)), (100, "b2", "d2", ts(5)), (1, "b3", None, ts(2)), (3, "b4", "d4", ts(3)),
          (None, "b5", "d5", ts(3)), (9, "b6", "d6", ts(4))]


def write_files(spark, folder, files, schema, prefix):
    for i, rows in enumerate(files):
        part = f"{folder}/tmp_{prefix}_{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
        # copy the single data file into the arrival folder under a stable name
        src = glob.glob(f"{part}/*.parquet")[0]
        shutil.copy(src, f"{folder}/{prefix}_{i:03d}.parquet")


@pytest.fixture()
def arrivals(spark, tmp_path):
    folder = str(tmp_path / "landing")
    write_files(spark, folder, A_FILES, SIDE_A_SCHEMA, "side_a")
    static = spark.createDataFrame(B_ROWS, SIDE_B_SCHEMA)
    return folder, static


def all_a_rows():
    return [r for f in A_FILES for r in f]


def test_stream_typed_lines_on_made_up_deliveries(spark, tmp_path):
    # Made-up delivered lines, including a file sent twice under a second name.
    lines = [("drop/f1.csv", 2, "a", " 7 ", "x", None), ("drop/f1.csv", 3, "a", "1e3", "y", "z"),
             ("drop/f1_resent.csv", 2, "a", " 7 ", "x", None), ("drop/f2.csv", 2, "b", None, "w", "v")]
    base = str(tmp_path / "base")
    for part in (lines[:2], lines[2:]):   # a table of two part files
        spark.createDataFrame(part, LANDED_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/landed_lines.parquet")
    typed = stream_typed_lines(spark, base)
    assert sorted(tuple(r) for r in typed.collect()) == [("drop/f1.csv", 2, "a", 7, "x", None),
                                                         ("drop/f1_resent.csv", 2, "a", 7, "x", None)]


@pytest.mark.parametrize("max_files", [None, 1])
def test_batches_do_not_change_the_latest_notice(spark, tmp_path, max_files):
    # Made-up messages of accounts 7 to 9, by hour.  Notice 3 lands after the reply it belongs to, notice 4 too
    # late.  Notice 1 still answers reply 13 weeks later; notices 5 and 6 were sent at one time.
    start, hour = dt.datetime(2026, 6, 1), dt.timedelta(hours=1)

    def message(number, account, written, landed):
        return number, account, f"m{number}", start + written * hour, start + landed * hour
    notices = [message(1, 8, 0, 0), message(2, 7, 10, 10), message(2, 7, 10, 10), message(4, 7, 19, 92), message(3, 7, 20, 92),
               message(6, 7, 300, 300), message(5, 7, 300, 301), message(7, None, 400, 400), message(8, 9, 900, 900)]
    replies = [message(10, 7, 9, 9), message(11, 7, 21, 21), message(11, 7, 21, 21), message(12, 7, 300, 302), message(13, 8, 800, 800),
               message(14, None, 801, 801), message(15, 9, 901, 901), message(16, 7, 902, 902), message(17, 7, 903, 999)]
    for name, rows, schema in (("notices", notices, NOTICES_SCHEMA), ("replies", replies, REPLIES_SCHEMA)):
        for row in rows:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
    got = [(r.reply_id, r.notice_id) for r in latest_match_stream(spark, str(tmp_path), max_files).collect()]
    assert sorted(got) == [(10, None), (11, 3), (11, 3), (12, 6), (13, 1), (14, None), (15, 8), (16, 6)]


def test_accounts_that_share_a_state_keep_their_own_notices(spark, sf_small, monkeypatch):
    monkeypatch.setattr(latest, "GROUPS", 1)
    assert_same_bag(latest_match_stream(spark, sf_small), duck_for(sf_small), latest.REPLIES_WITH_LATEST_NOTICE_SQL)


def test_session_setting_limits_the_files_of_a_batch(spark, tmp_path):
    for k in range(3):
        spark.createDataFrame([(k, "a", "b", None)], SIDE_A_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "side_a.parquet"))
    spark.conf.set("joinery.stream.maxFiles", "1")
    try:
        query = start(read_table_stream(spark, str(tmp_path), "side_a", SIDE_A_SCHEMA), StreamOutput(str(tmp_path / "out")))
        query.awaitTermination()
        assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [1, 1, 1]
    finally:
        spark.conf.unset("joinery.stream.maxFiles")
