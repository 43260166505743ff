"""Each arriving row beside the latest earlier row of another stream with the same key.

Spark's stream joins pair rows within a bounded span of time.  Here the partner may be
as old as it likes but only the latest one counts, so each key keeps a small state of
its own: the last row that no later arrival can displace, the newer ones, and the rows
that still wait for their answer.  It is bounded by the allowed lateness.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from joinery.operators.as_of import as_of_join
from joinery.operators.joins import anti_join, semi_join
from joinery.session import new_run_folder
from joinery.sources.tables import NOTICES_SCHEMA, REPLIES_SCHEMA, read_table
from joinery.streaming.runner import StreamOutput, read_output, read_table_stream, run, use_rocksdb_state

IN_TIME = "INTERVAL 72 HOURS"
# Spark drops rows as old as the watermark, so that trails a little more than the lateness allowed.
WATERMARK = "72 hours 1 second"
MATCHES = "reply_id long, account long, replied_us long, notice_id long, subject string, sent_us long"
KEPT = ("notices array<struct<account: long, sent_us: long, notice_id: long, subject: string>>, "
        "waiting array<struct<replied_us: long, reply_id: long, account: long>>")
# Accounts share a state in so many groups: each call for a state costs far more than the rows in it.
GROUPS = 1 << 13


def answer_replies(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Answers the replies of a group of accounts once no notice sent before them can land any more."""
    notices, waiting = ([tuple(r) for r in kept] for kept in state.get) if state.exists else ([], [])
    for batch in rows:
        for account, is_reply, at, number, subject in zip(*[batch[c] for c in ("account", "is_reply", "at_us", "number", "subject")]):
            if is_reply:
                waiting.append((int(at), int(number), int(account)))
            else:
                notices.append((int(account), int(at), int(number), subject))
    settled = state.getCurrentWatermarkMs() * 1000
    waiting.sort()
    notices = sorted(set(notices), key=lambda n: n[:3])
    places = [n[:2] for n in notices]
    done = bisect_right(waiting, settled, key=lambda r: r[0])
    found = []
    for at, reply_id, account in waiting[:done]:
        place = bisect_right(places, (account, at))
        known = place and places[place - 1][0] == account
        sent, notice_id, subject = notices[place - 1][1:] if known else (None, None, None)
        found.append((reply_id, account, at, notice_id, subject, sent))

    # Later replies are newer than the watermark: of an account's notices before it, only the last can answer them.
    last = [i + 1 == len(notices) or places[i + 1][0] != account or places[i + 1][1] > settled for i, (account, _) in enumerate(places)]
    state.update(([n for n, keep in zip(notices, last) if keep], waiting[done:]))
    if waiting[done:]:
        state.setTimeoutTimestamp(waiting[done][0] // 1000 + 1)
    if found:
        table = pd.DataFrame(found, columns=["reply_id", "account", "replied_us", "notice_id", "subject", "sent_us"])
        yield table.astype({"notice_id": "Int64", "sent_us": "Int64"})


def latest_notices(notices: DataFrame, replies: DataFrame) -> DataFrame:
    """Each reply of a stream with the latest notice sent to its account until then, NULL if none.

    Both streams hold only rows that landed in time.  A reply is passed on once the watermark has
    passed it.  Replies without an account are passed on at once and never meet in one task."""
    sent = notices.where("account is not null").withWatermark("sent_at", WATERMARK).select(
        "account", F.col("sent_at").alias("at"), F.lit(False).alias("is_reply"), F.col("notice_id").alias("number"), "subject")
    written = replies.where("account is not null").withWatermark("replied_at", WATERMARK).select(
        "account", F.col("replied_at").alias("at"), F.lit(True).alias("is_reply"), F.col("reply_id").alias("number"),
        F.lit(None).cast("string").alias("subject"))
    group = F.pmod(F.xxhash64("account"), F.lit(GROUPS))
    messages = sent.unionByName(written).withColumns({"at_us": F.unix_micros("at"), "accounts": group})
    matched = messages.groupBy("accounts").applyInPandasWithState(answer_replies, MATCHES, KEPT, "append", GroupStateTimeout.EventTimeTimeout)
    matched = matched.select("reply_id", "account", F.timestamp_micros("replied_us").alias("replied_at"),
                             "notice_id", "subject", F.timestamp_micros("sent_us").alias("sent_at"))
    unknown = replies.where("account is null").select("reply_id", "account", "replied_at")
    return matched.unionByName(unknown, allowMissingColumns=True)


def latest_notices_at_end(notices: DataFrame, replies: DataFrame) -> DataFrame:
    """The same for whole tables: the answers of replies that still waited when the streams ended."""
    asked = semi_join(notices, replies, "account")
    last = asked.groupBy("account", "sent_at").agg(F.max(F.struct("notice_id", "subject")).alias("notice"))
    found = as_of_join(replies.select("reply_id", "account", F.col("replied_at").alias("at")),
                       last.select("account", F.col("sent_at").alias("at"), "notice"), "account", "at")
    return found.select("reply_id", F.col("account_a").alias("account"), F.col("at_a").alias("replied_at"),
                        "notice.notice_id", "notice.subject", F.col("at_b").alias("sent_at"))


def latest_match_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Replies with the notice they answer: the latest one sent to their account until then.

    Both tables are read as streams.  Rows that landed more than three days after they were written
    are left out; a notice may land after its reply.  Replies of the last three days, which a longer
    stream would answer later, are answered from the tables when the streams end.  ``max_files``
    limits the files read in one batch."""
    use_rocksdb_state(spark)
    out = StreamOutput(new_run_folder(spark, "latest_match_stream"))

    def in_time(read, *limit) -> list[DataFrame]:
        return [read(spark, base_dir, name, schema, *limit).where(F.col("landed_at") <= F.col(written) + F.expr(IN_TIME))
                for name, schema, written in (("notices", NOTICES_SCHEMA, "sent_at"), ("replies", REPLIES_SCHEMA, "replied_at"))]

    matches = latest_notices(*in_time(read_table_stream, max_files))
    run(matches, out)
    answered = read_output(spark, out, matches.schema)
    notices, replies = in_time(read_table)
    latest_notices_at_end(notices, anti_join(replies, answered, "reply_id")).write.parquet(f"{out.folder}/at_end")
    return answered.unionAll(spark.read.schema(matches.schema).parquet(f"{out.folder}/at_end"))


REPLIES_WITH_LATEST_NOTICE_SQL = """
SELECT r.reply_id, r.account, r.replied_at, n.notice.notice_id, n.notice.subject, n.sent_at
FROM (SELECT * FROM replies WHERE landed_at <= replied_at + INTERVAL 72 HOUR) r
ASOF LEFT JOIN (
  SELECT account, sent_at, arg_max({'notice_id': notice_id, 'subject': subject}, notice_id) AS notice
  FROM notices WHERE landed_at <= sent_at + INTERVAL 72 HOUR GROUP BY account, sent_at) n
ON r.account = n.account AND r.replied_at >= n.sent_at
"""
