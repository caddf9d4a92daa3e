"""Login risk: bursts of failures and adjacent failures per user.

Input is the login topic parsed by ``ingest.parse_logins``; a failure is an
event whose type is exactly ``fail``. Events of a user are ordered by
``(ts, msg_partition, msg_offset)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.sequences import block_previous, block_running_sum, time_block
from tidepool.operators.windows import duration_us
from tidepool.plans.ingest import LOGINS_SQL, parse_logins
from tidepool.session import ensure_utc
from tidepool.sources.topics import read_messages

ORDER = ["ts", "msg_partition", "msg_offset"]
FAIL = "fail"


def _since_previous() -> Column:
    """Microseconds since the user's last event; null where they don't fit a long."""
    return F.try_subtract(F.unix_micros("ts"), F.unix_micros("prev_ts"))


def consecutive_login_failures(logins: DataFrame, within: str = "2 seconds", block_seconds: int = 3600) -> DataFrame:
    """Every adjacent pair of a user's events where both are failures less
    than ``within`` apart (pairs overlap: three failures give two rows).

    The previous event is found inside hourly blocks with a carried-in last
    event, so an account under attack is spread over many tasks.
    ``user_id, first_partition, first_offset, first_fail, second_fail``.
    """
    w_us = duration_us(within)
    e = logins.select("user_id", "msg_partition", "msg_offset", "ts", "event_type",
                      time_block("ts", block_seconds).alias("_blk"))
    prev = block_previous(e, ["user_id"], "_blk", ORDER, ["ts", "msg_partition", "msg_offset", "event_type"])
    pairs = prev.filter(
        (F.col("event_type") == FAIL) & (F.col("prev_event_type") == FAIL)
        & (_since_previous() < F.lit(w_us)))
    return pairs.select("user_id", F.col("prev_msg_partition").alias("first_partition"),
                        F.col("prev_msg_offset").alias("first_offset"),
                        F.col("prev_ts").alias("first_fail"), F.col("ts").alias("second_fail"))


def _runs(logins: DataFrame, w_us: int, block_seconds: int) -> DataFrame:
    """Each event with its run id: a run is consecutive failures at most
    ``within`` apart, ending at the first non-failure."""
    e = logins.select("user_id", "msg_partition", "msg_offset", "ts",
                      (F.col("event_type") == FAIL).alias("fail"),
                      time_block("ts", block_seconds).alias("_blk"))
    prev = block_previous(e, ["user_id"], "_blk", ORDER, ["ts", "fail"])
    starts = (F.col("prev_ts").isNull() | ~F.col("prev_fail")
              | F.coalesce(_since_previous() > F.lit(w_us), F.lit(True)))
    flagged = prev.withColumn("_new", starts.cast("long"))
    return block_running_sum(flagged, ["user_id"], "_blk", ORDER, {"_run": F.col("_new")})


def _fold_runs(within_us: int, min_failures: int):
    """The bursts of runs whose events arrive in order, with one open burst as all its state."""
    names = ["user_id", "t0", "last", "failures"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, start, last, count = None, 0, 0, 0  # count 0: no burst is open
        users, out = pa.null(), []
        for batch in batches:
            users = batch.schema.field(0).type
            for user, number, t, fail in zip(*(c.to_pylist() for c in batch.columns)):
                if count and ((user, number) != now or t > start + within_us):
                    out.append((now[0], start, last, count))
                    count = 0
                now = user, number
                start, last, count = (start if count else t, t, count + 1) if fail else (0, 0, 0)
            yield table(out, users)
            out = []
        if count:
            yield table([(now[0], start, last, count)], users)

    def table(bursts: list[tuple], users: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*(b for b in bursts if b[3] >= min_failures))) or [()] * 4
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (users, pa.int64(), pa.int64(), pa.int64()))], names=names)

    return run


def login_failure_bursts(logins: DataFrame, min_failures: int = 2, within: str = "2 seconds",
                         block_seconds: int = 3600) -> DataFrame:
    """Bursts of failures: a failure at ``t0`` opens a burst when none is
    open, the burst takes every failure up to ``t0 + within`` inclusive, any
    other event of the user in that span cancels it, and a burst that ends
    with at least ``min_failures`` failures gives one row
    ``user_id, first_fail, last_fail, failures``.

    A non-failure always leaves no burst open, and a gap longer than
    ``within`` closes any open burst, so a user's events split into
    independent *runs*: consecutive failures at most ``within`` apart, ending
    at the first non-failure. Runs are found with a block-split previous-row
    scan and a running sum, dealt out one by one, and read in order with only
    the open burst in memory, however long an attack lasts.
    """
    w_us = duration_us(within)
    # a run of one non-failure has no burst
    runs = _runs(logins, w_us, block_seconds).filter(F.col("fail") | (F.col("_new") == 0))
    ordered = runs.repartition("user_id", "_run").sortWithinPartitions("user_id", "_run", *ORDER)
    kind = logins.schema["user_id"].dataType.simpleString()
    out = ordered.select("user_id", "_run", F.unix_micros("ts").alias("t"), "fail").mapInArrow(
        _fold_runs(w_us, min_failures), f"user_id {kind}, t0 long, last long, failures long")
    return out.select("user_id", F.timestamp_micros("t0").alias("first_fail"),
                      F.timestamp_micros("last").alias("last_fail"), "failures")


# ---------------------------------------------------------------- table jobs

def _logins(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return parse_logins(read_messages(spark, data_dir, "login_events")).accepted()


def consecutive_login_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return consecutive_login_failures(_logins(spark, data_dir))


def login_failure_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return login_failure_bursts(_logins(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statement of the adjacent-failure pairs.

CONSECUTIVE_LOGIN_FAILURES_SQL = f"""
SELECT user_id, pp AS first_partition, po AS first_offset, pts AS first_fail, ts AS second_fail FROM (
  SELECT *, lag(event_type) OVER w AS pe, lag(ts) OVER w AS pts, lag(msg_partition) OVER w AS pp,
         lag(msg_offset) OVER w AS po
  FROM ({LOGINS_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY ts, msg_partition, msg_offset))
WHERE event_type = 'fail' AND pe = 'fail' AND epoch_us(ts) - epoch_us(pts) < 2000000
"""

LOGINS_SQL_BY_QUERY = {"consecutive_login_failures": CONSECUTIVE_LOGIN_FAILURES_SQL}
