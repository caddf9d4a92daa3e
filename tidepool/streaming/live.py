"""Live counts of distinct users, per-key daily counts, and the import of log files.

Who was seen already is kept in checkpointed state, so a user who comes back in a later
batch, after a restart or through a resent message is not counted again. Nothing is dropped
for lateness, so that state grows with the number of distinct users per window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.operators.keyed import update_rows
from tidepool.operators.windows import duration_us, pane_index
from tidepool.plans import ingest
from tidepool.sinks.batches import add_to_totals, read_batches, read_totals, write_batch
from tidepool.streaming.jobs import _counted, _events, _replay_job, _start, state_bucket
from tidepool.streaming.replay import split_markers


def _with_rejects(rows: DataFrame, parsed: ingest.Parsed) -> DataFrame:
    """``row`` and ``reject`` in one stream, so both are written under one checkpoint."""
    rejects = parsed.rejected()
    row, reject = F.struct(*rows.columns), F.struct(*rejects.columns)
    return rows.select(row.alias("row"), F.lit(None).cast(rejects.select(reject.alias("r")).schema[0].dataType).alias("reject")).unionByName(
        rejects.select(F.lit(None).cast(rows.select(row.alias("r")).schema[0].dataType).alias("row"), reject.alias("reject")))


def _start_split(both: DataFrame, sink: str, checkpoint: str, handle) -> StreamingQuery:
    """Rejected messages go to ``<sink>/rejects``, the other rows to ``handle``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.filter("reject is not null").select("reject.*"), f"{sink}/rejects", batch_id)
        handle(batch.filter("row is not null").select("row.*"), batch_id)
        batch.unpersist()

    return _start(both, sink, checkpoint, "append", handler=write)


# ---------------------------------------------------------------- distinct users

def start_unique_visitors(stream: DataFrame, sink: str, checkpoint: str, size: str = "1 hour") -> StreamingQuery:
    """Distinct viewers of every window so far, open windows included.

    The table ``<sink>/windows`` is current after each micro-batch; see
    :func:`unique_visitors_result`."""
    size_us = duration_us(size)
    msgs, _ = split_markers(stream)
    parsed = ingest.parse_user_behavior(msgs)
    end = F.timestamp_micros((pane_index("ts", size_us) + 1) * F.lit(size_us))
    seen = parsed.accepted().filter(F.col("behavior") == "pv").select(end.alias("window_end"), "user_id").dropDuplicates()

    def count(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("window_end").agg(F.count(F.lit(1)).alias("uv"))
        add_to_totals(new, f"{sink}/windows", batch_id, ["window_end"], ["uv"])

    return _start_split(_with_rejects(seen, parsed), sink, checkpoint, count)


def unique_visitors_result(spark: SparkSession, sink: str) -> DataFrame:
    totals = read_totals(spark, f"{sink}/windows")
    return spark.createDataFrame([], "window_end TIMESTAMP, uv BIGINT") if totals is None else totals


def start_distinct_buyers(stream: DataFrame, sink: str, checkpoint: str, dashboard: DataFrame) -> StreamingQuery:
    """Distinct buyers of every day so far (``<sink>/days``), and over all days.

    The latter is written into row 0 of ``dashboard`` (``id``, ``count``) after each
    micro-batch, by update only: without such a row, the dashboard stays as it is. An order
    without a uid adds no buyer, but its day has a row."""
    msgs, _ = split_markers(stream)
    parsed = ingest.parse_order_changes(msgs)
    day_end = F.to_timestamp(F.date_add(F.to_date("ts"), 1))
    # each buyer once for the day, and once for all days (without a window end)
    ends = F.explode(F.array(day_end, F.lit(None).cast("timestamp"))).alias("window_end")
    seen = parsed.accepted().select(ends, "uid").dropDuplicates()

    def count(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("window_end").agg(F.count("uid").alias("buyers"))
        totals = add_to_totals(new, f"{sink}/days", batch_id, ["window_end"], ["buyers"])
        change = totals.filter("window_end is null").select(F.lit(0).cast(dashboard.schema["id"].dataType).alias("id"), F.col("buyers").alias("count"))
        write_batch(update_rows(dashboard, change, ["id"]), f"{sink}/dashboard", batch_id)

    return _start_split(_with_rejects(seen, parsed), sink, checkpoint, count)


def distinct_buyers_result(spark: SparkSession, sink: str) -> DataFrame:
    totals = read_totals(spark, f"{sink}/days")
    if totals is None:
        return spark.createDataFrame([], "window_end TIMESTAMP, buyers BIGINT")
    return totals.filter("window_end is not null")


def buyers_dashboard(spark: SparkSession, sink: str) -> DataFrame | None:
    return read_totals(spark, f"{sink}/dashboard")


# ---------------------------------------------------------------- counts from the n-th event on

# times in microseconds, since pandas holds none after 2262
THRESHOLD_OUT = "user_id LONG, window_end LONG, msg_partition INT, msg_offset LONG, ts LONG, count LONG, early BOOLEAN"


def _after_threshold(n: int, boundary_offset_hours: int, size_us: int):
    names = [f.name for f in T.StructType.fromDDL(THRESHOLD_OUT)]
    day = 86_400_000_000

    def fn(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        end = int(key[1])
        shift = boundary_offset_hours * 3_600_000_000
        boundary = ((end - size_us + shift) // day + 1) * day - shift
        counters = np.frombuffer(state.get[0] if state.exists else b"", "int64").reshape(-1, 3)
        users = {user: (seen, cleared) for user, seen, cleared in counters.tolist()}
        rows = pd.concat(list(frames), ignore_index=True).sort_values(["t", "msg_partition", "msg_offset"], kind="stable")
        counts, early = [], []
        for user, t in zip(rows["user_id"].tolist(), rows["t"].tolist()):
            seen, cleared = users.get(user, (0, False))
            seen += 1
            late = t >= boundary or t == end - 1000
            if late and (cleared or seen < n):
                counts.append(1 if cleared else seen)
                early.append(True)
                cleared = True
            else:
                counts.append(seen if seen >= n else 0)
                early.append(False)
            users[user] = seen, cleared
        state.update((np.array([(user, *own) for user, own in users.items()], "int64").tobytes(),))
        state.setTimeoutTimestamp(max(end // 1000, int(state.getCurrentWatermarkMs()) + 1))
        out = rows.assign(window_end=end, ts=rows["t"], count=counts, early=early)
        yield out.loc[out["count"] > 0, names]

    return fn


def start_counts_after_threshold(stream: DataFrame, sink: str, checkpoint: str, n: int = 2, size: str = "1 day",
                                 boundary_offset_hours: int = 8, delay: str = "10 minutes") -> StreamingQuery:
    """Each user's running count per window at every event from the ``n``-th on, and the early
    emissions after the first midnight in UTC+8, as ``plans.behavior.counts_after_threshold``
    states them. Events count in order within a micro-batch; a user's state is cleared once
    the watermark passes the window's end, and events more than ``delay`` late are dropped.
    An event dated after its arrival moves the watermark to its arrival time only, so one
    wrong clock doesn't make all later events late."""
    size_us = duration_us(size)
    events = _events(stream, lambda m: ingest.parse_user_behavior(m).accepted_with("msg_time"))
    epoch = F.timestamp_seconds(F.lit(0))
    clock = F.when(F.col("ts") < epoch, epoch).otherwise(F.least("ts", "msg_time"))
    kept = events.withColumn("clock", clock).withWatermark("clock", delay).filter(_counted("clock"))
    keyed = kept.select(state_bucket("user_id"), "user_id", ((pane_index("ts", size_us) + 1) * F.lit(size_us)).alias("end"), "clock",
                        F.unix_micros("ts").alias("t"), "msg_partition", "msg_offset")
    out = keyed.groupBy("bucket", "end").applyInPandasWithState(
        _after_threshold(n, boundary_offset_hours, size_us), THRESHOLD_OUT, "users BINARY", "append", GroupStateTimeout.EventTimeTimeout)
    return _start(out, sink, checkpoint, "append")


def counts_after_threshold_result(spark: SparkSession, sink: str) -> DataFrame:
    times = {c: F.timestamp_micros(c) for c in ("window_end", "ts")}
    return read_batches(spark, sink).drop("batch_id").withColumns(times)


# ---------------------------------------------------------------- log files

HIT_COLUMNS = ["ip", "user_id", "ts", "method", "url"]


def _log_lines(lines: DataFrame) -> ingest.Parsed:
    """Access-log lines (``value``, ``file``) parsed as messages without a position."""
    position = [F.lit(None).cast(t).alias(c) for c, t in (("msg_partition", "int"), ("msg_offset", "long"), ("msg_time", "timestamp"))]
    return ingest.parse_access_log(lines.select("value", "file", *position))


def start_access_log_import(spark: SparkSession, folder: str, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Load the text files of ``folder`` into the hits table ``<sink>/hits``, new ones as they
    arrive. Lines that don't parse go to ``<sink>/rejects`` with their file and a reason. With
    ``available_now`` it stops when the files present have been read."""
    lines = spark.readStream.text(folder).select("value", F.col("_metadata.file_path").alias("file"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _log_lines(batch)
        write_batch(parsed.accepted_with("file").select(*HIT_COLUMNS), f"{sink}/hits", batch_id)
        write_batch(parsed.rejected_with("file").select("file", "value", "reason"), f"{sink}/rejects", batch_id)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def imported_hits(spark: SparkSession, sink: str) -> DataFrame:
    rows = read_batches(spark, f"{sink}/hits")
    return spark.createDataFrame([], "ip STRING, user_id STRING, ts TIMESTAMP, method STRING, url STRING") if rows is None else rows.drop("batch_id")


def import_access_logs(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The typed hits of all files in ``folder``, those read by an earlier call with the same
    ``root`` included; only new files are read."""
    from tidepool.session import ensure_utc

    ensure_utc(spark)
    start_access_log_import(spark, folder, root, f"{root}/checkpoint", available_now=True).awaitTermination()
    return imported_hits(spark, root)


# ---------------------------------------------------------------- table jobs

def unique_visitors_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_job(spark, data_dir, "behavior_events", "unique_visitors_stream", start_unique_visitors, unique_visitors_result)


def counts_after_threshold_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_job(spark, data_dir, "behavior_events", "after_threshold_stream", start_counts_after_threshold,
                       counts_after_threshold_result)


def distinct_buyers_stream(spark: SparkSession, data_dir: str, dashboard: DataFrame) -> DataFrame:
    return _replay_job(spark, data_dir, "order_cdc", "distinct_buyers_stream", start_distinct_buyers, distinct_buyers_result,
                       dashboard=dashboard)
