"""Structured Streaming forms of the jobs.

Each ``start_*`` function takes a stream of topic messages (from Kafka via
``sources.topics.read_topic``, or a replay stream with end-of-input markers
from ``streaming.replay``), a sink folder and a checkpoint folder, and starts
the query. Results go through ``foreachBatch`` into batch-id folders
(``sinks.batches``), so a batch replayed after a failure overwrites its own
output and totals are exact after any restart. Each ``*_result`` function
reads a sink back as the job's table.

Windowed counts run in *update* mode with an event-time watermark: late rows
for windows the watermark has passed are dropped, and every touched window is
upserted after each micro-batch. Sliding windows with hundreds or thousands
of windows per row are summed per micro-batch and added to a stored table of
windows, so no row is copied into all its windows and none of them is held in
state.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.functions.parsing import floor_div
from tidepool.functions.times import format_time
from tidepool.operators.ranking import top_n
from tidepool.operators.windows import duration_us, pane_index, sliding_aggregate, windows_from_changes
from tidepool.plans import ingest
from tidepool.plans.calls import mirror_calls, read_store, store_calls, stored_calls
from tidepool.plans.cdn import MINUTE_LABEL, traffic_documents
from tidepool.sinks.batches import add_to_totals, committed_attempts, latest_by_key, read_batches, read_totals, write_batch
from tidepool.streaming.replay import split_markers, with_markers

ORDER = ["ts", "msg_partition", "msg_offset"]


def _start(df: DataFrame, sink: str, checkpoint: str, mode: str = "update", name: str | None = None,
           handler=None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        if handler is not None:
            handler(batch, batch_id)
        else:
            write_batch(batch, sink, batch_id)

    w = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.start()


def _events(stream: DataFrame, parser) -> DataFrame:
    """Parsed events of a message stream plus end-of-input markers."""
    msgs, markers = split_markers(stream)
    parsed = parser(msgs)
    return with_markers(parsed, markers)


# ---------------------------------------------------------------- windowed counts with lateness

def _counted(time: str = "ts") -> Column:
    """Events that aren't end-of-input markers. Naming the watermark's column, which is never
    null, keeps the filter above the watermark, so that markers move it."""
    return ~F.col("is_marker") | F.col(time).isNull()


def start_windowed_counts(events: DataFrame, keys: list[str], size: str, slide: str, delay: str,
                          sink: str, checkpoint: str, measures: dict | None = None, final=None) -> StreamingQuery:
    """Counts (or sums) per key and window under a watermark of
    ``max event time - delay``; rows for windows the watermark has reached
    are dropped. Changed windows are upserted after every batch; with
    ``final``, each window goes to that handler once, when it has closed."""
    measures = measures or {"cnt": F.count(F.lit(1))}
    wm = events.withWatermark("ts", delay).filter(_counted())
    agg = wm.groupBy(F.window("ts", size, slide).alias("w"), *keys).agg(
        *[m.alias(n) for n, m in measures.items()])
    out = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, *measures)
    return _start(out, sink, checkpoint, "append" if final else "update", handler=final)


def greatest_before(batch: DataFrame, root: str, batch_id: int) -> int | None:
    """The greatest event time (microseconds) of the earlier micro-batches. That of this one
    is stored at ``root``, so a batch that runs again gets the same answer."""
    earlier = read_batches(batch.sparkSession, root)
    mark = None
    if earlier is not None:
        mark = earlier.filter(F.col("batch_id") < batch_id).agg(F.max("t")).collect()[0][0]
    write_batch(batch.agg(F.max(F.unix_micros("ts")).alias("t")).filter(F.col("t").isNotNull()), root, batch_id)
    return mark


def start_hot_items(stream: DataFrame, sink: str, checkpoint: str, size: str = "60 minutes",
                    slide: str = "5 minutes", n: int = 3) -> StreamingQuery:
    """The ``n`` most-viewed items of each sliding window, appended once the
    window is final. The watermark is 1 ms behind the greatest event time;
    views for windows that it has reached are dropped.

    A window's counts leave the state in one micro-batch, so that batch ranks
    them and nothing is read back."""
    events = _events(stream, lambda m: ingest.parse_user_behavior(m).accepted())
    views = events.filter(F.col("is_marker") | (F.col("behavior") == "pv"))

    def rank(batch: DataFrame, batch_id: int) -> None:
        ranked = top_n(batch, ["window_end"], [F.col("cnt").desc(), F.col("item_id").asc()], n)
        write_batch(ranked.select("window_end", "item_id", "cnt", F.col("rnk").cast("int").alias("rnk")), sink, batch_id)

    return start_windowed_counts(views, ["item_id"], size, slide, "1 millisecond", sink, checkpoint, final=rank)


def hot_items_result(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink).select("window_end", "item_id", "cnt", "rnk")


def start_hot_urls(stream: DataFrame, sink: str, checkpoint: str, size: str = "10 minutes",
                   slide: str = "5 seconds", delay: str = "1 second", lateness: str = "60 seconds",
                   n: int = 5) -> StreamingQuery:
    """The ``n`` most-hit URLs of every sliding window, revised by hits up to
    ``lateness`` late.

    A hit counts in a window unless the watermark (greatest event time of the
    earlier micro-batches minus ``delay``) has passed the window's end by more
    than ``lateness``. Each batch stores its hits as spans of window ends, so a
    hit costs one row however many windows hold it. The windows between the
    first and the last touched one are then ranked again, from all spans that
    overlap them, and their rankings upserted."""
    size_us, slide_us = duration_us(size), duration_us(slide)
    limit_us = duration_us(delay) + duration_us(lateness)
    msgs, _ = split_markers(stream)
    hits = ingest.parse_access_log(msgs).accepted().select("url", "ts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()  # read twice
        mark = greatest_before(batch, f"{sink}/_max_event_time", batch_id)
        pane = pane_index("ts", slide_us)
        # a hit that arrives when the watermark is exactly at the limit still counts
        first = pane + 1 if mark is None else F.greatest(pane + 1, floor_div(F.lit(mark - limit_us - 1), slide_us) + 1)
        spans = batch.select("url", first.alias("first"), (pane + size_us // slide_us).alias("last")).filter("first <= last")
        write_batch(spans.groupBy("url", "first", "last").agg(F.count(F.lit(1)).alias("cnt")), f"{sink}/spans", batch_id)
        batch.unpersist()
        own = spark.read.parquet(committed_attempts(spark, f"{sink}/spans")[batch_id])
        lo, hi = own.agg(F.coalesce(F.min("first"), F.lit(0)), F.coalesce(F.max("last"), F.lit(-1))).first()
        near = read_batches(spark, f"{sink}/spans").filter((F.col("last") >= lo) & (F.col("first") <= hi))
        change = F.explode(F.array(
            F.struct(F.greatest("first", F.lit(lo)).alias("_e"), F.col("cnt").alias("_n")),
            F.struct((F.least("last", F.lit(hi)) + 1).alias("_e"), (-F.col("cnt")).alias("_n"))))
        points = near.select("url", change.alias("c")).select("url", "c.*", F.col("c._n").alias("cnt"))
        counts = windows_from_changes(points, ["url"], size_us, slide_us, ["cnt"])
        ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("url").asc()], n)
        write_batch(ranked.select("window_end", F.col("rnk").cast("int").alias("rnk"), "url", "cnt"),
                    f"{sink}/rankings", batch_id)

    return _start(hits, sink, checkpoint, "append", handler=handle)


def hot_urls_result(spark: SparkSession, sink: str, n: int = 5) -> DataFrame:
    """The last ranking upserted for every window (key ``window_end, rnk``)."""
    latest = latest_by_key(read_batches(spark, f"{sink}/rankings"), ["window_end", "rnk"])
    return latest.select("window_end", "url", "cnt", "rnk")


def start_domain_traffic(stream: DataFrame, sink: str, checkpoint: str, delay: str = "10 seconds") -> StreamingQuery:
    """Per-minute traffic per domain with a ten-second out-of-order allowance.

    Each minute is written once, after it has closed, as documents with the
    id ``time + domain``. A batch that runs again writes the same documents."""
    events = _events(stream, lambda m: ingest.parse_cdn_log(m, "E").accepted())

    def documents(batch: DataFrame, batch_id: int) -> None:
        traffic = batch.select(format_time(F.col("window_start"), MINUTE_LABEL).alias("time"), "domain", "traffics")
        write_batch(traffic_documents(traffic), sink, batch_id)

    return start_windowed_counts(events, ["domain"], "1 minute", "1 minute", delay, sink, checkpoint,
                                 {"traffics": F.sum("traffic")}, final=documents)


def domain_documents(spark: SparkSession, sink: str) -> DataFrame:
    """The document table: ``doc_id`` and ``body``, one row for each id."""
    return latest_by_key(read_batches(spark, sink), ["doc_id"])


def domain_traffic_result(spark: SparkSession, sink: str) -> DataFrame:
    body = F.from_json("body", "time STRING, domain STRING, traffics STRING")
    return domain_documents(spark, sink).select(body.alias("b")).select(
        "b.time", "b.domain", F.col("b.traffics").cast("long").alias("traffics"))


def start_arrival_time_counts(stream: DataFrame, sink: str, checkpoint: str, size: str = "1 minute") -> StreamingQuery:
    """Per-URL counts windowed by arrival time (``msg_time``), as jobs that
    never select event time do; arrival time only rises, so nothing is late."""
    msgs, markers = split_markers(stream)
    hits = ingest.parse_access_log(msgs).accepted_with("msg_time").drop("ts").withColumnRenamed("msg_time", "ts")
    events = with_markers(hits, markers)
    return start_windowed_counts(events, ["url"], size, size, "0 seconds", sink, checkpoint)


def arrival_time_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    counts = latest_by_key(read_batches(spark, sink), ["window_end", "url"])
    return counts.select("url", "window_end", "cnt")


# ---------------------------------------------------------------- stored tables of windows

def upsert_windows(sums: DataFrame, sink: str, batch_id: int, keys: list[str], measures: list[str]) -> DataFrame:
    """Add a micro-batch's sums per window and key to the table at ``sink``, and return the
    changed rows with their new totals.

    Totals build on the batches before, so a batch that runs again stores the same rows. Only
    stored windows between the first and the last changed one are read."""
    spark = sums.sparkSession
    key = ["window_start", "window_end", *keys]
    sums = sums.select(*key, *measures).persist()
    first, last = sums.agg(F.min(F.unix_micros("window_end")), F.max(F.unix_micros("window_end"))).first()
    stored = read_batches(spark, sink)
    rows = sums.withColumn("changed", F.lit(True))
    if stored is not None and first is not None:
        near = stored.filter(F.col("window_end").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
        before = latest_by_key(near.filter(F.col("batch_id") < batch_id), key)
        rows = rows.unionByName(before.withColumn("changed", F.lit(False)))
    totals = rows.groupBy(*key).agg(*[F.sum(m).cast(sums.schema[m].dataType).alias(m) for m in measures], F.max("changed").alias("changed"))
    write_batch(totals.filter("changed").drop("changed"), sink, batch_id)
    sums.unpersist()
    return spark.read.parquet(committed_attempts(spark, sink)[batch_id])


def start_marketing_by_channel(stream: DataFrame, sink: str, checkpoint: str, size: str = "1 hour",
                               slide: str = "10 seconds") -> StreamingQuery:
    """Marketing actions per channel, behaviour and sliding window (typed rows, no lateness
    dropping). The counts of changed windows are upserted after every batch."""
    rows = stream.filter(F.col("behavior") != "UNINSTALL").select(F.timestamp_millis("epoch_ms").alias("ts"), "channel", "behavior")
    keys = ["channel", "behavior"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_windows(sliding_aggregate(batch, "ts", keys, size, slide, {"cnt": F.lit(1)}), sink, batch_id, keys, ["cnt"])

    return _start(rows, sink, checkpoint, "append", handler=handle)


def marketing_by_channel_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_by_key(read_batches(spark, sink), ["window_start", "window_end", "channel", "behavior"])


def start_trailing_order_totals(stream: DataFrame, sink: str, checkpoint: str, slide: str = "5 seconds",
                                size: str = "1 day", dashboard: str | None = None) -> StreamingQuery:
    """Orders and exact revenue of inserted orders from change capture, per sliding window; no
    order is dropped for lateness. Changed windows are upserted after every batch. With
    ``dashboard``, so is dashboard row 0, with the newest of them."""
    msgs, _ = split_markers(stream)
    rows = ingest.parse_order_changes(msgs).accepted_with("price_exact").select("ts", "price_exact")

    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = sliding_aggregate(batch, "ts", [], size, slide, {"cnt": F.lit(1), "total": F.col("price_exact")})
        changed = upsert_windows(sums, sink, batch_id, [], ["cnt", "total"])
        if dashboard is not None:
            newest = changed.agg(F.max_by(F.struct("window_end", "cnt", "total"), "window_end").alias("n")).filter("n is not null")
            write_batch(newest.select(F.lit(0).alias("id"), "n.window_end", "n.cnt", F.col("n.total").cast("decimal(18,2)").alias("total")),
                        dashboard, batch_id)

    return _start(rows, sink, checkpoint, "append", handler=handle)


def trailing_totals_dashboard(spark: SparkSession, dashboard: str) -> DataFrame:
    """Dashboard row 0: the newest window, from the latest batch touching it."""
    b = read_batches(spark, dashboard)
    newest = b.agg(F.max_by(F.struct("window_end", "cnt", "total"), F.struct("window_end", "batch_id")).alias("r"))
    return newest.select(F.lit(0).alias("id"), "r.window_end", "r.cnt", "r.total")


def trailing_order_totals_result(spark: SparkSession, sink: str) -> DataFrame:
    w = latest_by_key(read_batches(spark, sink), ["window_end"])
    return w.select("window_end", F.col("cnt").cast("long").alias("cnt"), F.col("total").cast("decimal(18,2)").alias("total"))


# ---------------------------------------------------------------- running counters

def start_running_page_views(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Per-site visit counters kept in checkpointed state; changed sites are
    upserted after every batch."""
    msgs, _ = split_markers(stream)
    visits = ingest.parse_site_visits(msgs).accepted()
    counts = visits.groupBy("site_id").agg(F.count(F.lit(1)).alias("pv"))
    return _start(counts, sink, checkpoint)


def running_page_views_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_by_key(read_batches(spark, sink), ["site_id"]).select("site_id", F.col("pv").cast("long"))


#: The three counter tables: their keys and what they count.
VISIT_COUNTERS = {"hour": (["hour"], "visits"), "site_hour": (["hour", "site_id"], "visits"), "visitors": (["hour"], "visitors")}


def start_visit_counters(stream: DataFrame, sink: str, checkpoint: str, trigger: str = "10 seconds",
                         on_batch=None) -> StreamingQuery:
    """Three tables of running totals, ``<sink>/<metric>``: visits per hour, visits per site
    and hour, and visitors per hour.

    A visitor counts when the checkpointed state first sees the user in that hour. The totals
    of a micro-batch are those of the batch before plus its own, and the topic position is
    recorded after all three tables, so a batch that runs again changes nothing.
    ``on_batch(batch_id)`` runs after each batch is stored (for metrics or alerting).
    """
    msgs, _ = split_markers(stream)
    visits = ingest.parse_site_visits(msgs).accepted()
    new_visitors = visits.select("hour", "user_id").dropDuplicates()
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    rows = visits.select("hour", "site_id", one.alias("visits"), none.alias("visitors")).unionByName(
        new_visitors.select("hour", F.lit(None).cast("string").alias("site_id"), none.alias("visits"), one.alias("visitors")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("hour", "site_id").agg(F.sum("visits").alias("visits"), F.sum("visitors").alias("visitors")).persist()
        for metric, (keys, measure) in VISIT_COUNTERS.items():
            add_to_totals(sums.filter(F.col(measure) > 0), f"{sink}/{metric}", batch_id, keys, [measure])
        sums.unpersist()
        if on_batch is not None:
            on_batch(batch_id)

    w = rows.writeStream.outputMode("append").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return w.trigger(processingTime=trigger).start()


def visit_counters_result(spark: SparkSession, sink: str) -> DataFrame:
    """The counters as of the last batch that all three tables have."""
    upto = min(max(committed_attempts(spark, f"{sink}/{metric}"), default=-1) for metric in VISIT_COUNTERS)
    rows = spark.createDataFrame([], "metric STRING, hour STRING, site_id STRING, value BIGINT")
    for metric, (keys, measure) in VISIT_COUNTERS.items():
        totals = read_totals(spark, f"{sink}/{metric}", upto)
        if totals is not None:
            site = "site_id" if "site_id" in keys else F.lit(None).cast("string").alias("site_id")
            rows = rows.unionByName(totals.select(F.lit(metric).alias("metric"), "hour", site, F.col(measure).alias("value")))
    return rows


def start_call_store(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Add every call to the call store ``<root>/store`` under its caller and its callee.

    The lookups of ``plans.calls`` read that store when given ``root``. A call that is read
    again adds no row to it. Rejected messages go to ``<root>/rejects``.
    """
    msgs, _ = split_markers(stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_calls(batch)
        store_calls(batch.sparkSession, mirror_calls(stored_calls(parsed.accepted())), f"{root}/store", batch_id)
        write_batch(parsed.rejected(), f"{root}/rejects", batch_id)

    return _start(msgs, root, checkpoint, "append", handler=handle)


def call_store_result(spark: SparkSession, root: str) -> DataFrame:
    return read_store(spark, f"{root}/store")


# ---------------------------------------------------------------- state of many keys in one row

def state_bucket(*keys: str, buckets: int = 256) -> Column:
    """The state row that a key shares with others. A state function is called once for each
    row, which costs far more than counting one user's few events in a micro-batch."""
    return F.pmod(F.hash(*keys), F.lit(buckets)).alias("bucket")


# ---------------------------------------------------------------- ad clicks: stateful cap

CAP_OUT = T.StructType([
    T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("click_no", T.LongType()),
])
CAP_STATE = "counters BINARY"


def _cap_counter(cap: int, expiry_ms: int):
    out_cols = [f.name for f in CAP_OUT.fields]

    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        keys = ["user_id", "ad_id"]
        counters = np.frombuffer(state.get[0] if state.exists else b"", "int64").reshape(-1, 3)
        seen = pd.DataFrame(counters, columns=[*keys, "seen"])
        rows = pd.concat(list(pdfs), ignore_index=True)
        rows = rows.sort_values(["msg_time", "msg_partition", "msg_offset"], kind="stable", ignore_index=True)
        before = rows[keys].merge(seen, "left", keys)["seen"].fillna(0).astype("int64")
        rows = rows.assign(click_no=before + rows.groupby(keys).cumcount() + 1)
        new = rows.groupby(keys, as_index=False).agg(seen=("click_no", "max"))
        total = pd.concat([seen, new]).groupby(keys, as_index=False)["seen"].max()
        state.update((total.to_numpy("int64").tobytes(),))
        day_end_ms = int((pd.Timestamp(key[0]) + pd.Timedelta(days=1)).value // 1_000_000)
        state.setTimeoutTimestamp(max(day_end_ms + expiry_ms, int(state.getCurrentWatermarkMs()) + 1))
        yield rows[out_cols]
    return fn


def start_ad_clicks_by_province(stream: DataFrame, sink: str, warnings_sink: str, checkpoint: str,
                                cap: int = 100, size: str = "1 hour", slide: str = "5 seconds",
                                expiry: str = "30 days", delay: str = "1 millisecond") -> StreamingQuery:
    """The daily cap in arrival order as per-(user, ad, day) counters in
    checkpointed state; warnings go to a side table. A click counts however
    late it is: counters expire by arrival time, ``expiry`` after their day.

    Passing clicks are counted per province in sliding windows, except in
    windows whose end the watermark (greatest event time of the earlier
    micro-batches minus ``delay``) had already reached. Each batch stores its
    greatest event time, and its clicks as change points over their open
    windows only (from the first open window end to the last), so a click
    costs two rows however many windows it spans; batches are stored by
    batch id, so a replayed batch sees the same watermark and rows.
    """
    size_us, slide_us, delay_us = duration_us(size), duration_us(slide), duration_us(delay)
    k = size_us // slide_us
    msgs, _ = split_markers(stream)
    clicks = ingest.parse_ad_clicks(msgs).accepted_with("msg_time").select("*", F.to_date("ts").alias("day"), state_bucket("user_id", "ad_id"))
    numbered = clicks.withWatermark("msg_time", "1 day").groupBy("day", "bucket").applyInPandasWithState(
        _cap_counter(cap, duration_us(expiry) // 1000), CAP_OUT, CAP_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    seen = f"{sink}/_max_event_time"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # written in three ways
        mark = greatest_before(batch, seen, batch_id)
        passing = batch.filter(F.col("click_no") <= cap)
        p = pane_index("ts", slide_us)
        first_open = p + 1 if mark is None else F.greatest(
            p + 1, floor_div(F.lit(mark - delay_us), slide_us) + 1)
        last = p + k + 1
        change = F.explode(F.array(F.struct(first_open.alias("_e"), F.lit(1).cast("long").alias("_n")),
                                   F.struct(last.alias("_e"), F.lit(-1).cast("long").alias("_n"))))
        points = passing.filter(first_open < last).select("province", change.alias("c")).select("province", "c.*")
        write_batch(points.groupBy("province", "_e").agg(F.sum("_n").alias("_n")), f"{sink}/changes", batch_id)
        warn = batch.filter(F.col("click_no") == cap + 1).select(
            "user_id", "ad_id", F.to_date("ts").alias("day"), F.col("ts").alias("warned_at"),
            F.lit(f"Click over {cap} times today.").alias("msg"))
        write_batch(warn, warnings_sink, batch_id)
        batch.unpersist()

    return numbered.writeStream.outputMode("append").foreachBatch(handle) \
        .option("checkpointLocation", checkpoint).start()


def ad_clicks_by_province_result(spark: SparkSession, sink: str, size: str = "1 hour",
                                 slide: str = "5 seconds") -> DataFrame:
    changes = read_batches(spark, f"{sink}/changes").drop("batch_id")
    w = windows_from_changes(changes.withColumn("cnt", F.col("_n")), ["province"], size, slide, ["cnt"])
    return w.select("window_end", "province", F.col("cnt").cast("long").alias("cnt"))


# ---------------------------------------------------------------- logins: ordered per-user state

BURST_OUT = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("first_fail", T.LongType()),
                          T.StructField("last_fail", T.LongType()), T.StructField("failures", T.LongType())])
BURST_STATE = "buffer BINARY, bursts BINARY"
PAIR_OUT = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("first_partition", T.IntegerType()),
                         T.StructField("first_offset", T.LongType()), T.StructField("first_fail", T.LongType()),
                         T.StructField("second_fail", T.LongType())])
PAIR_STATE = "buffer BINARY"


def _buffer_merger():
    """A self-contained helper (pickled by value with the state functions,
    so executors need not import this package)."""
    cols = ["user_id", "t", "msg_partition", "msg_offset", "fail"]

    def merge(buffer: bytes, pdfs: Iterator[pd.DataFrame], wm_us: int) -> np.ndarray:
        """The buffer's events and the new ones (without those at or below the
        watermark), one row each of ``cols``, in order for every user."""
        new = [p[cols].to_numpy("int64") for p in pdfs]
        if wm_us > 0:
            new = [rows[rows[:, 1] > wm_us] for rows in new]
        merged = np.concatenate([np.frombuffer(buffer, "int64").reshape(-1, len(cols)), *new])
        return merged[np.lexsort(merged[:, 3::-1].T)]

    return merge


def _burst_fn(within_us: int, min_failures: int):
    _buffered = _buffer_merger()
    out_cols = [f.name for f in BURST_OUT.fields]

    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm_us = max(int(state.getCurrentWatermarkMs()), 0) * 1000
        buffer, bursts = state.get if state.exists else (b"", b"")
        rows = _buffered(buffer, pdfs, wm_us)
        ready = rows[:, 1] <= wm_us
        pending = rows[~ready]
        # each user's open burst: first failure, last failure, number
        running = {u: burst for u, *burst in np.frombuffer(bursts, "int64").reshape(-1, 4).tolist()}
        out = []
        for user, t, _, _, failed in rows[ready].tolist():
            burst = running.get(user)
            if burst and t > burst[0] + within_us:
                out.append((user, *running.pop(user)))
                burst = None
            if not failed:
                running.pop(user, None)
            elif burst:
                burst[1:] = t, burst[2] + 1
            else:
                running[user] = [t, t, 1]
        for user in [u for u, burst in running.items() if burst[0] + within_us <= wm_us]:
            out.append((user, *running.pop(user)))
        if len(pending) or running:
            still = np.array([(u, *burst) for u, burst in running.items()], "int64")
            state.update((pending.tobytes(), still.tobytes()))
            wake = min([*pending[:, 1].tolist(), *(burst[0] + within_us for burst in running.values())])
            state.setTimeoutTimestamp(max(wake // 1000 - 1, wm_us // 1000 + 1))
        else:
            state.remove()
        out = [burst for burst in out if burst[3] >= min_failures]
        if out:
            yield pd.DataFrame(out, columns=out_cols)
    return fn


def _pair_fn(within_us: int):
    _buffered = _buffer_merger()
    out_cols = [f.name for f in PAIR_OUT.fields]

    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm_us = max(int(state.getCurrentWatermarkMs()), 0) * 1000
        rows = _buffered(state.get[0] if state.exists else b"", pdfs, wm_us)
        user, t, partition, offset, fail = rows.T
        ready = t <= wm_us
        follows = (user[1:] == user[:-1]) & ready[1:]  # the row before is the user's previous event
        pair = np.flatnonzero(follows & (fail[1:] == 1) & (fail[:-1] == 1) & (t[1:] - t[:-1] < within_us))
        # besides pending events, a user's last one stays while a later one can pair with it
        last = ready & ~np.append(follows, [False] * (len(rows) > 0))
        kept = ~ready | (last & (t + within_us > wm_us))
        if kept.any():
            state.update((rows[kept].tobytes(),))
            wake = int(np.where(ready, t + within_us, t)[kept].min())
            state.setTimeoutTimestamp(max(wake // 1000 - 1, wm_us // 1000 + 1))
        else:
            state.remove()
        if len(pair):
            found = (user[pair], partition[pair], offset[pair], t[pair], t[pair + 1])
            yield pd.DataFrame(dict(zip(out_cols, found)))
    return fn


def _login_events(stream: DataFrame, delay: str, buckets: int = 256) -> DataFrame:
    msgs, markers = split_markers(stream)
    logins = ingest.parse_logins(msgs).accepted()
    events = with_markers(logins, markers).withWatermark("ts", delay).filter(_counted())
    failed = F.coalesce(F.col("event_type") == "fail", F.lit(False)).cast("long")
    return events.select(state_bucket("user_id", buckets=buckets), "user_id", "ts", F.unix_micros("ts").alias("t"),
                         F.col("msg_partition").cast("long"), "msg_offset", failed.alias("fail"))


def start_login_failure_bursts(stream: DataFrame, sink: str, checkpoint: str, min_failures: int = 2,
                               within: str = "2 seconds", delay: str = "5 seconds") -> StreamingQuery:
    """Per-user buffers in checkpointed state, released in event-time order
    once the watermark passes them; a burst is emitted when the watermark
    passes its end. Events at or below the watermark on arrival are dropped."""
    events = _login_events(stream, delay)
    out = events.groupBy("bucket").applyInPandasWithState(
        _burst_fn(duration_us(within), min_failures), BURST_OUT, BURST_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    return _start(out, sink, checkpoint, mode="append")


def login_failure_bursts_result(spark: SparkSession, sink: str) -> DataFrame:
    b = read_batches(spark, sink)
    return b.select("user_id", F.timestamp_micros("first_fail").alias("first_fail"),
                    F.timestamp_micros("last_fail").alias("last_fail"), "failures")


def start_consecutive_login_failures(stream: DataFrame, sink: str, checkpoint: str, within: str = "2 seconds",
                                     delay: str = "5 seconds", buckets: int = 64) -> StreamingQuery:
    """Per-user buffers in checkpointed state; a pair is emitted once the watermark passes its
    second event. Events at or below the watermark on arrival are dropped.

    Users share ``buckets`` state rows, so at most that many tasks pair events at a time. A
    query that resumes from a checkpoint needs the number that it was first started with."""
    events = _login_events(stream, delay, buckets)
    out = events.groupBy("bucket").applyInPandasWithState(
        _pair_fn(duration_us(within)), PAIR_OUT, PAIR_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return _start(out, sink, checkpoint, mode="append")


def consecutive_login_failures_result(spark: SparkSession, sink: str) -> DataFrame:
    b = read_batches(spark, sink)
    return b.select("user_id", "first_partition", "first_offset",
                    F.timestamp_micros("first_fail").alias("first_fail"),
                    F.timestamp_micros("second_fail").alias("second_fail"))


# ---------------------------------------------------------------- every n-th event

EVERY_N_OUT = T.StructType([T.StructField("window_end", T.LongType()), T.StructField("k", T.LongType()),
                            T.StructField("is_final", T.BooleanType())])
EVERY_N_STATE = T.StructType([T.StructField("count", T.LongType())])


def _every_n_fn(n: int):
    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        end_us = int(key[0])
        seen = int(state.get[0]) if state.exists else 0
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({"window_end": [end_us], "k": [seen], "is_final": [True]})
            return
        added = sum(len(p) for p in pdfs)
        total = seen + added
        ks = list(range((seen // n + 1) * n, total + 1, n))
        state.update((total,))
        state.setTimeoutTimestamp(max(end_us // 1000, int(state.getCurrentWatermarkMs()) + 1))
        if ks:
            yield pd.DataFrame({"window_end": [end_us] * len(ks), "k": ks, "is_final": [False] * len(ks)})
    return fn


def start_counts_every_n(stream: DataFrame, sink: str, checkpoint: str, n: int = 2, size: str = "1 hour",
                         delay: str = "0 seconds") -> StreamingQuery:
    """Each window's running event count at every ``n``-th event, and the
    final count once the watermark passes the window end (event-time
    timeout of the per-window counter)."""
    size_us = duration_us(size)
    events = _events(stream, lambda m: ingest.parse_user_behavior(m).accepted())
    wm = events.withWatermark("ts", delay if duration_us(delay) else "0 seconds").filter(_counted())
    keyed = wm.select("ts", ((pane_index("ts", size_us) + 1) * F.lit(size_us)).alias("end_us"))
    out = keyed.groupBy("end_us").applyInPandasWithState(
        _every_n_fn(n), EVERY_N_OUT, EVERY_N_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return _start(out, sink, checkpoint, mode="append")


def counts_every_n_result(spark: SparkSession, sink: str) -> DataFrame:
    b = read_batches(spark, sink)
    return b.select(F.timestamp_micros("window_end").alias("window_end"), "k", "is_final")


# ---------------------------------------------------------------- resuming a topic

def start_topic_copy(stream: DataFrame, sink: str, checkpoint: str, starting_offsets: dict[int, int]) -> StreamingQuery:
    """Copy messages at or after per-partition starting offsets."""
    from tidepool.sources.topics import from_offsets

    msgs, _ = split_markers(stream)
    return _start(from_offsets(msgs, starting_offsets), sink, checkpoint, mode="append")


def topic_copy_result(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink).drop("batch_id")


# ---------------------------------------------------------------- table jobs

@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Within the block, shuffles (and so the state store of a query started
    in it) use one partition per core of the cluster; a query keeps the
    state partitioning it was first started with."""
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@contextmanager
def no_idle_batches(spark: SparkSession):
    """Within the block, a query started in it runs micro-batches for new messages only, as on a
    topic that never pauses: each one also does what the watermark of those before allows."""
    name = "spark.sql.streaming.noDataMicroBatches.enabled"
    old = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, old)


def _replay_job(spark: SparkSession, data_dir: str, table: str, name: str, starter, result,
                batches: int = 8, markers: bool = True, order_col: str = "msg_time", **kw) -> DataFrame:
    from tidepool.session import ensure_utc, work_dir
    from tidepool.sources.topics import read_messages, read_table
    from tidepool.streaming.replay import replay

    ensure_utc(spark)
    root = work_dir(spark, name)
    rows = read_messages(spark, data_dir, table) if markers else read_table(spark, data_dir, table)
    sink, ckpt = f"{root}/sink", f"{root}/checkpoint"
    with state_partitions(spark):
        replay(spark, rows, f"{root}/replay", lambda s: starter(s, sink, ckpt, **kw), batches,
               order_col=order_col, markers=markers)
    return result(spark, sink)


def hot_items_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_job(spark, data_dir, "behavior_events", "hot_items_stream", start_hot_items, hot_items_result)


def hot_urls_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_job(spark, data_dir, "access_events", "hot_urls_stream", start_hot_urls, hot_urls_result)


def domain_traffic_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_job(spark, data_dir, "cdn_events", "domain_traffic_stream", start_domain_traffic,
                       domain_traffic_result)


def marketing_by_channel_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_job(spark, data_dir, "marketing_events", "marketing_stream", start_marketing_by_channel,
                       marketing_by_channel_result, markers=False, order_col="epoch_ms")


def trailing_order_totals_stream_job(spark: SparkSession, data_dir: str, dashboard: str | None = None) -> DataFrame:
    """The totals; row 0 of the table at ``dashboard`` follows the newest window."""
    from tidepool.session import work_dir

    return _replay_job(spark, data_dir, "order_cdc", "order_totals_stream", start_trailing_order_totals,
                       trailing_order_totals_result, dashboard=dashboard or work_dir(spark, "order_dashboard"))


def running_page_views_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_job(spark, data_dir, "visit_events", "page_views_stream", start_running_page_views,
                       running_page_views_result)


def visit_counters_exactly_once_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_job(spark, data_dir, "visit_events", "visit_counters", start_visit_counters,
                       visit_counters_result, trigger="0 seconds")  # the replay sets the pace


def call_store_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_job(spark, data_dir, "call_events", "call_store_stream", start_call_store, call_store_result)


def login_failure_bursts_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_job(spark, data_dir, "login_events", "bursts_stream", start_login_failure_bursts,
                       login_failure_bursts_result)


def consecutive_login_failures_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    with no_idle_batches(spark):
        return _replay_job(spark, data_dir, "login_events", "pairs_stream", start_consecutive_login_failures,
                           consecutive_login_failures_result)


def ad_clicks_by_province_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidepool.session import ensure_utc, work_dir
    from tidepool.sources.topics import read_messages
    from tidepool.streaming.replay import replay

    ensure_utc(spark)
    root = work_dir(spark, "ad_clicks_stream")
    sink, warn, ckpt = f"{root}/sink", f"{root}/warnings", f"{root}/checkpoint"
    rows = read_messages(spark, data_dir, "adclick_events")
    with state_partitions(spark):
        replay(spark, rows, f"{root}/replay", lambda s: start_ad_clicks_by_province(s, sink, warn, ckpt))
    return ad_clicks_by_province_result(spark, sink)


def resume_topic(spark: SparkSession, messages: DataFrame, starting_offsets: dict[int, int],
                 max_records_per_batch: int, root: str, consumers: int = 8) -> DataFrame:
    """Read a landed topic as a group of consumers resuming from stored per-partition
    offsets would, with at most ``max_records_per_batch`` messages per micro-batch (the
    equivalent of ``maxOffsetsPerTrigger``).

    As in such a group, every partition has one consumer, which reads it in order of offsets,
    and the consumers run at the same time. A micro-batch is one file with an equal range of
    offsets from each of its consumer's partitions; messages before the start are never copied.
    """
    from tidepool.sources.topics import from_offsets
    from tidepool.streaming.replay import in_order

    wanted = from_offsets(messages, starting_offsets)
    firsts = {r["msg_partition"]: r["lo"] for r in wanted.groupBy("msg_partition").agg(F.min("msg_offset").alias("lo")).collect()}
    if not firsts:
        return wanted
    group = min(consumers, len(firsts))
    share = max(max_records_per_batch // -(-len(firsts) // group), 1)
    place = {p: (i % group, lo) for i, (p, lo) in enumerate(sorted(firsts.items()))}
    own = F.element_at(F.create_map(*[c for p, (i, lo) in place.items() for c in (F.lit(p), F.struct(F.lit(i).alias("consumer"), F.lit(lo).alias("first")))]),
                       F.col("msg_partition"))
    chunk = F.format_string("%015d", F.floor((F.col("msg_offset") - own["first"]) / F.lit(share)))
    staged = f"{root}/staged"
    (wanted.withColumns({"consumer": own["consumer"], "chunk": chunk}).repartition("consumer", "chunk")
     .sortWithinPartitions("consumer", "chunk", "msg_offset").write.option("maxRecordsPerFile", max_records_per_batch)
     .partitionBy("consumer", "chunk").parquet(staged))
    queries = []
    try:
        for i in range(group):
            stream = in_order(spark, f"{staged}/consumer={i}", wanted.schema)
            queries.append(start_topic_copy(stream, f"{root}/sink/{i}", f"{root}/checkpoint/{i}", starting_offsets))
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    return reduce(DataFrame.unionByName, [topic_copy_result(spark, f"{root}/sink/{i}") for i in range(group)])
