"""Streams agree with batch results; lateness only ever lowers counts; a
crash between a batch's write and its commit loses and doubles nothing."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from tidepool.operators.windows import duration_us
from tidepool.plans import behavior, calls, cdn, ingest, logins, marketing, orders, visits
from tidepool.session import work_dir
from tidepool.sinks.batches import read_batches
from tidepool.sources.topics import MESSAGE_SCHEMA, read_messages
from tidepool.streaming import jobs as J
from tidepool.streaming import live


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_marketing_stream_equals_batch(spark, small):
    s = J.marketing_by_channel_stream_job(spark, small)
    b = marketing.marketing_by_channel_job(spark, small)
    cols = ["window_start", "window_end", "channel", "behavior", "cnt"]
    assert _rows(s.fillna("<null>", ["channel"]), cols) == _rows(b.fillna("<null>", ["channel"]), cols)


def test_window_tables_hold_the_changed_windows(spark):
    # made-up totals of two batches; the second one runs twice
    root = work_dir(spark, "windows")
    hours = [dt.datetime(2024, 3, 4, h) for h in range(5)]
    schema = "window_start TIMESTAMP, window_end TIMESTAMP, k STRING, cnt BIGINT"
    first = spark.createDataFrame([(hours[0], hours[1], "a", 2), (hours[1], hours[2], None, 3)], schema)
    second = spark.createDataFrame([(hours[1], hours[2], None, 4), (hours[2], hours[3], "a", 1)], schema)
    J.upsert_windows(first, root, 0, ["k"], ["cnt"])
    for _ in range(2):
        changed = J.upsert_windows(second, root, 1, ["k"], ["cnt"])
        assert _rows(changed, ["window_end", "cnt"]) == [(hours[2], 7), (hours[3], 1)]
    assert J.upsert_windows(second.limit(0), root, 2, ["k"], ["cnt"]).count() == 0
    assert _rows(J.latest_by_key(read_batches(spark, root), ["window_end", "k"]), ["cnt"]) == [(1,), (2,), (7,)]


def test_order_totals_stream_equals_batch(spark, small):
    cols = ["window_end", "cnt", "total"]
    assert _rows(J.trailing_order_totals_stream_job(spark, small), cols) == \
        _rows(orders.trailing_order_totals_job(spark, small), cols)


def test_page_view_counters_stream(spark, small):
    s = {r.site_id: r.pv for r in J.running_page_views_stream_job(spark, small).collect()}
    b = {}
    for r in visits.running_page_views_job(spark, small).collect():
        b[r.site_id] = max(b.get(r.site_id, 0), r.pv_so_far)
    assert s == b


def _on_time(spark, small, table, parse, delay, size, slide, keys, measure):
    """Sums over the events that no earlier message makes late, per window end and key."""
    from tidepool.operators.watermark import with_watermark

    size_us, slide_us = duration_us(size), duration_us(slide)
    events = with_watermark(parse(read_messages(spark, small, table)).accepted_with("msg_time"), "ts", delay)
    pane = F.floor(F.unix_micros("ts") / slide_us).cast("long")
    ends = events.select("*", F.explode(F.sequence(pane + 1, pane + size_us // slide_us)).alias("e"))
    open_ = ends.filter(F.col("watermark").isNull() | (F.col("watermark") < F.col("e") * slide_us))
    return open_.groupBy(F.timestamp_micros(F.col("e") * slide_us).alias("window_end"), *keys).agg(measure.alias("low"))


def test_hot_items_are_final_and_within_their_limits(spark, small):
    got = J.hot_items_stream_job(spark, small)
    assert got.groupBy("window_end", "rnk").count().filter("count > 1").count() == 0

    def views(messages):
        return ingest.parse_user_behavior(messages.filter(F.col("value").rlike(r",\s*pv\s*,")))

    low = {(r.window_end, r.item_id): r.low for r in _on_time(
        spark, small, "behavior_events", views, "1 millisecond", "60 minutes", "5 minutes", ["item_id"], F.count("*")).collect()}
    high = {(r.window_end, r.item_id): r.cnt for r in behavior.item_views_job(spark, small).collect()}
    windows = {}
    for r in got.collect():
        assert low.get((r.window_end, r.item_id), 0) <= r.cnt <= high[r.window_end, r.item_id]
        windows.setdefault(r.window_end, []).append((r.rnk, r.cnt))
    assert windows and {w for w, _ in low} <= set(windows)
    for own in windows.values():
        assert [c for _, c in sorted(own)] == sorted((c for _, c in own), reverse=True)


def test_log_files_are_read_once(spark, tmp_path):
    line = "10.0.0.{} - - 04/03/2024:10:00:00 +0000 GET /a"  # made-up requests
    folder, root = tmp_path / "logs", work_dir(spark, "logs")
    folder.mkdir()
    (folder / "one.log").write_bytes((line.format(1) + "\r\n" + line.format(2) + "\r\n" + line.format(1)).encode())
    assert sorted(r.ip for r in live.import_access_logs(spark, str(folder), root).collect()) == ["10.0.0.1", "10.0.0.1", "10.0.0.2"]
    (folder / "two.log").write_text("not a request\n" + line.format(3) + "\n")
    assert live.import_access_logs(spark, str(folder), root).count() == 4
    rejects = read_batches(spark, f"{root}/rejects").collect()
    assert [(r.value, r.file.rsplit("/", 1)[1], r.reason) for r in rejects if r.value] == [("not a request", "two.log", "too few fields")]


def test_login_pairs_are_found_in_few_state_calls(spark, small, monkeypatch):
    """One micro-batch for each of the 8 parts of the topic and the 2 end markers, with up to 64 calls each."""
    started, start = [], J.start_consecutive_login_failures

    def keep(*args, **kwargs):
        started.append(start(*args, **kwargs))
        return started[-1]

    monkeypatch.setattr(J, "start_consecutive_login_failures", keep)
    J.consecutive_login_failures_stream_job(spark, small)
    batches = {p["batchId"]: p["stateOperators"][0]["numRowsTotal"] for p in started[0].recentProgress if p["stateOperators"]}
    assert sorted(batches) == list(range(10))
    assert 0 < max(batches.values()) <= 64 and batches[9] == 0


def test_login_pairs_across_micro_batches(spark, tmp_path):
    # made-up failures of two users, two seconds or less apart, each message in another micro-batch
    t = 1709510400
    events = [(1, t), (2, t), (1, t + 1), (2, t + 2), (1, t + 2), (2, t + 3), (1, t + 60), (1, t + 61)]
    rows = [(0, i, dt.datetime(2024, 3, 4, i), f"{user},10.0.0.1,fail,{at}") for i, (user, at) in enumerate(events)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/login_events.parquet")
    found = J.consecutive_login_failures_stream_job(spark, str(tmp_path))
    assert _rows(found, ["user_id", "first_offset"]) == [(1, 0), (1, 2), (1, 6), (2, 3)]


def test_login_streams_match_batch_without_late_events(spark, small):
    lg = logins._logins(spark, small)
    s = J.login_failure_bursts_stream_job(spark, small)
    b = logins.login_failure_bursts(lg)
    cols = ["user_id", "first_fail", "last_fail", "failures"]
    assert set(_rows(s, cols)) <= set(_rows(b, cols)) or s.count() == b.count()
    p = J.consecutive_login_failures_stream_job(spark, small)
    q = logins.consecutive_login_failures(lg)
    pcols = ["user_id", "first_partition", "first_offset", "first_fail", "second_fail"]
    assert set(_rows(p, pcols)) <= set(_rows(q, pcols))


def test_documents_upsert_is_idempotent(spark, small):
    from tidepool.sinks.tables import read_current

    root = work_dir(spark, "docs_twice")
    docs = cdn.traffic_documents(cdn.domain_traffic(cdn._lines(spark, small)))
    cdn.write_traffic_documents(spark, docs, root)
    first = _rows(read_current(spark, root), ["doc_id", "body"])
    cdn.write_traffic_documents(spark, docs, root)
    assert _rows(read_current(spark, root), ["doc_id", "body"]) == first


def test_streams_on_rocksdb_state(spark, small):
    from tidepool.session import cluster_settings

    key = "spark.sql.streaming.stateStore.providerClass"
    old = spark.conf.get(key)
    spark.conf.set(key, cluster_settings(4)[key])
    try:
        s = {r.site_id: r.pv for r in J.running_page_views_stream_job(spark, small).collect()}
    finally:
        spark.conf.set(key, old)
    b = {r.site_id: r.visits for r in visits.visits_by_site_hour(visits._visits(spark, small))
         .groupBy("site_id").agg(F.sum("visits").alias("visits")).collect()}
    assert s == b


def test_ad_click_stream_within_lateness_bounds(spark, small):
    from tidepool.operators.sequences import block_row_number, time_block
    from tidepool.operators.watermark import with_watermark
    from tidepool.plans import ingest
    from tidepool.sources.topics import ARRIVAL_ORDER

    rows = J.ad_clicks_by_province_stream_job(spark, small).collect()
    got = {(r.window_end, r.province): r.cnt for r in rows}
    assert len(got) == len(rows) > 0  # one row for each window and province
    clicks = ingest.parse_ad_clicks(read_messages(spark, small, "adclick_events")).accepted_with("msg_time")
    marked = with_watermark(clicks, "ts", "1 millisecond").withColumn("day", F.to_date("ts"))
    numbered = block_row_number(marked.withColumn("_blk", time_block("msg_time", 3600)),
                                ["user_id", "ad_id", "day"], "_blk", list(ARRIVAL_ORDER), "n")
    passing = numbered.filter(F.col("n") <= 100)
    p = F.floor(F.unix_micros("ts") / 5_000_000).cast("long")
    ends = passing.select("province", "watermark", F.explode(F.sequence(p + 1, p + 720)).alias("e"))
    ends = ends.withColumn("open", F.col("watermark").isNull() | (F.col("e") * 5_000_000 > F.col("watermark")))
    bounds = ends.groupBy("e", "province").agg(F.count(F.when(F.col("open"), 1)).alias("lo"),
                                               F.count(F.lit(1)).alias("hi"))
    rows = bounds.select(F.timestamp_micros(F.col("e") * 5_000_000).alias("w"), "province", "lo", "hi").collect()
    hi_keys = set()
    for r in rows:
        hi_keys.add((r.w, r.province))
        assert r.lo <= got.get((r.w, r.province), 0) <= r.hi
    assert set(got) <= hi_keys


def test_hot_url_rankings_follow_final_counts(spark, small):
    from tidepool.plans import weblog

    ranks = J.hot_urls_stream_job(spark, small)
    assert ranks.filter((F.col("rnk") < 1) | (F.col("rnk") > 5)).count() == 0
    batch = {(r.window_end, r.url): r.cnt for r in weblog.url_hits_job(spark, small).collect()}
    for r in ranks.collect():
        assert r.cnt <= batch[(r.window_end, r.url)]
    per_window = ranks.groupBy("window_end").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("rnk").alias("d"))
    assert per_window.filter(F.col("n") != F.col("d")).count() == 0


def test_resumed_topic_keeps_to_its_cap_and_order(spark, tmp_path):
    sent = [(p, o, None, f"m{o}") for p in (0, 3, 4) for o in range(95 + p) for _ in range(2 if o > 80 else 1)]  # some sent twice
    messages = spark.createDataFrame(sent, MESSAGE_SCHEMA)
    got = J.resume_topic(spark, messages, {0: 5, 3: 50}, 10, str(tmp_path), consumers=2)
    assert sorted(got.collect()) == sorted(m for m in sent if m[1] >= {0: 5, 3: 50}.get(m[0], 0))
    for sink in ("0", "1"):
        batches = read_batches(spark, f"{tmp_path}/sink/{sink}").groupBy("batch_id", "msg_partition").agg(
            F.count("*").alias("n"), F.min("msg_offset").alias("low"), F.max("msg_offset").alias("high")).orderBy("batch_id").collect()
        in_batch, high = defaultdict(int), defaultdict(int)
        for b in batches:
            in_batch[b.batch_id] += b.n
            assert b.low >= high[b.msg_partition]
            high[b.msg_partition] = b.high
        assert max(in_batch.values()) <= 10
