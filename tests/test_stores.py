"""What the jobs leave in storage besides the table that they return: typed
rows, quarantined messages, side tables and reports of refused changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.plans import behavior, calls, cdn, ingest, marketing, orders, weblog
from tidepool.session import work_dir
from tidepool.sources.topics import read_messages


def _rows(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.mark.parametrize("job,topic,parse", [
    (ingest.ingest_logins_job, "login_events", ingest.parse_logins),
    (ingest.ingest_cdn_log_job, "cdn_events", ingest.parse_cdn_log),
    (ingest.ingest_order_changes_job, "order_cdc", ingest.parse_order_changes),
    (behavior.hot_items_job, "behavior_events", ingest.parse_user_behavior),
    (weblog.hot_urls_job, "access_events", ingest.parse_access_log),
    (cdn.domain_traffic_job, "cdn_events", ingest.parse_cdn_log),
    (orders.hourly_orders_job, "order_events", ingest.parse_orders),
    (orders.trailing_order_totals_job, "order_cdc", ingest.parse_order_changes),
    (marketing.ad_clicks_by_province_job, "adclick_events", ingest.parse_ad_clicks),
    (calls.write_calls_job, "call_events", ingest.parse_calls),
])
def test_typed_rows_and_rejects_are_stored(spark, odd, job, topic, parse):
    root = work_dir(spark, "stored")
    job(spark, odd, root)
    parsed = parse(read_messages(spark, odd, topic))
    for outcome, rows in (("accepted", parsed.accepted()), ("rejected", parsed.rejected())):
        stored = spark.read.schema(rows.schema).parquet(f"{root}/{topic}/outcome={outcome}")
        assert _rows(stored) == _rows(rows)


def test_side_tables_are_stored(spark, small):
    root = work_dir(spark, "sides")
    ranking = behavior.hot_items_job(spark, small, root)
    assert _rows(spark.read.parquet(f"{root}/ranking")) == _rows(ranking)
    marketing.ad_clicks_by_province_job(spark, small, root)
    assert _rows(spark.read.parquet(f"{root}/blacklist_warnings")) == _rows(marketing.blacklist_warnings_job(spark, small))
    traffic = cdn.domain_traffic_job(spark, small, root)
    assert _rows(spark.read.parquet(f"{root}/documents/v=0")) == _rows(cdn.traffic_documents(traffic))
    report = ingest.ingest_quality_report_job(spark, small, root)
    assert _rows(spark.read.parquet(f"{root}/quality")) == _rows(report)


def test_empty_topic_gives_an_empty_typed_table(spark):
    root = work_dir(spark, "empty")
    spark.createDataFrame([], "msg_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, value STRING").write.parquet(
        f"{root}/behavior_events.parquet")
    assert behavior.hot_items_job(spark, root, f"{root}/out").columns == ["window_end", "item_id", "cnt", "rnk"]
    assert ingest.ingest_user_behavior_job(spark, root).count() == 0


def test_unreadable_totals_are_reported(spark):
    root = work_dir(spark, "relay")
    messages = spark.sql("""SELECT timestamp_seconds(n) AS window_end, value FROM VALUES
                            (1, '3-58.5'), (2, '2--1.25'), (3, 'none'), (4, '5-x') AS t(n, value)""")
    row = orders.load_totals(messages, root).collect()
    assert [(r.id, r["count"], str(r.total)) for r in row] == [(0, 2, "-1.25")]
    assert sorted(r.value for r in spark.read.parquet(f"{root}/unreadable").collect()) == ["5-x", "none"]


def test_lookups_share_one_store(spark, small):
    root = work_dir(spark, "calls")
    whole = _rows(calls.mirror_calls_job(spark, small, root))
    versions = calls.committed_attempts(spark, f"{root}/store")
    assert set(_rows(calls.calls_between_job(spark, small, root))) <= set(whole)
    calls.subscriber_calls_job(spark, small, root).collect()
    assert calls.committed_attempts(spark, f"{root}/store") == versions


def test_emissions_do_not_depend_on_the_stretch(spark):
    events = spark.range(23).select(F.timestamp_seconds(F.col("id") * 400).alias("ts"))
    want = _rows(behavior.counts_every_n(events, 2))
    assert _rows(behavior.counts_every_n(events, 2, stretch=2)) == want
    assert sorted(k for _, k, final in want if not final) == [2, 2, 2, 4, 4, 4, 6, 6, 8, 8]
