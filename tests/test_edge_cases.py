"""Documented behaviours on small rows built here, including odd ones.

All ids, numbers, URLs and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidepool.functions.attributes import extract_attributes, rewrite_attribute
from tidepool.functions.times import add_time_dimensions
from tidepool.operators import keyed as K
from tidepool.operators.windows import sliding_aggregate
from tidepool.plans import behavior, calls, cdn, ingest, logins, marketing, orders, weblog

T0 = dt.datetime(2024, 3, 4, 10, 0, 0)


def _msgs(spark, values):
    rows = [(0, i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, value STRING")


def test_behavior_parse_rules(spark):
    values = ["7,501,12,pv,1704067200", " 8 , 502 , 13 , PV , 1704067201 ", "9,503,14,pv", None, "",
              "u1,1,1,pv,1", "1,2,3,pv,1704067200,extra", "1,2,99999999999,pv,1", "-4,5,6,buy,-1"]
    p = ingest.parse_user_behavior(_msgs(spark, values))
    ok = {r.msg_offset: r for r in p.accepted().collect()}
    assert sorted(ok) == [0, 1, 6, 8]
    assert ok[1].behavior == "PV" and ok[1].user_id == 8
    assert ok[8].user_id == -4 and ok[8].ts == dt.datetime(1969, 12, 31, 23, 59, 59)
    reasons = {r.msg_offset: r.reason for r in p.rejected().collect()}
    assert reasons == {2: "too few fields", 3: "null value", 4: "too few fields", 5: "bad user_id",
                       7: "bad category_id"}


def test_cdn_trailing_tab_and_two_ips_accepted(spark):
    values = ["v\tCN\tE\t2024-03-04 13:05:00\t10.0.0.1,10.0.0.2\ta.example\t900\t",
              "v\tCN\tM\t2024-03-04 13:05:00\t10.0.0.1\ta.example\t900",
              "v\tCN\tE\t2024-03-04 13:05:00\t10.0.0.1\ta.example\t12k",
              "v\tCN\tE\t2024-3-4 13:05:00\t10.0.0.1\ta.example\t5"]
    p = ingest.parse_cdn_log(_msgs(spark, values), "E")
    out = {r.msg_offset: r.outcome for r in p.frame.collect()}
    assert out == {0: "accepted", 1: "filtered", 2: "rejected", 3: "rejected"}


def test_traffic_labels_use_24_hour_clock(spark):
    lines = spark.createDataFrame(
        [(0, 0, dt.datetime(2024, 1, 1, 1, 5, 10), "a.example", 5), (0, 1, dt.datetime(2024, 1, 1, 13, 5, 20), "a.example", 7)],
        "msg_partition INT, msg_offset BIGINT, ts TIMESTAMP, domain STRING, traffic BIGINT")
    docs = {r.doc_id: r.body for r in cdn.traffic_documents(cdn.domain_traffic(lines)).collect()}
    assert docs == {"2024-01-01 01:05a.example": '{"time":"2024-01-01 01:05","domain":"a.example","traffics":"5"}',
                    "2024-01-01 13:05a.example": '{"time":"2024-01-01 13:05","domain":"a.example","traffics":"7"}'}


def test_site_visit_short_lines(spark):
    values = ["3,7,42", "3,7,", "3,7,,", "3,7,42,m", "3, 7,42", "", None, "1,2"]
    p = ingest.parse_site_visits(_msgs(spark, values))
    got = {r.msg_offset: (r.hour, r.user_id, r.site_id) for r in p.accepted().collect()}
    assert got == {0: ("3", "7", "42"), 3: ("3", "7", "42"), 4: ("3", " 7", "42")}


def _logins(spark, rows):
    return spark.createDataFrame(
        [(u, 0, o, t, T0 + dt.timedelta(seconds=s)) for u, o, t, s in rows],
        "user_id BIGINT, msg_partition INT, msg_offset BIGINT, event_type STRING, ts TIMESTAMP")


def test_login_failures_examples(spark):
    df = _logins(spark, [(1, 0, "fail", 0), (1, 1, "fail", 1), (1, 2, "fail", 2),
                         (2, 3, "fail", 100), (2, 4, "fail", 102),
                         (3, 5, "fail", 200), (3, 6, "success", 201), (3, 7, "fail", 202),
                         (4, 8, "FAIL", 300), (4, 9, "fail", 300)])
    bursts = sorted((r.user_id, (r.first_fail - T0).seconds, (r.last_fail - T0).seconds, r.failures)
                    for r in logins.login_failure_bursts(df).collect())
    assert bursts == [(1, 0, 2, 3), (2, 100, 102, 2)]
    pairs = sorted((r.user_id, r.first_offset) for r in logins.consecutive_login_failures(df).collect())
    assert pairs == [(1, 0), (1, 1)]


def test_cap_and_warning(spark):
    rows = [(7, 30, "north", T0 + dt.timedelta(seconds=i), i) for i in range(121)]
    rows += [(8, 30, "south", T0, 500)]
    clicks = spark.createDataFrame([(0, o, u, a, p, "c", t) for u, a, p, t, o in rows],
                                   "msg_partition INT, msg_offset BIGINT, user_id BIGINT, ad_id BIGINT, "
                                   "province STRING, city STRING, ts TIMESTAMP")
    assert marketing.cap_ad_clicks(clicks).count() == 101
    warn = marketing.blacklist_warnings(clicks).collect()
    assert len(warn) == 1 and warn[0].warned_at == T0 + dt.timedelta(seconds=100)
    assert warn[0].msg == "Click over 100 times today."


def test_bitmap_collision(spark):
    ev = spark.createDataFrame([(1386072, "pv", T0), (3000800, "pv", T0)], "user_id BIGINT, behavior STRING, ts TIMESTAMP")
    r = behavior.uv_bitmap_vs_exact(ev).collect()[0]
    assert (r.uv, r.uv_bitmap, r.lost) == (2, 1, 1)
    from tidepool.functions.hashing import bitmap_position
    pos = spark.range(1).select(bitmap_position(F.lit("1386072"))).collect()[0][0]
    assert pos == 506989027


def test_salt_and_mirror_example(spark):
    stored = spark.createDataFrame(
        [("13000000007", "13000000042", "20240105083000", 1704443400000, "0090", "1")],
        "call1 STRING, call2 STRING, date_time STRING, date_time_ts BIGINT, duration STRING, flag STRING")
    salted = calls.salt_calls(stored).collect()[0]
    assert salted.salt == "02"
    assert salted.row_key == "02_13000000007_20240105083000_13000000042_1_0090"
    keys = sorted(r.row_key for r in calls.mirror_calls(calls.salt_calls(stored).select(*calls.STORE_COLUMNS)).collect())
    assert keys == ["02_13000000007_20240105083000_13000000042_1_0090",
                    "05_13000000042_20240105083000_13000000007_0_0090"]


def test_attribute_pairs(spark):
    df = spark.createDataFrame([("a=1&b=&c=1=2&a=2&=x&bare",)], "packed STRING")
    r = extract_attributes(df, F.col("packed"), "&", ["a", "b"]).collect()[0]
    assert r.a == "1" and r.b is None
    assert r.attrs == {"a": "2", "": "x"}
    out = df.select(rewrite_attribute(F.col("packed"), "&", "c", "9").alias("p")).collect()[0].p
    assert out == "a=1|b=|c=9|a=2|=x|bare"
    none = df.select(rewrite_attribute(F.lit("x=1&&"), "&", "page", "1").alias("p")).collect()[0].p
    assert none == "x=1"


def test_five_minute_range_end_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 57),)], "ts TIMESTAMP")
    r = add_time_dimensions(df).collect()[0]
    assert r.range5 == "2024-01-01 23:55~2024-01-01 24:00"
    assert r.next_midnight == dt.datetime(2024, 1, 2, 16, 0)


def test_keyed_table_example(spark):
    base = spark.createDataFrame([], "key BIGINT, value STRING")
    ins = spark.createDataFrame([(k, k, f"v{k}") for k in range(3)], "key BIGINT, op_seq BIGINT, value STRING")
    table, refused = K.insert_rows(base, ins, ["key"])
    table, failed = K.delete_rows(table, spark.createDataFrame([(0, 10)], "key BIGINT, op_seq BIGINT"), ["key"])
    table = K.update_rows(table, spark.createDataFrame([(6, 11, "x")], "key BIGINT, op_seq BIGINT, value STRING"),
                          ["key"], "op_seq", ["value"])
    assert sorted(tuple(r) for r in table.collect()) == [(1, "v1"), (2, "v2")]
    assert refused.count() == 0 and failed.count() == 0


def test_window_plans_agree(spark):
    rows = [(k % 3 if k % 7 else None, T0 + dt.timedelta(seconds=17 * k), k % 5) for k in range(400)]
    df = spark.createDataFrame(rows, "key INT, ts TIMESTAMP, v BIGINT")
    results = []
    for method in ("window", "panes", "deltas"):
        out = sliding_aggregate(df, "ts", ["key"], "10 minutes", "30 seconds",
                                {"n": F.lit(1).cast("long"), "s": F.col("v")}, method=method)
        results.append(sorted(((-1 if r.key is None else r.key), r.window_end, r.n, r.s) for r in out.collect()))
    assert results[0] == results[1] == results[2]
    assert len(results[0]) > 0


def test_as_of_dates(spark):
    from tidepool.functions.times import add_as_of_dates

    df = spark.createDataFrame([(1,)], "x INT")
    r = add_as_of_dates(df, F.lit(dt.datetime(2024, 3, 1, 0, 30)), {"month": "yyyyMM"}).collect()[0]
    assert (r.today, r.yesterday, r.month) == ("2024-03-01", "2024-02-29", "202403")


def test_quality_report_adds_up(spark, odd):
    from tidepool.sources.topics import read_messages

    feeds = {name: read_messages(spark, odd, name) for name in ingest.FEEDS}
    for r in ingest.ingest_quality_report(feeds).collect():
        assert r.accepted + r.rejected + r.filtered == r.messages == feeds[r.feed].count()


def test_kafka_source_options():
    from tidepool.sources.topics import kafka_options

    opts = kafka_options("broker:9092", "behavior", {1: 877, 0: 1200}, 200_000)
    assert opts["subscribe"] == "behavior"
    assert opts["startingOffsets"] == '{"behavior": {"0": 1200, "1": 877}}' or \
        opts["startingOffsets"] == '{"behavior": {"1": 877, "0": 1200}}'
    assert opts["maxOffsetsPerTrigger"] == "200000"
    assert kafka_options("b", "t")["startingOffsets"] == "latest"


def test_extreme_times_never_stop_a_job(spark):
    from tidepool.plans import behavior

    values = [f"1,2,3,pv,{t}" for t in (-2**63, 2**63 - 1, 9223372036854, -9223372036854, 1709546400)]
    views = ingest.parse_user_behavior(_msgs(spark, values)).accepted()
    assert [r.msg_offset for r in views.filter("year(ts) = 2024").collect()] == [4]
    assert behavior.hot_items(views).count() > 0


def test_line_breaks_are_not_part_of_numbers(spark):
    from tidepool.functions.parsing import parse_decimal_double, parse_long

    rows = spark.createDataFrame([("900\r",), ("900\n",), ("900",)], "v STRING")
    got = rows.select(parse_long("v").alias("a"), parse_decimal_double("v").alias("b")).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), (900, 900.0)]


def test_missing_offsets_start_at_the_earliest_message():
    from tidepool.sources.topics import kafka_options

    opts = kafka_options("b:9092", "t", {1: 877}, partitions=3)
    assert opts["startingOffsets"] == '{"t": {"0": -2, "1": 877, "2": -2}}'
    assert "failOnDataLoss" not in opts


def test_line_breaks_are_values_too(spark):
    row = spark.createDataFrame([("x=\n&q=1", "a=1&\n")], "packed STRING, tail STRING")
    got = extract_attributes(row, F.col("packed"), "&", ["x", "q"]).first()
    assert (got.x, got.q, got.attrs) == ("\n", "1", {"x": "\n", "q": "1"})
    assert row.select(rewrite_attribute(F.col("tail"), "&", "a", "2")).first()[0] == "a=2|\n"


def test_orders_without_a_buyer_keep_their_day(spark):
    rows = spark.createDataFrame([("01", T0), ("1", T0), (None, T0), (None, T0 + dt.timedelta(days=1))], "uid STRING, ts TIMESTAMP")
    assert sorted(r.buyers for r in orders.distinct_buyers(rows).collect()) == [0, 2]
    assert sorted(r.buyers_to_date for r in orders.distinct_buyers_cumulative(rows).collect()) == [2, 2]


def test_failures_at_both_ends_of_time(spark):
    times = [-9223300000000, 9223300000000, 9223300000001]
    events = ingest.ingest_logins(_msgs(spark, [f"7,10.0.0.1,fail,{t}" for t in times]))
    assert [r.failures for r in logins.login_failure_bursts(events).select("failures").collect()] == [2]
    assert [r.first_offset for r in logins.consecutive_login_failures(events).select("first_offset").collect()] == [1]


def test_hits_at_the_lateness_limit_are_dropped(spark):
    # the second hit moves the watermark to exactly a minute after the first window's end
    t = dt.datetime(2024, 3, 4, 10, 0, 30)
    hits = spark.createDataFrame([(0, 0, T0, t, "/a"), (0, 1, T0, t + dt.timedelta(seconds=91), "/b"), (0, 2, T0, t, "/a")],
                                 "msg_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, ts TIMESTAMP, url STRING")
    got = weblog.revised_counts(hits, "1 minute", "1 minute").filter("url = '/a'").collect()
    assert [(r.cnt, r.revisions) for r in got] == [(1, 0)]
