"""Jobs whose results no SQL statement states directly, checked against
plain-Python simulations of their rules over the landed tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidepool.operators import keyed as K
from tidepool.plans import behavior, ingest, logins, orders, weblog
from tidepool.sources.topics import read_messages, read_table


def _burst_sim(events, within_us=2_000_000, min_failures=2):
    out = []
    by_user = {}
    for e in events:
        by_user.setdefault(e[0], []).append(e)
    for user, evs in by_user.items():
        evs.sort(key=lambda e: (e[1], e[2], e[3]))
        is_open, t0, last, n = False, 0, 0, 0
        for _, t, _, _, fail in evs:
            if is_open and t > t0 + within_us:
                if n >= min_failures:
                    out.append((user, t0, last, n))
                is_open = False
            if fail:
                if is_open:
                    n, last = n + 1, t
                else:
                    is_open, t0, last, n = True, t, t, 1
            else:
                is_open = False
        if is_open and n >= min_failures:
            out.append((user, t0, last, n))
    return sorted(out)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_login_failure_bursts(spark, request, which):
    data = request.getfixturevalue(which)
    lg = ingest.parse_logins(read_messages(spark, data, "login_events")).accepted()
    rows = lg.select("user_id", F.unix_micros("ts"), "msg_partition", "msg_offset",
                     (F.col("event_type") == "fail")).collect()
    expected = _burst_sim([tuple(r) for r in rows])
    got = sorted((r.user_id, r.a, r.b, r.failures) for r in logins.login_failure_bursts(lg).select(
        "user_id", F.unix_micros("first_fail").alias("a"), F.unix_micros("last_fail").alias("b"), "failures").collect())
    assert got == expected


def _apply_sim(base, ops):
    table = dict(base)
    seen = set()
    for key, seq, op, value in sorted(ops, key=lambda o: o[1]):
        if seq in seen:
            continue
        seen.add(seq)
        if op == "INSERT":
            if key not in table:
                table[key] = value
        elif op == "UPSERT":
            table[key] = value
        elif op == "UPDATE":
            if key in table:
                table[key] = value
        elif op == "DELETE":
            table.pop(key, None)
    return sorted(table.items(), key=lambda kv: kv[0])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_apply_change_log(spark, request, which):
    data = request.getfixturevalue(which)
    base = read_table(spark, data, "kv_rows")
    ops = read_table(spark, data, "kv_ops")
    expected = _apply_sim([(r.key, r.value) for r in base.collect()],
                          [(r.key, r.op_seq, r.op, r.value) for r in ops.collect()])
    table, _ = K.apply_change_log(base, ops)
    assert sorted(((r.key, r.value) for r in table.collect()), key=lambda kv: kv[0]) == expected


def test_apply_change_log_redelete_and_reinsert(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "key BIGINT, value STRING")
    ops = spark.createDataFrame(
        [(1, 1, "DELETE", None), (1, 2, "INSERT", "a2"), (1, 3, "INSERT", "a3"), (1, 4, "UPDATE", None),
         (2, 5, "INSERT", "b2"), (3, 6, "UPDATE", "c"), (3, 7, "INSERT", "c1"), (4, 8, "DELETE", None),
         (1, 4, "UPDATE", None)],
        "key BIGINT, op_seq BIGINT, op STRING, value STRING")
    table, report = K.apply_change_log(base, ops)
    assert sorted(tuple(r) for r in table.collect()) == [(1, None), (2, "b"), (3, "c1")]
    outcomes = sorted((r.op_seq, r.outcome) for r in report.collect())
    assert outcomes == [(3, "refused insert"), (5, "refused insert"), (6, "unknown update"), (8, "failed delete")]


def _pairs(packed):
    out = []
    for piece in packed.split("&"):
        parts = piece.split("=")
        while parts and parts[-1] == "":
            parts.pop()
        if len(parts) == 2:
            out.append((parts[0], parts[1]))
    return out


def test_extract_and_rewrite_attributes(spark, small):
    hits = ingest.parse_access_log(read_messages(spark, small, "access_events")).accepted()
    urls = {(r.msg_partition, r.msg_offset): r.url for r in hits.filter(F.col("url").contains("?")).collect()}
    got = {(r.msg_partition, r.msg_offset): r for r in weblog.search_attributes(hits).collect()}
    rew = {(r.msg_partition, r.msg_offset): r.packed for r in weblog.rewrite_search_attribute(hits).collect()}
    assert set(got) == set(urls) == set(rew)
    for k, url in urls.items():
        packed = url.split("?", 1)[1]
        pairs = _pairs(packed)
        first = {}
        for a, b in pairs:
            first.setdefault(a, b)
        assert got[k].q == first.get("q") and got[k].page == first.get("page")
        assert dict(got[k].attrs) == dict(pairs)
        pieces = packed.split("&")
        while pieces and pieces[-1] == "":
            pieces.pop()
        keys = [p.split("=", 1)[0] for p in pieces]
        if "page" in keys:
            pieces[keys.index("page")] = "page=1"
        assert rew[k] == "|".join(pieces)


def test_approximate_visitors_within_bound(spark, small):
    ev = ingest.parse_user_behavior(read_messages(spark, small, "behavior_events")).accepted()
    exact = {r.window_end: r.uv for r in behavior.unique_visitors(ev).collect()}
    approx = {r.window_end: r.uv_estimate for r in behavior.unique_visitors_approx(ev).collect()}
    assert set(exact) == set(approx)
    for w, uv in exact.items():
        assert abs(approx[w] - uv) <= max(0.15 * uv, 0) or (uv == 1 and approx[w] >= 1)


def _threshold_sim(events, n=2, off_hours=8):
    out = []
    groups = {}
    for user, p, o, ts in events:
        day = ts.date()
        groups.setdefault((user, day), []).append((ts, p, o))
    for (user, day), evs in groups.items():
        evs.sort()
        start = dt.datetime.combine(day, dt.time())
        boundary = start + dt.timedelta(hours=24 - off_hours)
        count = 0
        for ts, p, o in evs:
            count += 1
            late = ts >= boundary or ts == start + dt.timedelta(days=1) - dt.timedelta(milliseconds=1)
            if count >= n:
                out.append((user, p, o, count, False))
            elif late:
                out.append((user, p, o, count, True))
                count = 0
    return sorted(out)


def test_counts_after_threshold(spark, small):
    ev = ingest.parse_user_behavior(read_messages(spark, small, "behavior_events")).accepted()
    ev = ev.filter(F.year("ts") < 3000)
    rows = [(r.user_id, r.msg_partition, r.msg_offset, r.ts) for r in ev.collect()]
    got = sorted((r.user_id, r.msg_partition, r.msg_offset, r["count"], r.early)
                 for r in behavior.counts_after_threshold(ev).collect())
    assert got == _threshold_sim(rows)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rejects_by_reason_adds_up(spark, request, which):
    data = request.getfixturevalue(which)
    feeds = {name: read_messages(spark, data, name) for name in ingest.REJECTS}
    by_reason = {}
    for r in ingest.ingest_rejects_by_reason(feeds).collect():
        by_reason[r.feed] = by_reason.get(r.feed, 0) + r.rejects
    for name, fn in ingest.REJECTS.items():
        assert by_reason.get(name, 0) == fn(feeds[name]).count()
    report = {r.feed: r.rejected for r in ingest.ingest_quality_report(feeds).collect()}
    for name in ingest.REJECTS:
        if name != "order_cdc":
            assert by_reason.get(name, 0) == report[name]


def test_long_attack_run_matches_simulation(spark):
    # A made-up attack: 600 failures one second apart (some seconds doubled),
    # closed by a success one second after the last failure.
    t0 = dt.datetime(2024, 3, 4)
    rows = [(5402, 0, i, "fail", t0 + dt.timedelta(seconds=i)) for i in range(600)]
    rows += [(5402, 1, 1000 + i, "fail", t0 + dt.timedelta(seconds=i)) for i in range(0, 600, 7)]
    rows += [(5402, 0, 700, "success", t0 + dt.timedelta(seconds=600))]
    df = spark.createDataFrame(rows, "user_id BIGINT, msg_partition INT, msg_offset BIGINT, event_type STRING, ts TIMESTAMP")
    sim = _burst_sim([(u, int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1e6), p, o, e == "fail")
                      for u, p, o, e, t in rows])
    got = sorted((r.user_id, r.a, r.b, r.failures) for r in logins.login_failure_bursts(df).select(
        "user_id", F.unix_micros("first_fail").alias("a"), F.unix_micros("last_fail").alias("b"), "failures").collect())
    assert got == sim
    assert len(sim) == 200


def _replica_sim(messages):
    """The replica's rows by applying every change in order."""
    changes = []
    for m in messages:
        try:
            e = json.loads(m.value)
            place = (int(e["es"]), int(e["id"]), m.msg_partition, m.msg_offset)
        except (TypeError, ValueError, KeyError):
            continue
        if e.get("database") == "test" and e.get("type") in ("INSERT", "UPDATE", "DELETE"):
            changes.append((place, e))
    table = {}
    for _, e in sorted(changes, key=lambda c: c[0]):
        for i, row in enumerate(e.get("data") or []):
            if not row or row.get("uid") is None or row.get("pid") is None:
                continue
            old = (e.get("old") or [])[i:i + 1]
            old = (old and old[0]) or {}
            if e["type"] == "UPDATE":
                table.pop((e["table"], old.get("uid") or row["uid"], old.get("pid") or row["pid"]), None)
            table.pop((e["table"], row["uid"], row["pid"]), None)
            if e["type"] != "DELETE":
                table[e["table"], row["uid"], row["pid"]] = (row.get("position"), row.get("price"), row.get("timestamp"))
    return {(*k, *v) for k, v in table.items()}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_orders_replica(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = [tuple(r) for r in orders.orders_replica_job(spark, data_dir).collect()]
    expected = _replica_sim(read_messages(spark, data_dir, "order_cdc").collect())
    assert len(got) == len(set(got)) and set(got) == expected and got


def test_orders_replica_moves_and_rejects(spark):
    """Made-up change messages: a row changes its key, another is deleted and set again."""
    def message(offset, es, op, data, old=None):
        value = json.dumps({"database": "test", "table": "t", "type": op, "es": es, "id": 1, "data": data, "old": old})
        return 0, offset, dt.datetime(2024, 1, 1), value

    rows = [message(3, 30, "UPDATE", [{"uid": "1", "pid": "b", "price": "n/a"}], [{"pid": "a"}]),
            message(0, 10, "INSERT", [{"uid": "1", "pid": "a", "price": "5"}, {"uid": "2", "pid": "a", "price": ""}, {"uid": "3"}, None]),
            message(1, 20, "DELETE", [{"uid": "2", "pid": "a"}]), message(2, 15, "UPDATE", [{"uid": "2", "pid": "a", "price": "7"}]),
            message(4, None, "INSERT", [{"uid": "9", "pid": "z"}]), (0, 5, dt.datetime(2024, 1, 1), "{"), (0, 6, dt.datetime(2024, 1, 1), None)]
    parsed = ingest.parse_row_changes(spark.createDataFrame(rows, "msg_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, value STRING"))
    assert [tuple(r) for r in orders.orders_replica(parsed.accepted()).collect()] == [("t", "1", "b", None, "n/a", None)]
    assert sorted((r.msg_offset, r.reason) for r in parsed.rejected().collect()) == [
        (0, "no uid or pid"), (0, "no uid or pid"), (4, "no es or id"), (5, "not JSON"), (6, "not JSON")]
