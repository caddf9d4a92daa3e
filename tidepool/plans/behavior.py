"""Shop behaviour jobs: hot items, page views, unique visitors and counters.

Input is the behaviour topic parsed by ``ingest.parse_user_behavior``; a view
is a row whose trimmed behaviour is exactly ``pv``. Windows are aligned to
1970-01-01 UTC. Every message counts, resent copies included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.hashing import bitmap_position
from tidepool.functions.parsing import floor_div
from tidepool.functions.times import add_elapsed_time, add_time_dimensions
from tidepool.operators.ranking import leaderboard_report, top_n
from tidepool.operators.sequences import block_first_flags, block_running_sum, time_block
from tidepool.operators.windows import duration_us, sliding_aggregate, tumbling_aggregate
from tidepool.plans.ingest import LOGINS_SQL, parse_logins, parse_user_behavior, store_topic
from tidepool.plans.ingest import USER_BEHAVIOR_SQL as _EV
from tidepool.session import ensure_utc, work_dir
from tidepool.sinks.tables import write_table
from tidepool.sources.topics import read_messages

ORDER = ["ts", "msg_partition", "msg_offset"]


def views(events: DataFrame) -> DataFrame:
    """Page views: parsed events whose behaviour is exactly ``pv``."""
    return events.filter(F.col("behavior") == "pv")


def item_views(events: DataFrame, size: str = "60 minutes", slide: str = "5 minutes",
               method: str = "auto") -> DataFrame:
    """Views per item per sliding window: ``item_id, window_end, cnt``."""
    agg = sliding_aggregate(views(events), "ts", ["item_id"], size, slide,
                            {"cnt": F.lit(1).cast("long")}, method=method)
    return agg.select("item_id", "window_end", "cnt")


def hot_items(events: DataFrame, n: int = 3, size: str = "60 minutes", slide: str = "5 minutes",
              method: str = "auto") -> DataFrame:
    """Top ``n`` items per sliding window by views, ties by item id:
    ``window_end, item_id, cnt, rnk``."""
    counts = item_views(events, size, slide, method)
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", "item_id", "cnt", F.col("rnk").cast("int").alias("rnk"))


def hot_categories(events: DataFrame, n: int = 3, size: str = "60 minutes", slide: str = "5 minutes",
                   method: str = "auto") -> DataFrame:
    """Top ``n`` categories per sliding window by views, ties by category id:
    ``window_end, category_id, cnt, rnk`` (category is fixed per item, so
    this is the category-level view of the hot-items ranking)."""
    counts = sliding_aggregate(views(events), "ts", ["category_id"], size, slide,
                               {"cnt": F.lit(1).cast("long")}, method=method)
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("category_id").asc()], n)
    return ranked.select("window_end", "category_id", "cnt", F.col("rnk").cast("int").alias("rnk"))


def hot_items_report(ranked: DataFrame) -> DataFrame:
    """One text block per window of a hot-items ranking."""
    line = F.format_string("No%d: item=%d views=%d", F.col("rnk"), F.col("item_id"), F.col("cnt"))
    return leaderboard_report(ranked, "window_end", "rnk", line)


def hourly_page_views(events: DataFrame, size: str = "1 hour") -> DataFrame:
    """Views per tumbling window: ``window_start, window_end, pv``."""
    return tumbling_aggregate(views(events), "ts", [], size, {"pv": F.lit(1).cast("long")})


def unique_visitors(events: DataFrame, size: str = "1 hour") -> DataFrame:
    """Exact distinct viewers per tumbling window: ``window_end, uv``.

    Distinct (window, user) pairs are formed by a partial-then-final
    aggregation and counted per window, so no window's user set is ever held
    in one place.
    """
    v = views(events)
    end = _window_end(F.col("ts"), size)
    pairs = v.select(end.alias("window_end"), "user_id").distinct()
    return pairs.groupBy("window_end").agg(F.count(F.lit(1)).alias("uv"))


def unique_visitors_approx(events: DataFrame, size: str = "1 hour", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct viewers per window: fixed memory per window,
    ``rsd`` relative standard error. ``window_end, uv_estimate``."""
    end = _window_end(F.col("ts"), size)
    return (views(events).groupBy(end.alias("window_end"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("uv_estimate")))


def unique_visitors_bitmap(events: DataFrame, size: str = "1 hour", bits: int = 2 ** 29,
                           seed: int = 61) -> DataFrame:
    """Distinct viewers as counted by a one-hash bitmap: each user id's decimal
    text is hashed to a bit position and the set bits are counted, so two
    users sharing a position count once (it can only undercount).

    Positions are grouped into Spark bitmaps of 32,768 bits, built per
    (window, bucket) with partial aggregation; a window's count is the sum of
    its buckets' bit counts. Memory per window is bounded by ``bits / 8``
    bytes, spread over buckets.
    """
    end = _window_end(F.col("ts"), size)
    pos = bitmap_position(F.col("user_id").cast("string"), bits, seed)
    v = views(events).select(end.alias("window_end"), pos.alias("pos"))
    buckets = v.groupBy("window_end", F.bitmap_bucket_number("pos").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("pos")).alias("bm"))
    return buckets.groupBy("window_end").agg(F.sum(F.bitmap_count("bm")).cast("long").alias("uv_bitmap"))


def uv_bitmap_vs_exact(events: DataFrame, size: str = "1 hour", bits: int = 2 ** 29, seed: int = 61) -> DataFrame:
    """Exact and bitmap distinct viewers per window and their difference."""
    exact = unique_visitors(events, size)
    approx = unique_visitors_bitmap(events, size, bits, seed)
    both = exact.join(approx, "window_end", "inner")
    return both.select("window_end", "uv", "uv_bitmap", (F.col("uv") - F.col("uv_bitmap")).alias("lost"))


def running_unique_visitors(events: DataFrame, size: str = "1 hour", block_seconds: int = 1) -> DataFrame:
    """For every view, its window's distinct-viewer count so far in
    ``(ts, msg_partition, msg_offset)`` order.

    A view is *new* when it is its user's first in the window (found by a
    min aggregation per window and user); the count so far is the running sum
    of new-view flags, computed per second with carried-in totals so a busy
    window is spread over many tasks.
    """
    v = views(events).select("msg_partition", "msg_offset", "ts", "user_id",
                             _window_end(F.col("ts"), size).alias("window_end"))
    flagged = block_first_flags(v, ["window_end", "user_id"], ORDER, "is_new")
    flagged = flagged.withColumn("_blk", time_block("ts", block_seconds))
    run = block_running_sum(flagged, ["window_end"], "_blk", ORDER,
                            {"uv_so_far": F.col("is_new").cast("long")})
    return run.select("msg_partition", "msg_offset", "window_end", "uv_so_far")


def counts_every_n(events: DataFrame, n: int = 2, size: str = "1 hour", stretch: int = 1_000_000) -> DataFrame:
    """Each window's running event count at every ``n``-th event, plus the
    final count when the window closes: ``window_end, k, is_final``.

    The emitted values depend only on the window's total, so one aggregation
    per window suffices; the emissions are generated from it, ``stretch`` at a
    time and dealt over the tasks, so a busy window never fills one array.
    """
    end = _window_end(F.col("ts"), size)
    totals = events.groupBy(end.alias("window_end")).agg(F.count(F.lit(1)).alias("total"))
    steps = totals.withColumn("steps", floor_div(F.col("total"), n)).filter(F.col("steps") > 0)
    starts = steps.select("window_end", "steps", F.explode(F.sequence(
        F.lit(1).cast("long"), F.col("steps"), F.lit(stretch).cast("long"))).alias("lo"))
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = starts.repartition(parts, "window_end", "lo")
    step = F.explode(F.sequence(F.col("lo"), F.least(F.col("lo") + (stretch - 1), F.col("steps"))))
    every = dealt.select("window_end", step.alias("step")).select(
        "window_end", (F.col("step") * n).alias("k"), F.lit(False).alias("is_final"))
    final = totals.select("window_end", F.col("total").alias("k"), F.lit(True).alias("is_final"))
    return every.unionByName(final)


def counts_after_threshold(events: DataFrame, key: str = "user_id", n: int = 2, size: str = "1 day",
                           boundary_offset_hours: int = 8, block_seconds: int = 3600) -> DataFrame:
    """A key's running count per window, emitted at every event from the
    ``n``-th on. Below ``n``, an event at or after the window's first
    midnight in UTC+8 (or at its last millisecond) emits early and clears the
    count, so every later event of that window also emits early with count 1.

    Columns: ``key, window_end, msg_partition, msg_offset, ts, count, early``.
    """
    size_us = duration_us(size)
    end = _window_end(F.col("ts"), size)
    e = events.select(key, "msg_partition", "msg_offset", "ts", end.alias("window_end"))
    start_us = F.unix_micros("window_end") - F.lit(size_us)
    off = boundary_offset_hours * 3_600_000_000
    day = 86_400_000_000
    local = start_us + F.lit(off)
    boundary_us = (F.call_function("div", local - F.pmod(local, F.lit(day)), F.lit(day)) + 1) * F.lit(day) - F.lit(off)
    e = e.withColumn("_late", (F.unix_micros("ts") >= boundary_us)
                     | (F.unix_micros("ts") == F.unix_micros("window_end") - 1000))
    e = e.withColumn("_blk", time_block("ts", block_seconds))
    run = block_running_sum(e, [key, "window_end"], "_blk", ORDER, {"_c": F.lit(1).cast("long")})
    before = e.groupBy(key, "window_end").agg(F.count(F.when(~F.col("_late"), 1)).alias("_cb"))
    run = run.join(before, [key, "window_end"], "inner")
    # Early mode starts at the first late event when fewer than n events came
    # before it; from then on each event emits and resets the count.
    early_mode = F.col("_late") & (F.col("_cb") + 1 < n)
    first_late = F.col("_c") == F.col("_cb") + 1
    count = F.when(early_mode & first_late, F.col("_c")).when(early_mode, F.lit(1)).otherwise(F.col("_c"))
    emit = early_mode | (F.col("_c") >= n)
    out = run.filter(emit).select(key, "window_end", "msg_partition", "msg_offset", "ts",
                                  count.cast("long").alias("count"), early_mode.alias("early"))
    return out


def user_sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Each user's visits, separated by ``gap`` or more without an event:
    ``user_id, session_start, session_end, events``.

    Events in one ``gap``-long bucket of the clock are always less than
    ``gap`` apart, so each bucket is summed up first and only the summaries
    are put in order: a busy user costs one row per bucket, not per event.
    """
    gap_us = duration_us(gap)
    buckets = events.groupBy("user_id", floor_div(F.unix_micros("ts"), gap_us).alias("bucket")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("user_id").orderBy("bucket")
    # No earlier event, or one too far away for 64 bits, also opens a session.
    idle = F.try_subtract(F.unix_micros("first"), F.unix_micros(F.lag("last").over(w)))
    opened = buckets.withColumn("opens", F.coalesce(idle >= gap_us, F.lit(True)).cast("long"))
    numbered = opened.withColumn("session", F.sum("opens").over(w))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("n").alias("events")).drop("session")


def item_conversion(events: DataFrame) -> DataFrame:
    """Per item: its viewers, and how many of them put it in the cart or
    bought it at or after their first view. A user has such an event exactly
    if their last one is not before the view, so three times per item and user
    are enough."""
    def when(kind: str):
        return F.when(F.col("behavior") == kind, F.col("ts"))

    users = events.filter(F.col("behavior").isin("pv", "cart", "buy")).groupBy("item_id", "user_id").agg(
        F.min(when("pv")).alias("viewed"), F.max(when("cart")).alias("cart"), F.max(when("buy")).alias("buy"))
    items = users.filter(F.col("viewed").isNotNull()).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("cart") >= F.col("viewed")).alias("carted"),
        F.count_if(F.col("buy") >= F.col("viewed")).alias("buyers"))
    return items.withColumn("conversion", F.col("buyers") / F.col("viewers"))


def daily_user_metrics(events: DataFrame, logins: DataFrame) -> DataFrame:
    """Per UTC day: users with any event (``active_users``), those without an
    event on an earlier day (``new_users``) and users with a successful login
    (``members``). Days without either have no row."""
    micros = F.unix_micros("ts")
    day = F.timestamp_micros(F.try_subtract(micros, F.pmod(micros, F.lit(duration_us("1 day"))))).alias("day_start")
    active = events.select("user_id", day).distinct()
    first = F.min("day_start").over(Window.partitionBy("user_id"))
    active = active.select("day_start", F.lit(1).alias("active"), (F.col("day_start") == first).cast("int").alias("new"),
                           F.lit(0).alias("member"))
    members = logins.filter(F.col("event_type") == "success").select("user_id", day).distinct().select(
        "day_start", F.lit(0).alias("active"), F.lit(0).alias("new"), F.lit(1).alias("member"))
    return active.unionByName(members).groupBy("day_start").agg(
        F.sum("active").alias("active_users"), F.sum("new").alias("new_users"), F.sum("member").alias("members"))


def time_dimensions(events: DataFrame) -> DataFrame:
    return add_time_dimensions(events.select("msg_partition", "msg_offset", "ts"), "ts")


def elapsed_time(messages: DataFrame) -> DataFrame:
    parsed = parse_user_behavior(messages)
    typed = parsed.accepted_with("msg_time").select("msg_partition", "msg_offset", "msg_time", "ts")
    out = add_elapsed_time(typed, "msg_time", "ts")
    return out.select("msg_partition", "msg_offset", "before", "after", "lag_s")


def _window_end(ts, size: str):
    size_us = duration_us(size)
    return F.timestamp_micros((floor_div(F.unix_micros(ts), size_us) + 1) * F.lit(size_us))


# ---------------------------------------------------------------- table jobs

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return parse_user_behavior(read_messages(spark, data_dir, "behavior_events")).accepted()


def hot_items_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the typed events with their rejects, then the ranking
    (``<root>/ranking``), and read it back."""
    root = root or work_dir(spark, "hot_items")
    events = store_topic(spark, data_dir, "behavior_events", parse_user_behavior, root)
    return write_table(hot_items(events), f"{root}/ranking")


def user_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_sessions(_events(spark, data_dir))


def item_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_conversion(_events(spark, data_dir))


def daily_user_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir)
    return daily_user_metrics(events, parse_logins(read_messages(spark, data_dir, "login_events")).accepted())


def hot_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_categories(_events(spark, data_dir))


def item_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_views(_events(spark, data_dir))


def hot_items_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_items_report(hot_items(_events(spark, data_dir)))


def hourly_page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_page_views(_events(spark, data_dir))


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_visitors(_events(spark, data_dir))


def unique_visitors_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_visitors_approx(_events(spark, data_dir))


def unique_visitors_bitmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_visitors_bitmap(_events(spark, data_dir))


def uv_bitmap_vs_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return uv_bitmap_vs_exact(_events(spark, data_dir))


def running_unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_unique_visitors(_events(spark, data_dir))


def counts_every_n_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts_every_n(_events(spark, data_dir))


def counts_after_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts_after_threshold(_events(spark, data_dir))


def add_time_dimensions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_dimensions(_events(spark, data_dir))


def add_elapsed_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return elapsed_time(read_messages(spark, data_dir, "behavior_events"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs return: windows are enumerated by brute
# force (every view joined with each of its window offsets), ranks and running
# values come from SQL window functions.


_VIEWS = f"(SELECT *, epoch(ts)::BIGINT AS es FROM ({_EV}) WHERE behavior = 'pv')"

ITEM_VIEWS_SQL = f"""
SELECT item_id, make_timestamp((es // 300 + i) * 300 * 1000000) AS window_end, count(*) AS cnt
FROM {_VIEWS}, range(1, 13) r(i) GROUP BY 1, 2
"""

HOT_ITEMS_SQL = f"""
SELECT window_end, item_id, cnt, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rnk FROM ({ITEM_VIEWS_SQL}))
WHERE rnk <= 3
"""

HOT_ITEMS_REPORT_SQL = f"""
SELECT window_end,
       repeat('=', 40) || chr(10) || 'time: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10)
       || string_agg('No' || rnk || ': item=' || item_id || ' views=' || cnt || chr(10), '' ORDER BY rnk)
       || repeat('=', 40) || chr(10) AS report
FROM ({HOT_ITEMS_SQL}) GROUP BY window_end
"""

HOT_CATEGORIES_SQL = f"""
SELECT window_end, category_id, cnt, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, category_id) AS rnk FROM (
    SELECT category_id, make_timestamp((es // 300 + i) * 300 * 1000000) AS window_end, count(*) AS cnt
    FROM {_VIEWS}, range(1, 13) r(i) GROUP BY 1, 2))
WHERE rnk <= 3
"""

HOURLY_PAGE_VIEWS_SQL = f"""
SELECT make_timestamp((es // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((es // 3600 + 1) * 3600 * 1000000) AS window_end, count(*) AS pv
FROM {_VIEWS} GROUP BY 1, 2
"""

UNIQUE_VISITORS_SQL = f"""
SELECT make_timestamp((es // 3600 + 1) * 3600 * 1000000) AS window_end, count(DISTINCT user_id) AS uv
FROM {_VIEWS} GROUP BY 1
"""

_POSITIONS = f"""
(SELECT make_timestamp((es // 3600 + 1) * 3600 * 1000000) AS window_end, user_id,
        list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)),
                    lambda h, c: (h * 61 + c) % 536870912) AS pos
 FROM {_VIEWS})
"""

UNIQUE_VISITORS_BITMAP_SQL = f"""
SELECT window_end, count(DISTINCT pos) AS uv_bitmap FROM {_POSITIONS} GROUP BY 1
"""

UV_BITMAP_VS_EXACT_SQL = f"""
SELECT window_end, count(DISTINCT user_id) AS uv, count(DISTINCT pos) AS uv_bitmap,
       count(DISTINCT user_id) - count(DISTINCT pos) AS lost
FROM {_POSITIONS} GROUP BY 1
"""

RUNNING_UNIQUE_VISITORS_SQL = f"""
SELECT msg_partition, msg_offset, window_end,
       sum(CASE WHEN first_seen THEN 1 ELSE 0 END) OVER (PARTITION BY window_end ORDER BY es, msg_partition, msg_offset
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS uv_so_far
FROM (SELECT *, make_timestamp((es // 3600 + 1) * 3600 * 1000000) AS window_end,
             row_number() OVER (PARTITION BY es // 3600, user_id ORDER BY es, msg_partition, msg_offset) = 1 AS first_seen
      FROM {_VIEWS})
"""

COUNTS_EVERY_N_SQL = f"""
WITH t AS (SELECT make_timestamp((epoch(ts)::BIGINT // 3600 + 1) * 3600 * 1000000) AS window_end, count(*) AS total
           FROM ({_EV}) GROUP BY 1)
SELECT window_end, k, false AS is_final FROM t, range(2, total + 1, 2) r(k)
UNION ALL SELECT window_end, total AS k, true AS is_final FROM t
"""

ADD_TIME_DIMENSIONS_SQL = f"""
SELECT msg_partition, msg_offset, ts, strftime(ts, '%Y-%m-%d') AS date, strftime(ts, '%H:%M:%S') AS time,
       strftime(ts, '%Y%m%d') AS date_key, strftime(ts, '%Y%m%d%H%M') AS minute_key,
       strftime(ts, '%Y-%m-%d_%H') AS date_hour,
       printf('%s %02d:%02d~%s %02d:%02d', strftime(ts, '%Y-%m-%d'), hour(ts), minute(ts) - minute(ts) % 5,
              strftime(ts, '%Y-%m-%d'), hour(ts) + CASE WHEN minute(ts) - minute(ts) % 5 = 55 THEN 1 ELSE 0 END,
              (minute(ts) - minute(ts) % 5 + 5) % 60) AS range5,
       make_timestamp(((epoch_us(ts) + 28800000000) // 86400000000 + 1) * 86400000000 - 28800000000) AS next_midnight
FROM ({_EV})
"""

ADD_ELAPSED_TIME_SQL = f"""
SELECT msg_partition, msg_offset, epoch_us(msg_time) < epoch_us(ts) AS before, epoch_us(msg_time) > epoch_us(ts) AS after,
       (epoch_us(msg_time) // 1000000) - (epoch_us(ts) // 1000000) AS lag_s
FROM ({_EV})
"""

USER_SESSIONS_SQL = f"""
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, msg_partition, msg_offset) AS session FROM (
    SELECT *, CASE WHEN epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts, msg_partition, msg_offset)
                        < 1800000000 THEN 0 ELSE 1 END AS opens FROM ({_EV})))
GROUP BY user_id, session
"""

ITEM_CONVERSION_SQL = f"""
WITH e AS ({_EV}), v AS (SELECT item_id, user_id, min(ts) AS t FROM e WHERE behavior = 'pv' GROUP BY ALL),
a AS (SELECT DISTINCT e.item_id, e.user_id, e.behavior FROM e JOIN v ON e.item_id = v.item_id AND e.user_id = v.user_id AND e.ts >= v.t)
SELECT item_id, count(DISTINCT user_id) AS viewers, count(*) FILTER (behavior = 'cart') AS carted,
       count(*) FILTER (behavior = 'buy') AS buyers, count(*) FILTER (behavior = 'buy') / count(DISTINCT user_id) AS conversion
FROM a GROUP BY item_id
"""

DAILY_USER_METRICS_SQL = f"""
WITH e AS (SELECT DISTINCT CAST(date_trunc('day', ts) AS TIMESTAMP) AS d, user_id FROM ({_EV})),
f AS (SELECT user_id, min(d) AS d FROM e GROUP BY user_id),
l AS (SELECT DISTINCT CAST(date_trunc('day', ts) AS TIMESTAMP) AS d, user_id FROM ({LOGINS_SQL}) WHERE event_type = 'success')
SELECT d AS day_start, (SELECT count(*) FROM e WHERE e.d = days.d) AS active_users,
       (SELECT count(*) FROM f WHERE f.d = days.d) AS new_users, (SELECT count(*) FROM l WHERE l.d = days.d) AS members
FROM (SELECT d FROM e UNION SELECT d FROM l) AS days
"""

BEHAVIOR_SQL = {
    "user_sessions": USER_SESSIONS_SQL,
    "item_conversion": ITEM_CONVERSION_SQL,
    "daily_user_metrics": DAILY_USER_METRICS_SQL,
    "item_views": ITEM_VIEWS_SQL,
    "hot_items": HOT_ITEMS_SQL,
    "hot_items_report": HOT_ITEMS_REPORT_SQL,
    "hot_categories": HOT_CATEGORIES_SQL,
    "hourly_page_views": HOURLY_PAGE_VIEWS_SQL,
    "unique_visitors": UNIQUE_VISITORS_SQL,
    "unique_visitors_bitmap": UNIQUE_VISITORS_BITMAP_SQL,
    "uv_bitmap_vs_exact": UV_BITMAP_VS_EXACT_SQL,
    "running_unique_visitors": RUNNING_UNIQUE_VISITORS_SQL,
    "counts_every_n": COUNTS_EVERY_N_SQL,
    "add_time_dimensions": ADD_TIME_DIMENSIONS_SQL,
    "add_elapsed_time": ADD_ELAPSED_TIME_SQL,
}
