"""Order jobs: hourly order table, trailing-day totals from change capture,
the dashboard row and its relay through a topic, distinct buyers, and raw
field cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.cleaning import clean_order_fields
from tidepool.functions.parsing import parse_decimal, parse_long
from tidepool.functions.times import format_time
from tidepool.operators.keyed import update_rows
from tidepool.operators.windows import sliding_aggregate, tumbling_aggregate
from tidepool.plans.ingest import ORDER_CHANGES_SQL, ORDERS_SQL, parse_order_changes, parse_row_changes, parse_orders, store_topic
from tidepool.session import ensure_utc, work_dir
from tidepool.sinks.tables import read_current, upsert_table, write_table
from tidepool.sources.topics import read_messages

MONEY = "decimal(18,2)"
REPLICA_KEY = ["table_name", "uid", "pid"]


def orders_replica(changes: DataFrame) -> DataFrame:
    """The rows left after all changes of ``ingest.parse_row_changes``, in the
    order of the captured database: the last change of each key decides.

    An UPDATE that moves a row to another key also removes the former one.
    The last change is found by aggregation, so no key's history is sorted.
    """
    row = F.struct("position", "price", "order_time")
    nothing = F.lit(None).cast("struct<position:string,price:string,order_time:string>")
    moved = (F.col("old_uid") != F.col("uid")) | (F.col("old_pid") != F.col("pid"))
    written = F.struct(F.lit(1).alias("step"), "uid", "pid", F.when(F.col("op") != "DELETE", row).otherwise(nothing).alias("row"))
    removed = F.struct(F.lit(0).alias("step"), F.col("old_uid").alias("uid"), F.col("old_pid").alias("pid"), nothing.alias("row"))
    steps = changes.select("es", "change_id", "msg_partition", "msg_offset", "row_index", "table_name",
                           F.inline(F.when(moved, F.array(removed, written)).otherwise(F.array(written))))
    order = F.struct("es", "change_id", "msg_partition", "msg_offset", "row_index", "step")
    # max_by ignores null values only in its ordering, so a deletion stays a null row.
    last = steps.groupBy(*REPLICA_KEY).agg(F.max_by("row", order).alias("row"))
    return last.filter(F.col("row").isNotNull()).select(*REPLICA_KEY, "row.*")


def orders_replica_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed changes with their rejects, then the replica."""
    root = work_dir(spark, "orders_replica")
    return write_table(orders_replica(store_topic(spark, data_dir, "order_cdc", parse_row_changes, root)), f"{root}/table")


def hourly_orders(orders: DataFrame) -> DataFrame:
    """Orders per UTC hour, labelled ``yyyy-MM-dd HH``: ``time, count,
    total, avg``. Keyed by ``time`` so a rewrite replaces the hour."""
    agg = tumbling_aggregate(orders, "ts", [], "1 hour",
                             {"count": F.lit(1).cast("long"), "total": F.col("price")})
    return agg.select(format_time(F.col("window_start"), "yyyy-MM-dd HH").alias("time"), "count",
                      F.col("total").cast("double").alias("total"),
                      (F.col("total") / F.col("count")).cast("double").alias("avg"))


def trailing_order_totals(rows: DataFrame, size: str = "1 day", slide: str = "5 seconds",
                          method: str = "auto") -> DataFrame:
    """Order count and exact revenue over every trailing window:
    ``window_end, cnt, total`` (``total`` is ``DECIMAL(18,2)``).

    With 17,280 windows per order, copying rows into windows is out of the
    question; the change-point plan makes the cost follow the number of
    windows with orders, and the keyless running sum is split by time block.
    """
    agg = sliding_aggregate(rows, "ts", [], size, slide,
                            {"cnt": F.lit(1).cast("long"), "total": F.col("price_exact")}, method=method)
    return agg.select("window_end", "cnt", F.col("total").cast(MONEY).alias("total"))


def latest_totals_snapshot(totals: DataFrame) -> DataFrame:
    """The newest window's totals as dashboard row ``id = 0``."""
    latest = totals.agg(F.max_by(F.struct("window_end", "cnt", "total"), F.col("window_end")).alias("l"))
    return latest.filter(F.col("l").isNotNull()).select(
        F.lit(0).alias("id"), "l.window_end", "l.cnt", "l.total")


def publish_totals(totals: DataFrame) -> DataFrame:
    """One ``count-total`` message per window, keyed by the count."""
    cnt = F.col("cnt").cast("string")
    return totals.select("window_end", cnt.alias("key"),
                         F.concat(cnt, F.lit("-"), F.col("total").cast("string")).alias("value"))


def parse_totals_message(value) -> tuple:
    """Split ``count-total`` at the first dash (so a negative total
    survives); null parts mean the message is unreadable."""
    v = F.col(value) if isinstance(value, str) else value
    has_dash = F.instr(v, "-") > 0
    count = F.when(has_dash, parse_long(F.substring_index(v, "-", 1)))
    total = F.when(has_dash, parse_decimal(v.substr(F.instr(v, "-") + 1, F.lit(1 << 30)), 18, 2))
    return count, total


def relay_totals(messages: DataFrame, order: str = "window_end") -> tuple[DataFrame, DataFrame]:
    """Load published totals into dashboard row 0; the last readable message
    in ``order`` wins. Returns ``(row, unreadable messages)``."""
    count, total = parse_totals_message("value")
    parsed = messages.select("*", count.alias("count"), total.alias("total"))
    ok = F.col("count").isNotNull() & F.col("total").isNotNull()
    good = parsed.filter(ok)
    row = good.agg(F.max_by(F.struct("count", "total"), F.col(order)).alias("l")).filter(F.col("l").isNotNull())
    row = row.select(F.lit(0).alias("id"), F.col("l.count").alias("count"), F.col("l.total").cast(MONEY).alias("total"))
    return row, parsed.filter(~ok).select(*messages.columns)


def distinct_buyers(rows: DataFrame) -> DataFrame:
    """Distinct ``uid`` text per UTC day: ``window_end`` (next midnight), ``buyers``. Orders
    without a uid add no buyer, but their day has a row."""
    pairs = rows.select(F.to_date("ts").alias("day"), "uid").distinct()
    per_day = pairs.groupBy("day").agg(F.count("uid").alias("buyers"))
    return per_day.select(F.to_timestamp(F.date_add("day", 1)).alias("window_end"), "buyers")


def distinct_buyers_cumulative(rows: DataFrame) -> DataFrame:
    """Distinct buyers to date at the end of every day from the first to the
    last day with an order: ``day, buyers_to_date``.

    Each buyer is counted once, on its first day (a min aggregation per
    buyer); new buyers per day are summed cumulatively over the calendar,
    which has one row per day.
    """
    firsts = rows.filter(F.col("uid").isNotNull()).groupBy("uid").agg(F.min(F.to_date("ts")).alias("day"))
    new = firsts.groupBy("day").agg(F.count(F.lit(1)).alias("new"))
    span = rows.agg(F.min(F.to_date("ts")).alias("lo"), F.max(F.to_date("ts")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    cal = days.join(new, "day", "left").fillna(0, ["new"])
    from pyspark.sql import Window

    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cal.select("day", F.sum("new").over(w).cast("long").alias("buyers_to_date"))


def distinct_buyers_snapshot(dashboard: DataFrame, cumulative: DataFrame) -> DataFrame:
    """Write the last day's buyer count into dashboard row 0 by update only:
    a dashboard without row 0 stays as it is."""
    last = cumulative.agg(F.max_by("buyers_to_date", "day").alias("count")).filter(F.col("count").isNotNull())
    change = last.select(F.lit(0).cast(dashboard.schema["id"].dataType).alias("id"), F.col("count").cast("long"))
    return update_rows(dashboard, change, ["id"])


# ---------------------------------------------------------------- table jobs

def order_change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted order rows of the change-capture topic, with exact prices."""
    ensure_utc(spark)
    return parse_order_changes(read_messages(spark, data_dir, "order_cdc")).accepted_with("price_exact")


def hourly_orders_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the typed orders with their rejects, upsert the hourly rows into
    the table ``<root>/hours`` keyed by ``time`` and read it back."""
    root = root or work_dir(spark, "hourly_orders")
    upsert_table(spark, hourly_orders(store_topic(spark, data_dir, "order_events", parse_orders, root)), f"{root}/hours", ["time"])
    return read_current(spark, f"{root}/hours")


def trailing_order_totals_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Totals over the stored order rows; unreadable changes are quarantined."""
    return trailing_order_totals(store_topic(spark, data_dir, "order_cdc", parse_order_changes, root, ["price_exact"]))


def latest_totals_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert dashboard row 0 of a fresh dashboard table and read it back."""
    root = work_dir(spark, "dashboard")
    upsert_table(spark, latest_totals_snapshot(trailing_order_totals(order_change_rows(spark, data_dir))), root, ["id"])
    return read_current(spark, root)


def publish_totals_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write one message per window to the landed topic ``<root>/order_totals``
    and read the topic. ``sinks.topics.publish_topic`` sends them to Kafka."""
    messages = publish_totals(trailing_order_totals(order_change_rows(spark, data_dir)))
    return write_table(messages, f"{root or work_dir(spark, 'totals')}/order_totals")


def relay_totals_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the totals, then relay the stored messages."""
    root = root or work_dir(spark, "relay")
    return load_totals(publish_totals_job(spark, data_dir, root), root)


def load_totals(messages: DataFrame, root: str) -> DataFrame:
    """Upsert dashboard row 0 (``<root>/dashboard``) from total messages, write
    unreadable ones to ``<root>/unreadable`` and read the dashboard."""
    row, unreadable = relay_totals(messages)
    write_table(unreadable, f"{root}/unreadable")
    upsert_table(messages.sparkSession, row, f"{root}/dashboard", ["id"])
    return read_current(messages.sparkSession, f"{root}/dashboard")


def distinct_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_buyers(order_change_rows(spark, data_dir))


def distinct_buyers_cumulative_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_buyers_cumulative(order_change_rows(spark, data_dir))


def clean_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return clean_order_fields(read_messages(spark, data_dir, "order_events"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs return. Trailing windows are enumerated
# by joining every order row with all 17,280 window offsets.

HOURLY_ORDERS_SQL = f"""
SELECT strftime(ts, '%Y-%m-%d %H') AS time, count(*) AS count, sum(price) AS total, sum(price) / count(*) AS avg
FROM ({ORDERS_SQL}) GROUP BY 1
"""

TRAILING_ORDER_TOTALS_SQL = f"""
SELECT make_timestamp((epoch_us(ts) // 5000000 + i) * 5000000) AS window_end, count(*) AS cnt,
       CAST(sum(price_exact) AS DECIMAL(18,2)) AS total
FROM ({ORDER_CHANGES_SQL}), range(1, 17281) r(i) GROUP BY 1
"""

LATEST_TOTALS_SNAPSHOT_SQL = f"""
SELECT 0 AS id, window_end, cnt, total FROM ({TRAILING_ORDER_TOTALS_SQL}) ORDER BY window_end DESC LIMIT 1
"""

PUBLISH_TOTALS_SQL = f"""
SELECT window_end, CAST(cnt AS VARCHAR) AS key, CAST(cnt AS VARCHAR) || '-' || CAST(total AS VARCHAR) AS value
FROM ({TRAILING_ORDER_TOTALS_SQL})
"""

RELAY_TOTALS_SQL = f"""
SELECT 0 AS id, cnt AS count, total FROM ({TRAILING_ORDER_TOTALS_SQL}) ORDER BY window_end DESC LIMIT 1
"""

DISTINCT_BUYERS_SQL = f"""
SELECT CAST(CAST(ts AS DATE) + 1 AS TIMESTAMP) AS window_end, count(DISTINCT uid) AS buyers
FROM ({ORDER_CHANGES_SQL}) GROUP BY 1
"""

DISTINCT_BUYERS_CUMULATIVE_SQL = f"""
WITH o AS (SELECT uid, CAST(ts AS DATE) AS d FROM ({ORDER_CHANGES_SQL})),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, (SELECT count(DISTINCT uid) FROM o WHERE o.d <= days.day) AS buyers_to_date FROM days
"""

DISTINCT_BUYERS_SNAPSHOT_SQL = f"""
SELECT 0 AS id, buyers_to_date AS count FROM ({DISTINCT_BUYERS_CUMULATIVE_SQL}) ORDER BY day DESC LIMIT 1
"""

CLEAN_FIELDS_SQL = r"""
SELECT msg_partition, msg_offset, f[3] = '' AS position_empty,
       regexp_replace(regexp_replace(f[3], '^,', ''), ',$', '') AS position_trim,
       CASE WHEN length(f[1]) >= 10 THEN f[1] ELSE lpad(f[1], 10, '0') END AS uid_pad,
       CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS epoch_int,
       CASE WHEN regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(round(TRY_CAST(f[4] AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END AS price_round
FROM (SELECT *, string_split(value, ' ') AS f FROM order_events) WHERE len(f) >= 5
"""

ORDERS_SQL_BY_QUERY = {
    "hourly_orders": HOURLY_ORDERS_SQL,
    "trailing_order_totals": TRAILING_ORDER_TOTALS_SQL,
    "trailing_order_totals_stream": TRAILING_ORDER_TOTALS_SQL,
    "latest_totals_snapshot": LATEST_TOTALS_SNAPSHOT_SQL,
    "publish_totals": PUBLISH_TOTALS_SQL,
    "relay_totals": RELAY_TOTALS_SQL,
    "distinct_buyers": DISTINCT_BUYERS_SQL,
    "distinct_buyers_cumulative": DISTINCT_BUYERS_CUMULATIVE_SQL,
    "distinct_buyers_snapshot": DISTINCT_BUYERS_SNAPSHOT_SQL,
    "clean_fields": CLEAN_FIELDS_SQL,
}
