"""Marketing and advertising jobs: channel funnels and ad clicks per province
after a per-user daily click cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.sequences import block_row_number, time_block
from tidepool.operators.windows import sliding_aggregate
from tidepool.plans.ingest import AD_CLICKS_SQL, parse_ad_clicks, store_topic
from tidepool.session import ensure_utc, work_dir
from tidepool.sinks.tables import write_table
from tidepool.sources.topics import read_messages, read_table

CLICK_ORDER = ["ts", "msg_partition", "msg_offset"]
EXCLUDED_BEHAVIOR = "UNINSTALL"


def marketing_actions(events: DataFrame) -> DataFrame:
    """Marketing rows other than exact ``UNINSTALL``, with their event time."""
    return (events.filter(F.col("behavior") != EXCLUDED_BEHAVIOR)
            .withColumn("ts", F.timestamp_millis("epoch_ms")))


def marketing_by_channel(events: DataFrame, size: str = "1 hour", slide: str = "10 seconds",
                         method: str = "auto") -> DataFrame:
    """Actions per exact channel and behaviour per sliding window:
    ``window_start, window_end, channel, behavior, cnt``."""
    agg = sliding_aggregate(marketing_actions(events), "ts", ["channel", "behavior"], size, slide,
                            {"cnt": F.lit(1).cast("long")}, method=method)
    return agg.select("window_start", "window_end", "channel", "behavior", "cnt")


def marketing_total(events: DataFrame, size: str = "1 hour", slide: str = "10 seconds",
                    method: str = "auto") -> DataFrame:
    """All counted actions per sliding window, labelled ``app marketing`` /
    ``count`` to share the per-channel table's shape."""
    agg = sliding_aggregate(marketing_actions(events), "ts", [], size, slide,
                            {"cnt": F.lit(1).cast("long")}, method=method)
    return agg.select("window_start", "window_end", F.lit("app marketing").alias("channel"),
                      F.lit("count").alias("behavior"), "cnt")


def number_daily_clicks(clicks: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Number each click within its (user, ad, UTC day) in
    ``(ts, msg_partition, msg_offset)`` order, as ``click_no``.

    Counting is split into hourly blocks with carried-in counts, so a user
    clicking one ad thousands of times is spread over many tasks.
    """
    c = clicks.withColumn("day", F.to_date("ts")).withColumn("_blk", time_block("ts", block_seconds))
    numbered = block_row_number(c, ["user_id", "ad_id", "day"], "_blk", CLICK_ORDER, "click_no")
    return numbered.drop("_blk")


def cap_ad_clicks(clicks: DataFrame, cap: int = 100) -> DataFrame:
    """Clicks among the first ``cap`` of their user, ad and UTC day; later
    clicks are treated as fraud and dropped."""
    numbered = number_daily_clicks(clicks)
    return numbered.filter(F.col("click_no") <= cap).select(*clicks.columns)


def blacklist_warnings(clicks: DataFrame, cap: int = 100) -> DataFrame:
    """One warning per user, ad and day whose clicks exceed ``cap``, stamped
    with the time of click ``cap + 1``."""
    numbered = number_daily_clicks(clicks)
    return numbered.filter(F.col("click_no") == cap + 1).select(
        "user_id", "ad_id", "day", F.col("ts").alias("warned_at"),
        F.lit(f"Click over {cap} times today.").alias("msg"))


def ad_clicks_by_province(clicks: DataFrame, cap: int = 100, size: str = "1 hour", slide: str = "5 seconds",
                          method: str = "auto") -> tuple[DataFrame, DataFrame]:
    """Capped clicks per exact province per sliding window
    (``window_end, province, cnt``), and the fraud warnings as a side output.
    Both come from one numbering of the clicks."""
    numbered = number_daily_clicks(clicks)
    passing = numbered.filter(F.col("click_no") <= cap)
    warnings = numbered.filter(F.col("click_no") == cap + 1).select(
        "user_id", "ad_id", "day", F.col("ts").alias("warned_at"),
        F.lit(f"Click over {cap} times today.").alias("msg"))
    counts = sliding_aggregate(passing, "ts", ["province"], size, slide, {"cnt": F.lit(1).cast("long")},
                               method=method)
    return counts.select("window_end", "province", "cnt"), warnings


def write_ad_statistics(clicks: DataFrame, out_dir: str, cap: int = 100) -> DataFrame:
    """Write the warnings side table and the province counts into new folders
    below ``out_dir``; return the counts."""
    counts, warnings = ad_clicks_by_province(clicks, cap)
    write_table(warnings, f"{out_dir}/blacklist_warnings")
    return write_table(counts, f"{out_dir}/province_counts")


# ---------------------------------------------------------------- table jobs

def _marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "marketing_events")


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return parse_ad_clicks(read_messages(spark, data_dir, "adclick_events")).accepted()


def marketing_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing_total(_marketing(spark, data_dir))


def marketing_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing_by_channel(_marketing(spark, data_dir))


def cap_ad_clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cap_ad_clicks(_clicks(spark, data_dir))


def blacklist_warnings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return blacklist_warnings(_clicks(spark, data_dir))


def ad_clicks_by_province_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the typed clicks with their rejects, the warnings and the counts."""
    root = root or work_dir(spark, "ad_clicks")
    return write_ad_statistics(store_topic(spark, data_dir, "adclick_events", parse_ad_clicks, root), root)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs return; every row is joined with each of
# its window offsets (360 or 720) and counted.

MARKETING_BY_CHANNEL_SQL = """
SELECT make_timestamp(((epoch_ms // 10000) + i) * 10000000 - 3600000000) AS window_start,
       make_timestamp(((epoch_ms // 10000) + i) * 10000000) AS window_end, channel, behavior, count(*) AS cnt
FROM marketing_events, range(1, 361) r(i) WHERE behavior <> 'UNINSTALL' GROUP BY 1, 2, 3, 4
"""

MARKETING_TOTAL_SQL = """
SELECT make_timestamp(((epoch_ms // 10000) + i) * 10000000 - 3600000000) AS window_start,
       make_timestamp(((epoch_ms // 10000) + i) * 10000000) AS window_end,
       'app marketing' AS channel, 'count' AS behavior, count(*) AS cnt
FROM marketing_events, range(1, 361) r(i) WHERE behavior <> 'UNINSTALL' GROUP BY 1, 2
"""

_NUMBERED = f"""
(SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, CAST(ts AS DATE)
                              ORDER BY ts, msg_partition, msg_offset) AS click_no FROM ({AD_CLICKS_SQL}))
"""

CAP_AD_CLICKS_SQL = f"""
SELECT msg_partition, msg_offset, user_id, ad_id, province, city, ts FROM {_NUMBERED} WHERE click_no <= 100
"""

BLACKLIST_WARNINGS_SQL = f"""
SELECT user_id, ad_id, CAST(ts AS DATE) AS day, ts AS warned_at, 'Click over 100 times today.' AS msg
FROM {_NUMBERED} WHERE click_no = 101
"""

AD_CLICKS_BY_PROVINCE_SQL = f"""
SELECT make_timestamp((epoch_us(ts) // 5000000 + i) * 5000000) AS window_end, province, count(*) AS cnt
FROM {_NUMBERED}, range(1, 721) r(i) WHERE click_no <= 100 GROUP BY 1, 2
"""

MARKETING_SQL = {
    "marketing_total": MARKETING_TOTAL_SQL,
    "marketing_by_channel": MARKETING_BY_CHANNEL_SQL,
    "marketing_by_channel_stream": MARKETING_BY_CHANNEL_SQL,
    "cap_ad_clicks": CAP_AD_CLICKS_SQL,
    "blacklist_warnings": BLACKLIST_WARNINGS_SQL,
    "ad_clicks_by_province": AD_CLICKS_BY_PROVINCE_SQL,
}
