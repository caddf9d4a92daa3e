"""Web access-log jobs: URL hits, hot URLs, late-data handling and the
packed query-string attributes of search URLs.

Input is the access topic parsed by ``ingest.parse_access_log``; URLs are
exact text (case, query string and trailing slash matter) and every valid
message counts, resent copies included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.attributes import extract_attributes, packed_query, rewrite_attribute
from tidepool.operators.ranking import leaderboard_report, top_n
from tidepool.operators.watermark import with_watermark
from tidepool.operators.windows import duration_us, pane_index, sliding_aggregate, tumbling_aggregate
from tidepool.plans.ingest import ACCESS_LOG_SQL as _HITS
from tidepool.plans.ingest import parse_access_log, store_topic
from tidepool.session import ensure_utc, work_dir
from tidepool.sinks.tables import write_table
from tidepool.sources.topics import read_messages


def url_hits(hits: DataFrame, size: str = "10 minutes", slide: str = "5 seconds", method: str = "auto") -> DataFrame:
    """Hits per URL per sliding window: ``url, window_end, cnt``."""
    agg = sliding_aggregate(hits, "ts", ["url"], size, slide, {"cnt": F.lit(1).cast("long")}, method=method)
    return agg.select("url", "window_end", "cnt")


def hot_urls(hits: DataFrame, n: int = 5, size: str = "10 minutes", slide: str = "5 seconds",
             method: str = "auto") -> DataFrame:
    """Top ``n`` URLs per sliding window by hits, ties by URL in code-point
    order: ``window_end, url, cnt, rnk``."""
    counts = url_hits(hits, size, slide, method)
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("url").asc()], n)
    return ranked.select("window_end", "url", "cnt", F.col("rnk").cast("int").alias("rnk"))


def hot_urls_report(ranked: DataFrame) -> DataFrame:
    line = F.concat(F.lit("No"), F.col("rnk").cast("string"), F.lit(": url="), F.col("url"),
                    F.lit(" hits="), F.col("cnt").cast("string"))
    return leaderboard_report(ranked, "window_end", "rnk", line)


def on_time_counts(hits: DataFrame, size: str = "1 minute", delay: str = "5 seconds") -> DataFrame:
    """Per-URL tumbling counts that ignore hits arriving after their window
    closed: a hit is dropped when its window end is at or below the
    watermark at its arrival. ``url, window_end, cnt, dropped``."""
    size_us = duration_us(size)
    wm = with_watermark(hits, "ts", delay)
    end_us = (pane_index("ts", size_us) + 1) * F.lit(size_us)
    dropped = F.col("watermark").isNotNull() & (end_us <= F.col("watermark"))
    agg = wm.groupBy("url", end_us.alias("_end")).agg(
        F.count(F.when(~dropped, 1)).alias("cnt"), F.count(F.when(dropped, 1)).alias("dropped"))
    return agg.filter(F.col("cnt") > 0).select("url", F.timestamp_micros("_end").alias("window_end"), "cnt", "dropped")


def revised_counts(hits: DataFrame, size: str = "10 minutes", slide: str = "1 minute", delay: str = "1 second",
                   lateness: str = "60 seconds") -> DataFrame:
    """Sliding counts when windows accept late hits for a grace period.

    A hit counts in a window unless the watermark at its arrival has reached
    the window end plus ``lateness``; a counted hit is a *revision* when the
    watermark had already reached the window end (the window had fired).
    ``url, window_end, cnt, revisions``.
    """
    size_us, slide_us, late_us = duration_us(size), duration_us(slide), duration_us(lateness)
    k = size_us // slide_us
    wm = with_watermark(hits, "ts", delay)
    p = pane_index("ts", slide_us)
    ends = wm.select("url", "watermark", F.explode(F.sequence(p + 1, p + k)).alias("_e"))
    end_us = F.col("_e") * F.lit(slide_us)
    w = F.col("watermark")
    counted = w.isNull() | (w < end_us + F.lit(late_us))
    revision = counted & w.isNotNull() & (w >= end_us)
    agg = ends.groupBy("url", "_e").agg(
        F.count(F.when(counted, 1)).alias("cnt"), F.count(F.when(revision, 1)).alias("revisions"))
    return agg.filter(F.col("cnt") > 0).select(
        "url", F.timestamp_micros(F.col("_e") * F.lit(slide_us)).alias("window_end"), "cnt", "revisions")


def arrival_time_counts(hits: DataFrame, size: str = "1 minute", arrival: str = "msg_time") -> DataFrame:
    """Per-URL tumbling counts over arrival time instead of the logged time."""
    agg = tumbling_aggregate(hits, arrival, ["url"], size, {"cnt": F.lit(1).cast("long")})
    return agg.select("url", "window_end", "cnt")


def search_attributes(hits: DataFrame, fields=("q", "page")) -> DataFrame:
    """Packed ``k=v`` pairs of URLs with a query string, as fields and a map."""
    with_q = hits.filter(F.col("url").contains("?"))
    out = extract_attributes(with_q, packed_query(F.col("url")), "&", list(fields))
    return out.select("msg_partition", "msg_offset", *fields, "attrs")


def rewrite_search_attribute(hits: DataFrame, field: str = "page", value: str = "1", delimiter: str = "&") -> DataFrame:
    with_q = hits.filter(F.col("url").contains("?"))
    packed = rewrite_attribute(packed_query(F.col("url")), delimiter, field, value)
    return with_q.select("msg_partition", "msg_offset", packed.alias("packed"))


# ---------------------------------------------------------------- table jobs

def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return parse_access_log(read_messages(spark, data_dir, "access_events")).accepted_with("msg_time")


def url_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_hits(_hits(spark, data_dir))


def hot_urls_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the typed hits with their rejects, then the ranking
    (``<root>/ranking``), and read it back."""
    root = root or work_dir(spark, "hot_urls")
    hits = store_topic(spark, data_dir, "access_events", parse_access_log, root)
    return write_table(hot_urls(hits), f"{root}/ranking")


def hot_urls_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_urls_report(hot_urls(_hits(spark, data_dir)))


def on_time_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_time_counts(_hits(spark, data_dir))


def revised_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revised_counts(_hits(spark, data_dir))


def arrival_time_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_time_counts(_hits(spark, data_dir))


def extract_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_attributes(_hits(spark, data_dir))


def rewrite_attribute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rewrite_search_attribute(_hits(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs return. Sliding windows are enumerated by
# joining each hit with its window offsets; per-hit watermarks are a running
# maximum over earlier arrivals.


_H = f"(SELECT *, epoch_us(ts) AS tu FROM ({_HITS}))"

URL_HITS_SQL = f"""
SELECT url, make_timestamp((tu // 5000000 + i) * 5000000) AS window_end, count(*) AS cnt
FROM {_H}, range(1, 121) r(i) GROUP BY 1, 2
"""

HOT_URLS_SQL = f"""
SELECT window_end, url, cnt, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rnk FROM ({URL_HITS_SQL}))
WHERE rnk <= 5
"""

HOT_URLS_REPORT_SQL = f"""
SELECT window_end,
       repeat('=', 40) || chr(10) || 'time: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10)
       || string_agg('No' || rnk || ': url=' || url || ' hits=' || cnt || chr(10), '' ORDER BY rnk)
       || repeat('=', 40) || chr(10) AS report
FROM ({HOT_URLS_SQL}) GROUP BY window_end
"""

_WM = f"""
(SELECT *, max(tu) OVER (ORDER BY msg_time, msg_partition, msg_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_raw FROM {_H})
"""

ON_TIME_COUNTS_SQL = f"""
SELECT url, make_timestamp(e) AS window_end, count(*) FILTER (WHERE NOT dropped) AS cnt,
       count(*) FILTER (WHERE dropped) AS dropped
FROM (SELECT url, (tu // 60000000 + 1) * 60000000 AS e,
             coalesce((tu // 60000000 + 1) * 60000000 <= wm_raw - 5000000, false) AS dropped FROM {_WM})
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE NOT dropped) > 0
"""

REVISED_COUNTS_SQL = f"""
SELECT url, make_timestamp(e) AS window_end, count(*) FILTER (WHERE counted) AS cnt,
       count(*) FILTER (WHERE counted AND wm IS NOT NULL AND wm >= e) AS revisions
FROM (SELECT url, (tu // 60000000 + i) * 60000000 AS e, wm_raw - 1000000 AS wm,
             (wm_raw IS NULL OR wm_raw - 1000000 < (tu // 60000000 + i) * 60000000 + 60000000) AS counted
      FROM {_WM}, range(1, 11) r(i))
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE counted) > 0
"""

ARRIVAL_TIME_COUNTS_SQL = f"""
SELECT url, make_timestamp((epoch_us(msg_time) // 60000000 + 1) * 60000000) AS window_end, count(*) AS cnt
FROM ({_HITS}) GROUP BY 1, 2
"""

WEBLOG_SQL = {
    "url_hits": URL_HITS_SQL,
    "hot_urls": HOT_URLS_SQL,
    "hot_urls_report": HOT_URLS_REPORT_SQL,
    "on_time_counts": ON_TIME_COUNTS_SQL,
    "revised_counts": REVISED_COUNTS_SQL,
    "arrival_time_counts": ARRIVAL_TIME_COUNTS_SQL,
}
