"""Site-visit counters: visits per hour label, per site and hour, distinct
visitors per hour, and running per-site counts.

Labels are opaque untrimmed strings (``3`` and ``03`` differ, as do ``7`` and
`` 7``); every valid message counts, resent copies included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.sequences import block_row_number, time_block
from tidepool.plans.ingest import SITE_VISITS_SQL, parse_site_visits
from tidepool.session import ensure_utc
from tidepool.sources.topics import ARRIVAL_ORDER, read_messages


def visits_by_hour(visits: DataFrame) -> DataFrame:
    return visits.groupBy("hour").agg(F.count(F.lit(1)).alias("visits"))


def visits_by_site_hour(visits: DataFrame) -> DataFrame:
    return visits.groupBy("site_id", "hour").agg(F.count(F.lit(1)).alias("visits"))


def visitors_by_hour(visits: DataFrame) -> DataFrame:
    """Distinct user strings per hour label, via distinct pairs then a count
    (both steps partially aggregated)."""
    pairs = visits.select("hour", "user_id").distinct()
    return pairs.groupBy("hour").agg(F.count(F.lit(1)).alias("visitors"))


def running_page_views(visits: DataFrame, block_seconds: int = 1) -> DataFrame:
    """For every visit, its site's visit count so far in arrival order
    (1, 2, 3 ...). Counted per second of arrival with carried-in totals,
    so a hot site is spread over many tasks."""
    v = visits.withColumn("_blk", time_block("msg_time", block_seconds))
    numbered = block_row_number(v, ["site_id"], "_blk", list(ARRIVAL_ORDER), "pv_so_far")
    return numbered.select("msg_partition", "msg_offset", "site_id", "pv_so_far")


# ---------------------------------------------------------------- table jobs

def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return parse_site_visits(read_messages(spark, data_dir, "visit_events")).accepted_with("msg_time")


def visits_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits_by_hour(_visits(spark, data_dir))


def visits_by_site_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits_by_site_hour(_visits(spark, data_dir))


def visitors_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitors_by_hour(_visits(spark, data_dir))


def running_page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_page_views(_visits(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs return.

VISITS_BY_HOUR_SQL = f"SELECT hour, count(*) AS visits FROM ({SITE_VISITS_SQL}) GROUP BY 1"
VISITS_BY_SITE_HOUR_SQL = f"SELECT site_id, hour, count(*) AS visits FROM ({SITE_VISITS_SQL}) GROUP BY 1, 2"
VISITORS_BY_HOUR_SQL = f"SELECT hour, count(DISTINCT user_id) AS visitors FROM ({SITE_VISITS_SQL}) GROUP BY 1"
RUNNING_PAGE_VIEWS_SQL = f"""
SELECT msg_partition, msg_offset, site_id,
       row_number() OVER (PARTITION BY site_id ORDER BY msg_time, msg_partition, msg_offset) AS pv_so_far
FROM ({SITE_VISITS_SQL})
"""
RUNNING_PAGE_VIEWS_STREAM_SQL = f"SELECT site_id, count(*) AS pv FROM ({SITE_VISITS_SQL}) GROUP BY 1"
VISIT_COUNTERS_SQL = f"""
SELECT 'hour' AS metric, hour, CAST(NULL AS VARCHAR) AS site_id, count(*) AS value FROM ({SITE_VISITS_SQL}) GROUP BY 2
UNION ALL
SELECT 'site_hour' AS metric, hour, site_id, count(*) AS value FROM ({SITE_VISITS_SQL}) GROUP BY 2, 3
UNION ALL
SELECT 'visitors' AS metric, hour, CAST(NULL AS VARCHAR) AS site_id, count(DISTINCT user_id) AS value
FROM ({SITE_VISITS_SQL}) GROUP BY 2
"""

VISITS_SQL = {
    "visits_by_hour": VISITS_BY_HOUR_SQL,
    "visits_by_site_hour": VISITS_BY_SITE_HOUR_SQL,
    "visitors_by_hour": VISITORS_BY_HOUR_SQL,
    "running_page_views": RUNNING_PAGE_VIEWS_SQL,
    "running_page_views_stream": RUNNING_PAGE_VIEWS_STREAM_SQL,
    "visit_counters_exactly_once": VISIT_COUNTERS_SQL,
}
