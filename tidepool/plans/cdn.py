"""CDN log jobs: traffic per domain per window and keyed traffic documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.times import format_time
from tidepool.operators.windows import tumbling_aggregate
from tidepool.plans.ingest import CDN_LOG_SQL, parse_cdn_log, store_topic
from tidepool.session import ensure_utc, work_dir
from tidepool.sinks.tables import read_current, upsert_table, write_table
from tidepool.sources.topics import read_messages

MINUTE_LABEL = "yyyy-MM-dd HH:mm"
SECOND_LABEL = "yyyy-MM-dd HH:mm:ss"


def domain_traffic(lines: DataFrame, size: str = "1 minute", label: str = MINUTE_LABEL) -> DataFrame:
    """Sum of traffic per exact domain per tumbling window, labelled with the
    window start on a 24-hour clock: ``time, domain, traffics``."""
    agg = tumbling_aggregate(lines, "ts", ["domain"], size, {"traffics": F.col("traffic")})
    return agg.select(format_time(F.col("window_start"), label).alias("time"), "domain",
                      F.col("traffics").cast("long").alias("traffics"))


def traffic_documents(traffic: DataFrame) -> DataFrame:
    """One JSON document per (time, domain) with id ``time + domain``, so
    writing the same window again replaces its document."""
    body = F.to_json(F.struct(F.col("time"), F.col("domain"), F.col("traffics").cast("string").alias("traffics")))
    return traffic.select(F.concat(F.col("time"), F.col("domain")).alias("doc_id"), body.alias("body"))


# ---------------------------------------------------------------- table jobs

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return parse_cdn_log(read_messages(spark, data_dir, "cdn_events"), "E").accepted()


def domain_traffic_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the typed lines with their rejects, the traffic (``<root>/traffic``)
    and its documents (``<root>/documents``); return the traffic."""
    root = root or work_dir(spark, "domain_traffic")
    lines = store_topic(spark, data_dir, "cdn_events", parse_cdn_log, root)
    traffic = write_table(domain_traffic(lines), f"{root}/traffic")
    write_traffic_documents(spark, traffic_documents(traffic), f"{root}/documents")
    return traffic


def domain_traffic_10s_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return domain_traffic(_lines(spark, data_dir), "10 seconds", SECOND_LABEL)


def write_traffic_documents(spark: SparkSession, docs: DataFrame, root: str) -> str:
    """Upsert documents by ``doc_id`` into the document table at ``root``."""
    return upsert_table(spark, docs, root, ["doc_id"])


def traffic_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the per-minute documents into a fresh document table and read
    the table back."""
    root = work_dir(spark, "traffic_documents")
    write_traffic_documents(spark, traffic_documents(domain_traffic(_lines(spark, data_dir))), root)
    return read_current(spark, root)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs return.

DOMAIN_TRAFFIC_SQL = f"""
SELECT strftime(make_timestamp((epoch_us(ts) // 60000000) * 60000000), '%Y-%m-%d %H:%M') AS time, domain,
       CAST(sum(traffic) AS BIGINT) AS traffics
FROM ({CDN_LOG_SQL}) GROUP BY 1, 2
"""

DOMAIN_TRAFFIC_10S_SQL = f"""
SELECT strftime(make_timestamp((epoch_us(ts) // 10000000) * 10000000), '%Y-%m-%d %H:%M:%S') AS time, domain,
       CAST(sum(traffic) AS BIGINT) AS traffics
FROM ({CDN_LOG_SQL}) GROUP BY 1, 2
"""

TRAFFIC_DOCUMENTS_SQL = f"""
SELECT time || domain AS doc_id,
       '{{"time":' || to_json(time) || ',"domain":' || to_json(domain) || ',"traffics":'
       || to_json(CAST(traffics AS VARCHAR)) || '}}' AS body
FROM ({DOMAIN_TRAFFIC_SQL})
"""

CDN_SQL = {
    "domain_traffic": DOMAIN_TRAFFIC_SQL,
    "domain_traffic_10s": DOMAIN_TRAFFIC_10S_SQL,
    "traffic_documents": TRAFFIC_DOCUMENTS_SQL,
}
