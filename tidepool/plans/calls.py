"""Call-record store: salted row keys, callee mirror rows, and range and
subscriber queries that read only the month and salt partitions they need.

The store is a Parquet table partitioned by ``month`` (``yyyyMM``) and
``salt`` and sorted by ``row_key`` within files. A row key fixes every other
field, so a replayed call maps to the same row and storing it again
replaces that row (in a new store version) rather than duplicating it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import field, parse_long, split_fields, trim_ws
from tidepool.functions.times import normalize_times
from tidepool.operators.filters import all_of, any_of, compare
from tidepool.plans.ingest import CALLS_SQL, parse_calls, store_topic
from tidepool.session import ensure_utc, work_dir
from tidepool.sinks.batches import committed_attempts, write_batch
from tidepool.sources.topics import read_messages

STORE_COLUMNS = ["row_key", "month", "salt", "call1", "call2", "date_time", "date_time_ts", "duration", "flag"]
STORE_SCHEMA = ", ".join(f"{c} {'BIGINT' if c == 'date_time_ts' else 'STRING'}" for c in STORE_COLUMNS)
CALLER, CALLEE = "1", "0"


def salt_of(number: Column, month: Column, buckets: int = 6) -> Column:
    """``(last four digits of the number XOR yyyyMM) mod buckets`` as two
    digits: spreads one subscriber's months over buckets."""
    last4 = F.substring(number, -4, 4).try_cast("int")
    return F.lpad(F.pmod(last4.bitwiseXOR(month.try_cast("int")), F.lit(buckets)).cast("string"), 2, "0")


def row_key(salt: Column, call1: Column, date_time: Column, call2: Column, flag: Column, duration: Column) -> Column:
    return F.concat_ws("_", salt, call1, date_time, call2, flag, duration)


def salt_calls(calls: DataFrame, buckets: int = 6) -> DataFrame:
    """Add ``month``, ``salt`` and ``row_key`` to parsed calls."""
    month = F.substring("date_time", 1, 6)
    s = calls.withColumn("month", month).withColumn("salt", salt_of(F.col("call1"), F.col("month"), buckets))
    return s.withColumn("row_key", row_key(F.col("salt"), F.col("call1"), F.col("date_time"), F.col("call2"),
                                           F.col("flag"), F.col("duration")))


def stored_calls(calls: DataFrame, buckets: int = 6) -> DataFrame:
    """One row per distinct row key, in the store's columns."""
    return salt_calls(calls, buckets).select(*STORE_COLUMNS).dropDuplicates(["row_key"])


def mirror_calls(stored: DataFrame, buckets: int = 6) -> DataFrame:
    """Stored rows plus, for each caller row, a callee row (numbers swapped,
    flag 0, salt and key recomputed), in one pass over the store."""
    mirror = F.struct(
        F.col("call2").alias("call1"), F.col("call1").alias("call2"), F.col("date_time"),
        F.col("date_time_ts"), F.col("duration"), F.lit(CALLEE).alias("flag"), F.col("month"))
    orig = F.struct(*[F.col(c) for c in ("call1", "call2", "date_time", "date_time_ts", "duration", "flag", "month")])
    both = stored.select(F.explode(F.when(F.col("flag") == CALLER, F.array(orig, mirror))
                                   .otherwise(F.array(orig))).alias("r")).select("r.*")
    both = both.withColumn("salt", salt_of(F.col("call1"), F.col("month"), buckets))
    both = both.withColumn("row_key", row_key(F.col("salt"), F.col("call1"), F.col("date_time"), F.col("call2"),
                                              F.col("flag"), F.col("duration")))
    return both.select(*STORE_COLUMNS).dropDuplicates(["row_key"])


def months_between(start: dt.datetime, stop: dt.datetime) -> list[str]:
    """``yyyyMM`` of every month touching ``[start, stop)``."""
    out, y, m = [], start.year, start.month
    while (y, m) < (stop.year, stop.month) or ((y, m) == (stop.year, stop.month) and stop > dt.datetime(y, m, 1)):
        out.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _millis(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def calls_between(store: DataFrame, start: dt.datetime, stop: dt.datetime) -> DataFrame:
    """Caller rows with call time in ``[start, stop)``; the month predicate
    prunes the store to the months in range."""
    months = months_between(start, stop)
    return store.filter(F.col("month").isin(months) & (F.col("flag") == CALLER)
                        & (F.col("date_time_ts") >= _millis(start)) & (F.col("date_time_ts") < _millis(stop)))


def subscriber_calls(store: DataFrame, phone: str, start: dt.datetime, stop: dt.datetime,
                     buckets: int = 6) -> DataFrame:
    """One number's rows (caller and callee sides) in ``[start, stop)``,
    reading only the (month, salt) partitions the number maps to."""
    last4 = int(phone[-4:])
    parts = [(m, f"{(last4 ^ int(m)) % buckets:02d}") for m in months_between(start, stop)]
    where = any_of(*[(F.col("month") == m) & (F.col("salt") == s) for m, s in parts])
    return store.filter(where & (F.col("call1") == phone)
                        & (F.col("date_time_ts") >= _millis(start)) & (F.col("date_time_ts") < _millis(stop)))


def duration_compare(store: DataFrame, op: str = ">=", value: int = 600) -> DataFrame:
    """Rows whose duration, read as an integer, compares to ``value``."""
    return store.filter(compare(parse_long(F.col("duration")), op, value))


def combined_filter(store: DataFrame, start: dt.datetime, stop: dt.datetime, callee: str,
                    min_duration: int) -> DataFrame:
    """Calls in ``[start, stop)`` that involve ``callee`` or last at least
    ``min_duration`` seconds: ``all_of(time range, any_of(callee, duration))``.
    An unreadable duration makes its condition false."""
    t = F.col("date_time_ts")
    cond = all_of(
        compare(t, ">=", _millis(start)),
        compare(t, "<", _millis(stop)),
        any_of(compare(F.col("call2"), "=", callee), compare(parse_long(F.col("duration")), ">=", min_duration)),
    )
    return store.filter(cond)


def call_duration_by_subscriber(store: DataFrame) -> DataFrame:
    """Calls made and received per number and month: ``phone, month, calls,
    total_duration, mean_duration``. Rows whose duration isn't plain digits
    are left out."""
    seconds = F.when(F.col("duration").rlike(r"\A[0-9]+\z"), F.col("duration").try_cast("long"))
    rows = store.select(F.col("call1").alias("phone"), "month", seconds.alias("seconds")).filter(F.col("seconds").isNotNull())
    total = rows.groupBy("phone", "month").agg(F.count(F.lit(1)).alias("calls"), F.try_sum("seconds").alias("total_duration"))
    return total.withColumn("mean_duration", F.col("total_duration") / F.col("calls"))


def call_times(messages: DataFrame) -> DataFrame:
    """Every call message with at least three fields: its trimmed time text
    normalised by the accepted layouts."""
    d = messages.withColumn("_f", split_fields("value", ",")).filter(F.size("_f") >= 3)
    d = d.select("msg_partition", "msg_offset", trim_ws(field(F.col("_f"), 2)).alias("time_text"))
    return normalize_times(d, "time_text")


# ---------------------------------------------------------------- table jobs

def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return parse_calls(read_messages(spark, data_dir, "call_events")).accepted()


def call_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The store at ``root``, so queries over it can prune partitions. If there
    is none yet, the call topic's typed rows, rejects, caller rows and mirrors
    are stored first. Without ``root`` a new store is built."""
    root = root or work_dir(spark, "call_store")
    if not committed_attempts(spark, f"{root}/store"):
        calls = store_topic(spark, data_dir, "call_events", parse_calls, root)
        store_calls(spark, mirror_calls(stored_calls(calls)), f"{root}/store")
    return read_store(spark, f"{root}/store")


def salt_calls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return salt_calls(_calls(spark, data_dir)).select("msg_partition", "msg_offset", "salt", "row_key")


def store_calls(spark: SparkSession, rows: DataFrame, root: str, batch_id: int | None = None) -> None:
    """Add call rows to the store, partitioned by month and salt and sorted by row key.

    No stored file is read or rewritten. A row key fixes its whole row, so :func:`read_store`
    shows a call that was added again once. Micro-batches of a stream give their ``batch_id``.
    """
    if batch_id is None:
        batch_id = min([0, *committed_attempts(spark, root)]) - 1  # below those of any stream
    order = ["month", "salt", "row_key"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_batch(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order), root, batch_id, ["month", "salt"])


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The store's rows, one per row key; filters on month and salt reach its folders."""
    parts = committed_attempts(spark, root)
    if not parts:
        return spark.createDataFrame([], STORE_SCHEMA)
    rows = spark.read.schema(STORE_SCHEMA).option("basePath", root).parquet(*parts.values())
    return rows.select(*STORE_COLUMNS).dropDuplicates(["month", "salt", "row_key"])


def write_calls_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the typed calls with their rejects, then the call rows in a fresh
    store (twice, as a replay would), and read it."""
    root = root or work_dir(spark, "calls")
    rows = stored_calls(store_topic(spark, data_dir, "call_events", parse_calls, root))
    store_calls(spark, rows, f"{root}/store")
    store_calls(spark, rows, f"{root}/store")
    return read_store(spark, f"{root}/store")


def mirror_calls_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return call_store(spark, data_dir, root)


def calls_between_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return calls_between(call_store(spark, data_dir, root), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1))


def subscriber_calls_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return subscriber_calls(call_store(spark, data_dir, root), "10199000001", dt.datetime(2024, 3, 1), dt.datetime(2024, 5, 1))


def call_duration_by_subscriber_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return call_duration_by_subscriber(call_store(spark, data_dir, root))


def filter_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_compare(stored_calls(_calls(spark, data_dir)), ">=", 600)


def filter_combined_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined_filter(stored_calls(_calls(spark, data_dir)), dt.datetime(2024, 2, 1), dt.datetime(2024, 4, 1),
                           "10199000001", 1200)


def normalize_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return call_times(read_messages(spark, data_dir, "call_events"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs return.

_SALTED = f"""
(SELECT *, lpad(CAST(xor(TRY_CAST(right(call1, 4) AS INTEGER), CAST(left(date_time, 6) AS INTEGER)) % 6 AS VARCHAR),
                2, '0') AS salt, left(date_time, 6) AS month FROM ({CALLS_SQL}))
"""

SALT_CALLS_SQL = f"""
SELECT msg_partition, msg_offset, salt, concat_ws('_', salt, call1, date_time, call2, flag, duration) AS row_key
FROM {_SALTED}
"""

WRITE_CALLS_SQL = f"""
SELECT DISTINCT concat_ws('_', salt, call1, date_time, call2, flag, duration) AS row_key, month, salt, call1, call2,
       date_time, date_time_ts, duration, flag
FROM {_SALTED}
"""

MIRROR_CALLS_SQL = f"""
WITH w AS ({WRITE_CALLS_SQL}),
m AS (SELECT call2 AS call1, call1 AS call2, date_time, date_time_ts, duration, '0' AS flag, month,
             lpad(CAST(xor(TRY_CAST(right(call2, 4) AS INTEGER), CAST(month AS INTEGER)) % 6 AS VARCHAR), 2, '0') AS salt
      FROM w WHERE flag = '1')
SELECT DISTINCT * FROM (
  SELECT row_key, month, salt, call1, call2, date_time, date_time_ts, duration, flag FROM w
  UNION ALL
  SELECT concat_ws('_', salt, call1, date_time, call2, flag, duration), month, salt, call1, call2, date_time,
         date_time_ts, duration, flag FROM m)
"""

CALLS_BETWEEN_SQL = f"""
SELECT * FROM ({MIRROR_CALLS_SQL}) WHERE flag = '1'
  AND date_time_ts >= epoch_ms(TIMESTAMP '2024-02-01 00:00:00') AND date_time_ts < epoch_ms(TIMESTAMP '2024-03-01 00:00:00')
"""

SUBSCRIBER_CALLS_SQL = f"""
SELECT * FROM ({MIRROR_CALLS_SQL}) WHERE call1 = '10199000001'
  AND date_time_ts >= epoch_ms(TIMESTAMP '2024-03-01 00:00:00') AND date_time_ts < epoch_ms(TIMESTAMP '2024-05-01 00:00:00')
"""

CALL_DURATION_BY_SUBSCRIBER_SQL = f"""
SELECT call1 AS phone, month, count(*) AS calls, CAST(sum(TRY_CAST(duration AS BIGINT)) AS BIGINT) AS total_duration,
       sum(TRY_CAST(duration AS BIGINT)) / count(*) AS mean_duration
FROM ({MIRROR_CALLS_SQL}) WHERE regexp_full_match(duration, '[0-9]+') AND TRY_CAST(duration AS BIGINT) IS NOT NULL
GROUP BY call1, month
"""

FILTER_COMPARE_SQL = f"""
SELECT * FROM ({WRITE_CALLS_SQL})
WHERE regexp_full_match(duration, '-?[0-9]+') AND TRY_CAST(duration AS BIGINT) >= 600
"""

FILTER_COMBINED_SQL = f"""
SELECT * FROM ({WRITE_CALLS_SQL})
WHERE date_time_ts >= epoch_ms(TIMESTAMP '2024-02-01 00:00:00') AND date_time_ts < epoch_ms(TIMESTAMP '2024-04-01 00:00:00')
  AND (call2 = '10199000001'
       OR coalesce(regexp_full_match(duration, '-?[0-9]+') AND TRY_CAST(duration AS BIGINT) >= 1200, false))
"""

NORMALIZE_TIMES_SQL = r"""
SELECT msg_partition, msg_offset, time_text, ts, epoch_ms(ts) AS epoch_ms FROM (
  SELECT msg_partition, msg_offset, time_text,
         coalesce(CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END,
                  CASE WHEN regexp_full_match(time_text, '[0-9]{8}') THEN try_strptime(time_text, '%Y%m%d') END) AS ts
  FROM (SELECT msg_partition, msg_offset,
               regexp_replace(f[3], '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS time_text
        FROM (SELECT *, string_split(value, ',') AS f FROM call_events) WHERE len(f) >= 3))
"""

CALLS_SQL_BY_QUERY = {
    "salt_calls": SALT_CALLS_SQL,
    "write_calls": WRITE_CALLS_SQL,
    "mirror_calls": MIRROR_CALLS_SQL,
    "calls_between": CALLS_BETWEEN_SQL,
    "subscriber_calls": SUBSCRIBER_CALLS_SQL,
    "call_duration_by_subscriber": CALL_DURATION_BY_SUBSCRIBER_SQL,
    "call_store_stream": MIRROR_CALLS_SQL,
    "filter_compare": FILTER_COMPARE_SQL,
    "filter_combined": FILTER_COMBINED_SQL,
    "normalize_times": NORMALIZE_TIMES_SQL,
}
