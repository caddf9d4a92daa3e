"""Writers: typed tables with their quarantine, bucketed tables that are never
overwritten unless asked, JDBC reads with pushed filters, keyed upserts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidepool.operators import keyed as K
from tidepool.plans import behavior, ingest
from tidepool.session import work_dir
from tidepool.sinks.tables import read_current, upsert_table
from tidepool.sinks.topics import as_messages
from tidepool.sources.topics import read_messages, read_table


def _rows(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple(str(x) for x in r))


def test_parsed_feed_written_once_with_quarantine(spark, odd):
    parsed = ingest.parse_user_behavior(read_messages(spark, odd, "behavior_events"))
    out = work_dir(spark, "typed")
    ingest.write_parsed(parsed, out)
    typed = spark.read.parquet(f"{out}/outcome=accepted").select(*parsed.columns)
    quarantine = spark.read.parquet(f"{out}/outcome=rejected").select(*parsed.reject_columns)
    assert _rows(typed) == _rows(parsed.accepted())
    assert _rows(quarantine) == _rows(parsed.rejected())
    assert quarantine.filter(F.col("reason").isNull()).count() == 0


def test_materialize_never_overwrites_unless_told(spark, small):
    base = read_table(spark, small, "kv_rows")
    loc = work_dir(spark, "ns")
    t = K.materialize_table(spark, base, "kv_keep", "kv", "key", 4, False, loc)
    assert t.count() == base.count()
    K.materialize_table(spark, base.limit(3), "kv_keep", "kv", "key", 4, False, loc)
    assert spark.table("kv_keep.kv").count() == base.count()
    K.materialize_table(spark, base.limit(3), "kv_keep", "kv", "key", 4, True, loc)
    assert spark.table("kv_keep.kv").count() == 3
    assert spark.sql("DESCRIBE EXTENDED kv_keep.kv").filter(F.col("col_name") == "Num Buckets").count() == 1


def test_update_only_upsert_never_inserts(spark):
    root = work_dir(spark, "dash")
    change = spark.createDataFrame([(0, 7)], "id INT, count BIGINT")
    upsert_table(spark, change, root, ["id"], insert=False)
    assert read_current(spark, root).count() == 0


def test_bitmap_never_exceeds_exact(spark, small):
    ev = behavior._events(spark, small)
    assert behavior.uv_bitmap_vs_exact(ev).filter(F.col("lost") < 0).count() == 0


def test_messages_shape(spark):
    df = spark.createDataFrame([(3, "58.50")], "cnt BIGINT, total STRING")
    m = as_messages(df, F.concat(F.col("cnt").cast("string"), F.lit("-"), F.col("total")), F.col("cnt"))
    assert [tuple(r) for r in m.collect()] == [("3", "3-58.50")]
