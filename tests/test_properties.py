"""Properties on generated rows: the three sliding-window plans agree, and
block-split running counts number every group 1, 2, 3 ... without gaps."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators.sequences import block_row_number, time_block
from tidepool.operators.windows import sliding_aggregate

T0 = dt.datetime(2024, 3, 4)
rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 7200), st.integers(-5, 5)),
    min_size=1, max_size=60)
shape_strategy = st.sampled_from([("60 seconds", "10 seconds"), ("5 minutes", "5 seconds"),
                                  ("90 seconds", "90 seconds"), ("10 minutes", "1 minute")])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, shape=shape_strategy)
def test_window_plans_agree(spark, rows, shape):
    size, slide = shape
    df = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=s), v) for k, s, v in rows],
                               "key INT, ts TIMESTAMP, v BIGINT")
    results = []
    for method in ("window", "panes", "deltas"):
        out = sliding_aggregate(df, "ts", ["key"], size, slide, {"n": F.lit(1).cast("long"), "s": F.col("v")},
                                method=method)
        results.append(sorted(((-1 if r.key is None else r.key), r.window_start, r.window_end, r.n, r.s)
                              for r in out.collect()))
    assert results[0] == results[1] == results[2]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_running_counts_have_no_gaps(spark, rows):
    df = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=s), i) for i, (k, s, _) in enumerate(rows)],
                               "key INT, ts TIMESTAMP, seq BIGINT")
    out = block_row_number(df.withColumn("_blk", time_block("ts", 600)), ["key"], "_blk", ["ts", "seq"], "n")
    got = {}
    for r in out.collect():
        got.setdefault(r.key, []).append((r.ts, r.seq, r.n))
    for key, items in got.items():
        items.sort()
        assert [n for _, _, n in items] == list(range(1, len(items) + 1))
