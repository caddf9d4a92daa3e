"""Event-time watermarks computed in batch, per message.

A stream's watermark at a message's arrival is the greatest event time among
messages that arrived *before* it, minus an allowed delay. Replaying a landed
topic in arrival order gives every message that watermark, so the batch forms
of the late-data jobs state exactly which rows a stream with a per-message
watermark would have dropped. The scan over the whole feed is a running
maximum split into arrival-time blocks (see ``operators.sequences``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.sequences import block_running_max, time_block
from tidepool.operators.windows import duration_us

ARRIVAL_ORDER = ("msg_time", "msg_partition", "msg_offset")


def with_watermark(df: DataFrame, ts: str = "ts", delay: str = "0 seconds", name: str = "watermark",
                   order: Sequence[str] = ARRIVAL_ORDER, arrival: str = "msg_time",
                   block_seconds: int = 1) -> DataFrame:
    """Add each row's watermark in micros since the epoch: the greatest
    ``ts`` among rows earlier in ``order`` minus ``delay``; null for the
    first row. Arrival blocks of ``block_seconds`` bound the rows any one
    task sorts; the carried maxima are gathered per hour of blocks."""
    delay_us = duration_us(delay)
    base = df.withColumn("_ts_us", F.unix_micros(F.col(ts))).withColumn("_ablk", time_block(arrival, block_seconds))
    out = block_running_max(base, "_ablk", list(order), "_ts_us", "_wm_raw")
    return out.select(*df.columns, (F.col("_wm_raw") - F.lit(delay_us)).alias(name))
