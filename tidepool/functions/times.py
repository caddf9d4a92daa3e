"""Time parsing, reporting keys and elapsed-time columns.

Text times are read with fixed layouts in the session zone (jobs pin UTC);
a text that matches no layout gives null, never the current time or zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.parsing import floor_div, parse_timestamp

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000

# Layouts tried in order when a call-record time is normalised.
DEFAULT_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "yyyyMMdd")


def format_time(ts: Column, pattern: str) -> Column:
    """``date_format`` without the ``+`` sign Spark prints before years past
    9999, so every year is written as plain digits."""
    return F.regexp_replace(F.date_format(ts, pattern), "\\+", "")


def parse_first_layout(text: Column, layouts: Sequence[str] = DEFAULT_LAYOUTS) -> Column:
    """The timestamp read by the first layout that matches exactly, else null.
    A date-only layout gives midnight."""
    return F.coalesce(*[parse_timestamp(text, layout) for layout in layouts])


def normalize_times(df: DataFrame, column: str, layouts: Sequence[str] = DEFAULT_LAYOUTS,
                    ts_name: str = "ts", millis_name: str = "epoch_ms") -> DataFrame:
    """Add a timestamp and epoch milliseconds parsed from a text column."""
    ts = parse_first_layout(F.col(column), layouts)
    return df.withColumn(ts_name, ts).withColumn(millis_name, F.unix_millis(F.col(ts_name)))


def next_midnight(ts: Column, offset_hours: int = 8) -> Column:
    """The first midnight strictly after ``ts`` in a fixed UTC offset zone."""
    offset = offset_hours * HOUR_US
    local = F.unix_micros(ts) + F.lit(offset)
    nxt = (floor_div(local, DAY_US) + 1) * F.lit(DAY_US) - F.lit(offset)
    return F.timestamp_micros(nxt)


def five_minute_range(ts: Column) -> Column:
    """``date HH:mm~date HH:mm`` for the five-minute slot holding ``ts``; an
    end at minute 60 is written as the next hour at :00 on the same date."""
    date = format_time(ts, "yyyy-MM-dd")
    h = F.hour(ts)
    m = F.minute(ts)
    start_m = m - F.pmod(m, F.lit(5))
    end_m = start_m + 5
    end_h = F.when(end_m == 60, h + 1).otherwise(h)
    return F.format_string("%s %02d:%02d~%s %02d:%02d", date, h, start_m, date, end_h,
                           F.when(end_m == 60, F.lit(0)).otherwise(end_m))


def add_as_of_dates(df: DataFrame, as_of: Column, patterns: dict[str, str] | None = None) -> DataFrame:
    """Add ``today`` and ``yesterday`` (``yyyy-MM-dd``) of a reference time,
    plus any extra ``{name: pattern}`` renderings of it."""
    cols = [format_time(as_of, "yyyy-MM-dd").alias("today"),
            format_time(F.date_sub(F.to_date(as_of), 1).cast("timestamp"), "yyyy-MM-dd").alias("yesterday")]
    cols += [format_time(as_of, p).alias(n) for n, p in (patterns or {}).items()]
    return df.select("*", *cols)


def add_time_dimensions(df: DataFrame, ts: str = "ts", midnight_offset_hours: int = 8,
                        patterns: dict[str, str] | None = None) -> DataFrame:
    """Add the reporting keys used across jobs, all rendered in UTC:
    ``date``, ``time``, ``date_key``, ``minute_key``, ``date_hour``,
    ``range5`` and ``next_midnight`` (UTC+8 by default), plus any extra
    ``{name: pattern}`` renderings."""
    t = F.col(ts)
    extra = [format_time(t, p).alias(n) for n, p in (patterns or {}).items()]
    return df.select(
        "*",
        format_time(t, "yyyy-MM-dd").alias("date"),
        format_time(t, "HH:mm:ss").alias("time"),
        format_time(t, "yyyyMMdd").alias("date_key"),
        format_time(t, "yyyyMMddHHmm").alias("minute_key"),
        format_time(t, "yyyy-MM-dd_HH").alias("date_hour"),
        five_minute_range(t).alias("range5"),
        next_midnight(t, midnight_offset_hours).alias("next_midnight"),
        *extra,
    )


def add_elapsed_time(df: DataFrame, a: str, b: str) -> DataFrame:
    """Strict ``before``/``after`` flags of ``a`` against ``b`` and
    ``lag_s``: ``a`` floored to whole seconds minus ``b`` in seconds."""
    a_s = floor_div(F.unix_micros(F.col(a)), 1_000_000)
    b_s = floor_div(F.unix_micros(F.col(b)), 1_000_000)
    return df.select("*", (F.col(a) < F.col(b)).alias("before"), (F.col(a) > F.col(b)).alias("after"),
                     (a_s - b_s).alias("lag_s"))
