"""Tumbling and sliding event-time windows.

Windows are ``[start, start + size)`` with ``start`` a multiple of the slide
since 1970-01-01 UTC — the same assignment as ``F.window`` — and only
windows holding at least one row are returned. Measures must be sums (a
count is a sum of ones), so they can be combined from partial results.

``F.window`` copies every row ``size / slide`` times before aggregating; at
the overlaps these jobs use (12 to 17,280) that dominates the cost. Two
other plans give the same result:

* **panes** — aggregate each key into slide-long panes (partial aggregation
  collapses hot keys map-side), then copy each *pane* into its ``k`` windows
  and aggregate again. Cost grows with panes x k instead of rows x k.
* **deltas** — a pane adds its measures at its first window end and removes
  them after its last; a running sum over these change points gives each
  window's value, and every non-empty span between change points is expanded
  into its window ends. Cost grows with the number of result rows, so it suits
  overlaps in the hundreds or thousands. The running sum is split into time
  blocks (``tidepool.operators.sequences``), so a hot key or a keyless total
  never lands in one task. Sums are exact for integers and decimals.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.parsing import floor_div
from tidepool.operators.sequences import block_next, block_running_sum

_UNITS = {
    "microsecond": 1, "millisecond": 1_000, "ms": 1_000, "second": 1_000_000, "s": 1_000_000,
    "minute": 60_000_000, "min": 60_000_000, "hour": 3_600_000_000, "h": 3_600_000_000,
    "day": 86_400_000_000, "d": 86_400_000_000, "week": 7 * 86_400_000_000,
}


def duration_us(text: str | int) -> int:
    """``"5 minutes"``, ``"1 hour"``, ``"10 seconds"`` (or an int of
    microseconds) to microseconds."""
    if isinstance(text, int):
        return text
    total = 0
    for num, unit in re.findall(r"(\d+)\s*([a-zA-Z]+)", text):
        u = unit.lower().rstrip("s") if unit.lower() not in ("ms", "s") else unit.lower()
        if u not in _UNITS:
            raise ValueError(f"unknown time unit in {text!r}")
        total += int(num) * _UNITS[u]
    if total == 0 and not re.fullmatch(r"\s*0+\s*[a-zA-Z]*\s*", text):
        raise ValueError(f"bad duration {text!r}")
    return total


def _ts(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pane_index(ts: str | Column, slide_us: int) -> Column:
    """Index of the slide-long pane holding ``ts`` (exact integer arithmetic)."""
    return floor_div(F.unix_micros(_ts(ts)), slide_us)


def _bounds(end_idx: Column, slide_us: int, size_us: int) -> list[Column]:
    end_us = end_idx * F.lit(slide_us)
    return [F.timestamp_micros(end_us - F.lit(size_us)).alias("window_start"),
            F.timestamp_micros(end_us).alias("window_end")]


def tumbling_aggregate(df: DataFrame, ts: str | Column, keys: Sequence[str], size: str | int,
                       measures: dict[str, Column]) -> DataFrame:
    """Sums per key and tumbling window: ``keys, window_start, window_end, measures``."""
    size_us = duration_us(size)
    idx = pane_index(ts, size_us)
    agg = df.groupBy(*keys, (idx + 1).alias("_e")).agg(*[F.sum(m).alias(n) for n, m in measures.items()])
    return agg.select(*keys, *_bounds(F.col("_e"), size_us, size_us), *measures)


def sliding_aggregate(df: DataFrame, ts: str | Column, keys: Sequence[str], size: str | int,
                      slide: str | int, measures: dict[str, Column], method: str = "auto",
                      block_slides: int | None = None) -> DataFrame:
    """Sums per key and sliding window: ``keys, window_start, window_end, measures``.

    ``method`` is ``"window"`` (``F.window``), ``"panes"``, ``"deltas"`` or
    ``"auto"`` (tumbling when size equals slide, panes up to an overlap of
    32, deltas beyond).
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us != 0:
        method = "window"
    k = size_us // slide_us
    if method == "auto":
        method = "tumbling" if k == 1 else ("panes" if k <= 32 else "deltas")
    if method == "tumbling" or k == 1 and method != "window":
        return tumbling_aggregate(df, ts, keys, size_us, measures)
    if method == "window":
        w = F.window(_ts(ts), f"{size_us} microseconds", f"{slide_us} microseconds")
        agg = df.groupBy(*keys, w.alias("_w")).agg(*[F.sum(m).alias(n) for n, m in measures.items()])
        return agg.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                          *measures)

    names = list(measures)
    panes = df.groupBy(*keys, pane_index(ts, slide_us).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(m).alias(n) for n, m in measures.items()])

    if method == "panes":
        copies = panes.select(*keys, F.explode(F.sequence(F.col("_p") + 1, F.col("_p") + k)).alias("_e"), *names)
        agg = copies.groupBy(*keys, "_e").agg(*[F.sum(n).alias(n) for n in names])
        return agg.select(*keys, *_bounds(F.col("_e"), slide_us, size_us), *names)

    if method != "deltas":
        raise ValueError(f"unknown method {method!r}")
    tracked = ["_n", *names]
    change = F.explode(F.array(
        F.struct((F.col("_p") + 1).alias("_e"), *[F.col(n).alias(n) for n in tracked]),
        F.struct((F.col("_p") + k + 1).alias("_e"), *[(-F.col(n)).alias(n) for n in tracked]),
    ))
    deltas = panes.select(*keys, change.alias("_d")).select(*keys, "_d.*")
    return windows_from_changes(deltas, keys, size_us, slide_us, names, block_slides)


def windows_from_changes(deltas: DataFrame, keys: Sequence[str], size: str | int, slide: str | int,
                         measures: Sequence[str], block_slides: int | None = None) -> DataFrame:
    """Windows from change points: rows ``(keys, _e, _n, measures)`` say that
    from window end index ``_e`` on (``window_end = _e * slide``) the row
    count changes by ``_n`` and each measure by its value. The running sums
    give every window's totals; each span between change points with a
    positive count is expanded into its window ends."""
    size_us, slide_us = duration_us(size), duration_us(slide)
    k = size_us // slide_us
    names = list(measures)
    tracked = ["_n", *names]
    points = deltas.groupBy(*keys, "_e").agg(*[F.sum(n).alias(n) for n in tracked])
    changed = F.col("_n") != 0
    for n in names:
        changed = changed | (F.col(n) != 0)
    points = points.filter(changed)
    span = block_slides or max(4 * k, 64)
    points = points.withColumn("_b", floor_div(F.col("_e"), span))
    running = block_running_sum(points, list(keys), "_b", ["_e"], {f"_r{n}": F.col(n) for n in tracked})
    running = block_next(running, list(keys), "_b", ["_e"], ["_e"], prefix="_next")
    live = running.filter(F.col("_r_n") > 0)
    expanded = live.select(*keys, F.explode(F.sequence(F.col("_e"), F.col("_next_e") - 1)).alias("_w"),
                           *[F.col(f"_r{n}").alias(n) for n in names])
    return expanded.select(*keys, *_bounds(F.col("_w"), slide_us, size_us), *names)
