"""Ordered scans over groups that may be very large.

A running count, running sum, running max or "previous row" over one group
ordered by time is normally a window function partitioned by the group, which
sends the whole group to one task. One key can hold a third of all rows
(a crawler IP, a hot site, an attacked account), so these helpers split each
group into *blocks* — consecutive ranges of the ordering, typically a time
bucket — and work in two levels:

1. inside each ``(group, block)``: an ordinary window function;
2. across blocks: a per-block summary (one row per block, made by partial
   aggregation) scanned per group, then joined back as a carried-in value.
   The summary is aggregated straight from the input, map-side, so only one
   row per block and task is shuffled for it; the small carried side is
   broadcast by adaptive execution when it fits.

Blocks must respect the order: every row of block ``b`` sorts before every
row of block ``b + 1``. The summary scan has one row per block, so its size is
bounded by the time span divided by the block length, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.parsing import floor_div


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (a null group key, such
    as a missing channel, is a group of its own). Spark plans ``<=>`` as an
    ordinary hash or sort-merge join key."""
    keys = list(keys)
    if not keys:
        return left.join(right, how=how)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[F.col(c) for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _carried(summary: DataFrame, groups: Sequence[str], block: str, cols: dict[str, str], agg: str,
             fan: int = 3600) -> DataFrame:
    """For each (group, block), combine ``cols`` over all earlier blocks of
    the group (exclusive prefix with ``agg``: "sum" or "max").

    With groups, one window per group over its block summaries. Without
    groups (a scan of a whole feed) blocks are gathered into superblocks of
    ``fan`` blocks: earlier superblocks come from a scan over superblock
    summaries, earlier blocks of the same superblock from a scan partitioned
    by superblock, so no single task sees more than ``fan`` or
    ``blocks / fan`` summary rows.
    """
    fn = F.sum if agg == "sum" else F.max

    def comb(a, b):
        if agg == "sum":
            return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
        return F.greatest(a, b)

    prior = (Window.unboundedPreceding, -1)
    if groups:
        w = Window.partitionBy(*groups).orderBy(block).rowsBetween(*prior)
        return summary.select(*groups, block, *[fn(src).over(w).alias(dst) for src, dst in cols.items()])
    sup = floor_div(F.col(block), fan)
    s = summary.withColumn("_sup", sup)
    w_in = Window.partitionBy("_sup").orderBy(block).rowsBetween(*prior)
    inner = s.select(block, "_sup", *[fn(src).over(w_in).alias(f"_in_{dst}") for src, dst in cols.items()])
    sups = s.groupBy("_sup").agg(*[fn(src).alias(f"_s_{src}") for src in cols])
    w_out = Window.orderBy("_sup").rowsBetween(*prior)
    outer = sups.select("_sup", *[fn(f"_s_{src}").over(w_out).alias(f"_out_{dst}") for src, dst in cols.items()])
    both = inner.join(outer, "_sup", "inner")
    return both.select(block, *[comb(F.col(f"_in_{dst}"), F.col(f"_out_{dst}")).alias(dst) for dst in cols.values()])


def block_running_sum(df: DataFrame, groups: Sequence[str], block: str, order: Sequence[str],
                      values: dict[str, Column], inclusive: bool = True) -> DataFrame:
    """Add running sums of ``values`` per group in ``order``.

    ``values`` maps output names to summands. With ``inclusive`` the current
    row is included (1, 2, 3 ... for a count), otherwise only earlier rows.
    """
    names = list(values)
    base = df.select("*", *[v.alias(f"_v_{n}") for n, v in values.items()])
    frame = (Window.unboundedPreceding, Window.currentRow) if inclusive else (Window.unboundedPreceding, -1)
    w_in = Window.partitionBy(*groups, block).orderBy(*_cols(order)).rowsBetween(*frame)
    local = base.select("*", *[F.coalesce(F.sum(f"_v_{n}").over(w_in), F.lit(0)).alias(f"_l_{n}") for n in names])
    totals = base.groupBy(*groups, block).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    carried = _carried(totals, list(groups), block, {f"_t_{n}": f"_c_{n}" for n in names}, "sum")
    out = join_on(local, carried, [*groups, block])
    out = out.select(*df.columns, *[(F.col(f"_l_{n}") + F.coalesce(F.col(f"_c_{n}"), F.lit(0))).alias(n)
                                    for n in names])
    return out


def block_row_number(df: DataFrame, groups: Sequence[str], block: str, order: Sequence[str],
                     name: str = "row_number") -> DataFrame:
    """1-based position of each row within its group in ``order``."""
    return block_running_sum(df, groups, block, order, {name: F.lit(1).cast("long")})


def block_running_max(df: DataFrame, block: str, order: Sequence[str], value: str, name: str,
                      groups: Sequence[str] = (), inclusive: bool = False) -> DataFrame:
    """Greatest ``value`` among rows before (or up to) each row in ``order``.

    With no ``groups`` this is a scan of the whole feed in arrival order — the
    per-message watermark — done as per-block maxima plus a carried maximum.
    """
    frame = (Window.unboundedPreceding, Window.currentRow) if inclusive else (Window.unboundedPreceding, -1)
    w_in = Window.partitionBy(*groups, block).orderBy(*_cols(order)).rowsBetween(*frame)
    local = df.select("*", F.max(value).over(w_in).alias("_lmax"))
    totals = df.groupBy(*groups, block).agg(F.max(value).alias("_tmax"))
    carried = _carried(totals, list(groups), block, {"_tmax": "_cmax"}, "max")
    out = join_on(local, carried, [*groups, block])
    return out.select(*df.columns, F.greatest("_lmax", "_cmax").alias(name))


def block_previous(df: DataFrame, groups: Sequence[str], block: str, order: Sequence[str],
                   carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Attach the previous row's ``carry`` columns within each group.

    Inside a block this is ``lag``; the first row of a block takes the last
    row of the nearest earlier non-empty block, found from per-block
    ``max_by`` summaries.
    """
    w_in = Window.partitionBy(*groups, block).orderBy(*_cols(order))
    packed = F.struct(*[F.col(c) for c in carry])
    local = df.select("*", F.lag(packed).over(w_in).alias("_lag"))
    order_key = F.struct(*[F.col(c) for c in order])
    lasts = df.groupBy(*groups, block).agg(F.max_by(packed, order_key).alias("_last"))
    w_blk = Window.partitionBy(*groups).orderBy(block)
    carried = lasts.select(*groups, block, F.lag("_last").over(w_blk).alias("_carried"))
    out = join_on(local, carried, [*groups, block])
    prev = F.coalesce(F.col("_lag"), F.col("_carried"))
    return out.select(*df.columns, *[prev[c].alias(f"{prefix}{c}") for c in carry])


def block_next(df: DataFrame, groups: Sequence[str], block: str, order: Sequence[str],
               carry: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Attach the next row's ``carry`` columns within each group (the mirror
    of ``block_previous``): ``lead`` inside a block, else the first row of the
    nearest later non-empty block."""
    w_in = Window.partitionBy(*groups, block).orderBy(*_cols(order))
    packed = F.struct(*[F.col(c) for c in carry])
    local = df.select("*", F.lead(packed).over(w_in).alias("_lead"))
    order_key = F.struct(*[F.col(c) for c in order])
    firsts = df.groupBy(*groups, block).agg(F.min_by(packed, order_key).alias("_first"))
    w_blk = Window.partitionBy(*groups).orderBy(block)
    carried = firsts.select(*groups, block, F.lead("_first").over(w_blk).alias("_carried"))
    out = join_on(local, carried, [*groups, block])
    nxt = F.coalesce(F.col("_lead"), F.col("_carried"))
    return out.select(*df.columns, *[nxt[c].alias(f"{prefix}{c}") for c in carry])


def block_first_flags(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str = "is_first") -> DataFrame:
    """Flag the first row of each group in ``order`` using an aggregation
    (``min_by`` of the order key) rather than a window, so a hot group is
    reduced map-side before it is shuffled."""
    order_key = F.struct(*[F.col(c) for c in order])
    firsts = df.groupBy(*groups).agg(F.min(order_key).alias("_first"))
    out = join_on(df, firsts, list(groups))
    return out.select(*df.columns, (order_key == F.col("_first")).alias(name))


def time_block(ts: str | Column, seconds: int) -> Column:
    """Block id: the ``seconds``-long bucket of a timestamp since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return floor_div(F.unix_micros(c), seconds * 1_000_000)
