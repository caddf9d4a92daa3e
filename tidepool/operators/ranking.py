"""Top-k per window and text leaderboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.times import format_time


def top_n(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int,
          rank_name: str = "rnk") -> DataFrame:
    """The first ``n`` rows of every partition in ``order``, numbered 1..n.

    ``row_number() <= n`` is planned as a ``WindowGroupLimit``: each task keeps
    only its local top ``n`` per partition before the shuffle, so a window
    with millions of candidate keys still moves at most ``n`` rows per task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    return ranked.filter(F.col(rank_name) <= n)


def leaderboard_report(ranked: DataFrame, window_col: str, rank_col: str, line: Column,
                       rule: str = "=" * 40) -> DataFrame:
    """One text block per window: a rule, ``time: <end>``, one line per rank
    in order, and the rule again; every line ends with a newline.

    Each window holds at most ``n`` ranked rows, so collecting them per window
    is bounded by ``n``.
    """
    entries = ranked.groupBy(window_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("t")))).alias("_lines"))
    body = F.array_join(F.transform("_lines", lambda e: F.concat(e["t"], F.lit("\n"))), "")
    report = F.concat(
        F.lit(rule + "\n"),
        F.lit("time: "), format_time(F.col(window_col), "yyyy-MM-dd HH:mm:ss"), F.lit("\n"),
        body,
        F.lit(rule + "\n"),
    )
    return entries.select(F.col(window_col), report.alias("report"))
