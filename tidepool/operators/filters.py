"""Predicates over stored rows: comparisons, nested AND/OR, null checks,
substring and regular-expression matches, and point lookups.

Each builds a Catalyst predicate, so simple comparisons, null checks and
equality lookups are pushed into the Parquet (or JDBC) scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPS = {
    "=": lambda a, b: a == b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
    "<>": lambda a, b: a != b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b,
    "<": lambda a, b: a < b, "<=": lambda a, b: a <= b,
}


def compare(c: Column, op: str, value) -> Column:
    """``c <op> value``; a null (unreadable) side makes the condition false
    under every operator, ``!=`` included."""
    if op not in _OPS:
        raise ValueError(f"unknown operator {op!r}")
    return F.coalesce(_OPS[op](c, F.lit(value)), F.lit(False))


def all_of(*conditions: Column) -> Column:
    """AND of conditions; the empty AND is true."""
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def any_of(*conditions: Column) -> Column:
    """OR of conditions; the empty OR is false."""
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def filter_compare(df: DataFrame, column: Column | str, op: str, value) -> DataFrame:
    c = F.col(column) if isinstance(column, str) else column
    return df.filter(compare(c, op, value))


def filter_null(df: DataFrame, column: str, is_null: bool = True) -> DataFrame:
    """Rows whose column is null (empty text and white space are not), or
    the complement."""
    return df.filter(F.col(column).isNull() if is_null else F.col(column).isNotNull())


def filter_substring(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose value contains ``text`` ignoring case."""
    return df.filter(F.coalesce(F.lower(F.col(column)).contains(text.lower()), F.lit(False)))


def filter_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose value matches ``pattern`` anywhere, dot matching line
    breaks, case-sensitive; null never matches."""
    return df.filter(F.coalesce(F.col(column).rlike("(?s)" + pattern), F.lit(False)))


def lookup(df: DataFrame, column: str, value) -> DataFrame:
    """Rows where ``column`` equals ``value`` — an equality the scan can
    push down and use to skip row groups."""
    return df.filter(F.col(column) == F.lit(value))
