"""Strict field parsers as Column expressions.

All parsing runs JVM-side with built-in functions: a field either parses
exactly or yields null, never an exception, so one bad record cannot fail a
job and the caller decides whether null means "reject".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "trim white space": space, tab, newline, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Largest epoch second that Spark's microsecond timestamps can hold, less a year,
# so that the ends of all windows around a parsed time can be held too.
MAX_EPOCH_SECONDS = 9223372036854 - 366 * 86400
MAX_EPOCH_MILLIS = MAX_EPOCH_SECONDS * 1000


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def split_fields(value: Column | str, separator: str) -> Column:
    """Split on a literal separator, keeping empty and trailing fields."""
    import re

    return F.split(col_(value), re.escape(separator), -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) or null when the record is shorter."""
    return F.get(fields, i)


def parse_long(c: Column | str) -> Column:
    """Base-10 integer with an optional minus and digits only, fitting 64 bits."""
    c = col_(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    """Base-10 integer with an optional minus and digits only, fitting 32 bits."""
    c = col_(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_decimal_double(c: Column | str) -> Column:
    """Plain decimal text (optional minus, digits, optional point and digits)
    as a double; ``NaN``, ``1,299.00``, ``abc`` and ``-`` give null."""
    c = col_(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_decimal(c: Column | str, precision: int = 38, scale: int = 10) -> Column:
    """Plain decimal text as an exact decimal."""
    c = col_(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def epoch_seconds_to_ts(c: Column) -> Column:
    """Epoch seconds to a timestamp; null when outside the representable range."""
    return F.when(c.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(c))


def epoch_millis_to_ts(c: Column) -> Column:
    return F.when(c.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(c))


def _layout_regex(layout: str) -> str:
    """A regex that requires every pattern letter's full digit count."""
    out = []
    i = 0
    while i < len(layout):
        ch = layout[i]
        if ch.isalpha():
            j = i
            while j < len(layout) and layout[j] == ch:
                j += 1
            out.append(r"[0-9]{%d}" % (j - i))
            i = j
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
            i += 1
    return "^" + "".join(out) + r"\z"


def parse_timestamp(c: Column | str, layout: str) -> Column:
    """Text read by a fixed numeric layout such as ``yyyy-MM-dd HH:mm:ss``.

    Every field must have its full digit count and form a real calendar date
    and clock time; the text is read in the session time zone (UTC for jobs).
    """
    c = col_(c)
    return F.when(c.rlike(_layout_regex(layout)), F.try_to_timestamp(c, F.lit(layout)))


def floor_div(c: Column, m: int) -> Column:
    """Exact floor division of a 64-bit integer by a positive constant."""
    return F.call_function("div", c - F.pmod(c, F.lit(m)), F.lit(m))
