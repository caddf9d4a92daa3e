"""Field-cleaning rules for raw text fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.parsing import field, parse_decimal, parse_long, split_fields


def is_empty(c: Column) -> Column:
    """True for null or the empty string (white space is not empty)."""
    return c.isNull() | (c == "")


def trim_one_comma(c: Column) -> Column:
    """Remove one leading and one trailing comma, if present."""
    return F.regexp_replace(F.regexp_replace(c, "^,", ""), r",\z", "")


def zero_pad(c: Column, width: int) -> Column:
    """Left-pad with zeros to ``width`` without ever truncating."""
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def round_half_up(c: Column, places: int = 2, precision: int = 18) -> Column:
    """Plain decimal text rounded half up (exactly, in decimal arithmetic)."""
    return F.round(parse_decimal(c, 38, 18), places).try_cast(f"decimal({precision},{places})")


def clean_order_fields(messages: DataFrame) -> DataFrame:
    """Apply the cleaning rules to untrimmed order fields of every message
    with at least five space-separated fields."""
    d = messages.withColumn("_f", split_fields("value", " ")).filter(F.size("_f") >= 5)
    f = [field(F.col("_f"), i) for i in range(5)]
    return d.select(
        "msg_partition", "msg_offset",
        is_empty(f[2]).alias("position_empty"),
        trim_one_comma(f[2]).alias("position_trim"),
        zero_pad(f[0], 10).alias("uid_pad"),
        parse_long(f[4]).alias("epoch_int"),
        round_half_up(f[3], 2).alias("price_round"),
    )
