"""Packed ``k=v`` attribute text, as in URL query strings.

``extract_attributes`` reads pairs into fields and a map; ``rewrite_attribute``
replaces one pair in place. Both use array higher-order functions, so they run
JVM-side and need no Python per row. ``str_to_map`` is not used: it fails on a
repeated key and keeps malformed pieces such as ``b=`` and ``c=1=2``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed_query(url: Column) -> Column:
    """Everything after the first ``?`` (null when there is none)."""
    pos = F.instr(url, "?")
    return F.when(pos > 0, url.substr(pos + 1, F.lit(1 << 30)))


def _pairs(packed: Column, delimiter: str) -> Column:
    """Array of ``[key, value]`` for pieces that split on ``=`` into exactly
    two parts once trailing empty parts are dropped."""
    pieces = F.split(packed, re.escape(delimiter), -1)
    parts = F.transform(pieces, lambda p: F.split(F.regexp_replace(p, r"=+\z", ""), "=", -1))
    return F.filter(parts, lambda a: F.size(a) == 2)


def extract_attributes(df: DataFrame, packed: Column, delimiter: str = "&",
                       fields: Sequence[str] = ()) -> DataFrame:
    """Add one column per wanted field — the value of its *first* pair — and
    ``attrs``, a map of all pairs where a repeated key keeps its *last*
    value."""
    pairs = _pairs(packed, delimiter)
    d = df.withColumn("_pairs", pairs)
    cols = []
    for f in fields:
        cols.append(F.try_element_at(F.filter("_pairs", _key_is(f)), F.lit(1))[1].alias(f))
    keys = F.array_distinct(F.transform("_pairs", lambda a: a[0]))
    rev = F.reverse(F.col("_pairs"))
    vals = F.transform(keys, lambda k: F.try_element_at(F.filter(rev, lambda a: a[0] == k), F.lit(1))[1])
    cols.append(F.map_from_arrays(keys, vals).alias("attrs"))
    return d.select(*df.columns, *cols)


def _key_is(key: str):
    def pred(a: Column) -> Column:
        return a[0] == F.lit(key)
    return pred


def rewrite_attribute(packed: Column, delimiter: str, field: str, value: str) -> Column:
    """Replace the first piece whose key (text before its first ``=``, or the
    whole piece) equals ``field`` with ``field=value``; never append. Pieces
    are split on ``delimiter`` with trailing empty pieces dropped and joined
    with ``|``."""
    d = re.escape(delimiter)
    pieces = F.split(F.regexp_replace(packed, rf"({d})+\z", ""), d, -1)
    keys = F.transform(pieces, lambda p: F.substring_index(p, "=", 1))
    idx = F.array_position(keys, F.lit(field))
    out = F.transform(pieces, lambda p, i: F.when(i + 1 == idx, F.lit(f"{field}={value}")).otherwise(p))
    return F.array_join(out, "|")
