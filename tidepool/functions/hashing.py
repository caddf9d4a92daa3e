"""The one-hash bitmap position used for approximate unique visitors.

A text of length L with character codes c_0..c_{L-1} maps to
``(sum c_i * seed^(L-1-i)) mod bits``: a polynomial rolling hash, evaluated
left to right as ``h = h * seed + c`` and reduced at each step (``bits`` is a
power of two, so reduction is a mask and intermediate values stay small).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_position(text: Column, bits: int = 2 ** 29, seed: int = 61) -> Column:
    if bits & (bits - 1):
        raise ValueError("bits must be a power of two")
    chars = F.split(text, "")
    return F.aggregate(
        chars, F.lit(0).cast("long"),
        lambda h, ch: (h * F.lit(seed) + F.ascii(ch).cast("long")).bitwiseAND(F.lit(bits - 1)))
