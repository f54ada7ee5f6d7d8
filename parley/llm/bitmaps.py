"""Membership filters of fixed size, built by Spark and read by numpy.

A filter may pass a value that was not in the table (when their last bits are
equal) but never misses one that was; an exact join or count follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def marked(values: DataFrame, bits: int) -> np.ndarray:
    """Which remainders of ``values.v`` modulo ``2 ** bits`` occur: a bitmap of ``2 ** bits`` bits."""
    place = F.pmod("v", F.lit(1 << bits)) + 1
    rows = values.groupBy(F.bitmap_bucket_number(place).alias("b")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    out = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for r in rows.collect():
        at = (r["b"] - 1) * 4096
        out[at : at + 4096] = np.frombuffer(r["bits"], dtype=np.uint8)[: len(out) - at]
    return out


def is_marked(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each 64-bit integer whether the bitmap may hold it."""
    at = values & (8 * len(bitmap) - 1)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
