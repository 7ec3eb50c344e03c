"""A bit map of hashes: a broadcast of fixed size that keeps most useless rows from being shuffled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26  # 2 ** 26 bits are 8 MB, whatever is put in; a full map lets everything through


def build_sieve(rows: DataFrame, hashes: Column | str) -> np.ndarray:
    """The bit map of the lowest BITS bits of all values of a 64-bit column."""
    low = F.col(hashes) if isinstance(hashes, str) else hashes
    low = low.cast("long").bitwiseAND(F.lit((1 << BITS) - 1))
    words = rows.select(low.alias("v")).groupBy(F.shiftright("v", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(v & 63 as int))")).alias("bits"))
    table = words.toArrow()
    sieve = np.zeros(1 << (BITS - 6), np.int64)
    at = table["at"].to_numpy()
    known = ~np.isnan(at.astype(float))
    sieve[at[known].astype(np.int64)] = table["bits"].to_numpy()[known]
    return sieve.view(np.uint64)


def passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the map; false only if it is not."""
    low = hashes.astype(np.uint64) & np.uint64((1 << BITS) - 1)
    return (sieve[low >> np.uint64(6)] >> (low & np.uint64(63)) & np.uint64(1)).astype(bool)
