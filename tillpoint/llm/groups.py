"""Comparing the members of groups, however large a group is."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.session import materialize

TILE = 4096


def tile_groups(rows: DataFrame, key: str, member: str) -> DataFrame:
    """Rows of groups with two or more rows, dealt out so that any two members of a group meet.

    A group of up to TILE rows is one tile. A larger one is cut into parts, and
    every two parts make a tile, so that no task holds a whole group. Adds
    ``tile`` and ``part``; rows of a tile follow each other.
    """
    sizes = materialize(rows.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1"), "groups")
    parts = F.ceil(F.col("_n") / TILE).cast("int")
    found = rows.join(sizes, F.col(key) == F.col("_key"))
    found = found.withColumns({"_parts": parts, "part": F.pmod(F.xxhash64(member), parts.cast("long")).cast("int")})
    found = found.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    tile = F.xxhash64("_key", F.least("part", "_other"), F.greatest("part", "_other"))
    found = found.withColumn("tile", tile).drop("_key", "_n", "_parts", "_other")
    return found.repartition("tile").sortWithinPartitions("tile")


def tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each tile, from batches in which they follow each other."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("tile").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if rest and ids[a] != last:
                yield pa.concat_batches(rest) if len(rest) > 1 else rest[0]
                rest = []
            rest.append(batch.slice(a, b - a))
            last = ids[a]
    if rest:
        yield pa.concat_batches(rest) if len(rest) > 1 else rest[0]
