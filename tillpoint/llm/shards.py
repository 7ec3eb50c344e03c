"""Sharding a corpus through a fixed number of virtual slots.

Rows are hashed into a few thousand slots, for good. A small versioned map says
which shard holds each slot. Only the map is edited when shards fill up unevenly
or a shard is added, and only the rows of the slots it moves have to move.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
_MAP = "slot int, shard int"


def slot_of(key: Column | str, slots: int = SLOTS) -> Column:
    """The slot of a row, by its key only; rows without a key share one."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(rows: DataFrame, key: str, size: Column, slots: int = SLOTS) -> dict[int, int]:
    """Bytes in each slot that has rows: at most ``slots`` numbers."""
    sums = rows.groupBy(slot_of(key, slots).alias("slot")).agg(F.sum(size).alias("size"))
    return {r["slot"]: r["size"] for r in sums.collect()}


def balance(sizes: Mapping[int, int], shards: int, slots: int = SLOTS,
            current: Mapping[int, int] | None = None, tolerance: float = 0.01) -> dict[int, int]:
    """A map from every slot to one of ``shards`` shards, about equally full.

    Without a ``current`` map the largest slots are placed first, each into the
    emptiest shard. With one, slots stay where they are, but for those that must
    leave: all of a shard that is no more, and then, as long as the fullest shard
    is over the mean by more than ``tolerance``, the largest slot whose move to
    the emptiest shard brings the two closer. Empty slots are dealt out by number.
    """
    if shards < 1:
        raise ValueError("there must be a shard")
    current = {s: d for s, d in (current or {}).items() if d < shards}
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, shard in current.items():
        held[shard].append((sizes.get(slot, 0), slot))
    load = [sum(size for size, _ in own) for own in held]
    heap = [(total, shard) for shard, total in enumerate(load)]
    heapq.heapify(heap)
    for size, slot in sorted(((sizes.get(s, 0), s) for s in range(slots) if s not in current), key=lambda x: (-x[0], x[1])):
        if size:
            total, shard = heapq.heappop(heap)
            heapq.heappush(heap, (total + size, shard))
            load[shard] += size
        else:
            shard = slot % shards
        held[shard].append((size, slot))
    limit = sum(load) / shards * (1 + tolerance)
    while current:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        movable = [x for x in held[full] if 0 < x[0] < gap]
        if load[full] <= limit or not movable:
            break
        # Half the gap evens the two out; a larger slot helps less, but still helps.
        size, slot = min(movable, key=lambda x: (abs(gap - 2 * x[0]), x[1]))
        held[full].remove((size, slot))
        held[empty].append((size, slot))
        load[full] -= size
        load[empty] += size
    return {slot: shard for shard, own in enumerate(held) for _, slot in own}


def save_map(spark: SparkSession, shard_of: Mapping[int, int], path: str) -> int:
    """Store a map as the next version below ``path`` and return its number. Earlier versions stay."""
    version = max(versions(spark, path), default=0) + 1
    spark.createDataFrame(sorted(shard_of.items()), _MAP).coalesce(1).write.parquet(f"{path}/version={version}")
    return version


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the maps stored below ``path``; a map that was not written to its end does not count."""
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The latest map below ``path``, or the one of a given version: ``slot, shard``."""
    version = max(versions(spark, path)) if version is None else version
    return spark.read.schema(_MAP).parquet(f"{path}/version={version}")


def place_rows(rows: DataFrame, shard_map: DataFrame, key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Every row with ``shard``, ``virtual_slot`` and its ``place`` in the shard, counted from 0 without gaps.

    Places follow slots and, in a slot, the key; rows that repeat a key take
    places next to each other. Columns of ``rows`` with these names are replaced.
    No slot's rows but those of one key are in a single order for a reason of
    size: a slot holds about a ``slots``-th of all rows. No rows give no rows.
    """
    kept = rows.drop("shard", "virtual_slot", "place").withColumn("virtual_slot", slot_of(key, slots))
    counts = kept.groupBy("virtual_slot").agg(F.count("*").alias("_n")).join(
        shard_map.select(F.col("slot").alias("virtual_slot"), "shard"), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", "shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key))
    return (kept.withColumn("_at", inside).join(F.broadcast(starts), "virtual_slot")  # at most one row per slot
            .withColumn("place", F.col("_start") + F.col("_at") - 1).drop("_start", "_at"))
