"""What came before a row in its group, without one task ever holding a whole group.

A window over a group runs in a single task, so one row edited over and over, or
one value that everybody claims, would hold up a job. Here a group is cut into
buckets along its order. Windows run inside buckets, and what a bucket takes
over from earlier ones comes from a small table with one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 65536


def _carried(work: DataFrame, keys: Sequence[str], own: Column, before) -> DataFrame:
    """Per group and bucket what earlier buckets leave to it; buckets that inherit nothing are left out."""
    ends = work.groupBy(*keys, "_bucket").agg(own.alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return ends.select(*keys, "_bucket", before(F.col("_end")).over(earlier).alias("_carried")).where("_carried is not null")


def last_before(rows: DataFrame, keys: Sequence[str], order: str, value: Column, name: str, width: int = WIDTH) -> DataFrame:
    """Add ``name``: the last ``value`` that is not null among the earlier rows of the same group.

    ``order`` is a whole-number column without ties inside a group.
    """
    work = rows.withColumns({"_bucket": F.floor(F.col(order) / width), "_value": value})
    carried = _carried(work, keys, F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(order))),
                       lambda end: F.last(end, ignorenulls=True))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    work = work.withColumn("_inside", F.last("_value", ignorenulls=True).over(inside))
    return (work.join(carried, [*keys, "_bucket"], "left").withColumn(name, F.coalesce("_inside", "_carried"))
            .drop("_bucket", "_value", "_inside", "_carried"))


def total_before(rows: DataFrame, keys: Sequence[str], order: str, amount: Column, name: str, width: int = WIDTH) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the earlier rows of the same group, 0 for the first.

    Of rows with the same ``order`` some count as earlier than others.
    """
    work = rows.withColumns({"_bucket": F.floor(F.col(order) / width), "_value": amount.cast("bigint")})
    carried = _carried(work, keys, F.sum("_value"), F.sum)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    work = work.withColumn("_inside", F.sum("_value").over(inside))
    total = F.coalesce("_inside", F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return (work.join(carried, [*keys, "_bucket"], "left").withColumn(name, total)
            .drop("_bucket", "_value", "_inside", "_carried"))
