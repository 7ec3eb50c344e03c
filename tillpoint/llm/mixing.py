"""Mixing sources to target weights by Poisson replication, in native expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.batches import unused_name
from tillpoint.session import materialize

PIECE = 32.0  # a larger mean is drawn as a sum of Poisson draws, so that exp(-mean) stays a normal number


def uniform(*columns: Column | str) -> Column:
    """A number in (0, 1) that depends on the given values only."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12).cast("double") + 0.5) / float(1 << 52)


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, smoothing: float = 0.5,
                     source: str = "source", text: str = "text") -> DataFrame:
    """``source``, its ``rate`` and the distribution function of its draws, one row per source.

    The rate is the mean number of copies that gives a source its share of the
    mixed corpus, which is as long as the given one. ``weights`` names the
    shares; a source it leaves out gets none. Without it a source's share goes
    with its length to the power ``smoothing``. A null source is a source of its
    own. Sources without text get rate 0.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)).cast("double")).alias("size"))
    if weights is None:
        share = F.pow("size", F.lit(smoothing))
    else:
        share = F.lit(0.0)
        for name, weight in weights.items():
            share = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(share)
    shares = sizes.withColumn("share", share)
    total = shares.agg(F.sum("size").alias("all_size"), F.sum("share").alias("all_share"))
    rates = shares.crossJoin(total).select("source", F.when(
        (F.col("size") > 0) & (F.col("all_share") > 0),
        F.col("share") / F.col("all_share") * F.col("all_size") / F.col("size")).otherwise(0.0).alias("rate"))
    rates = rates.withColumn("pieces", F.greatest(F.lit(1), F.ceil(F.col("rate") / PIECE).cast("int")))
    mean = F.col("rate") / F.col("pieces")
    # P(X <= k) for k = 0, 1, ...: beyond mean + 12 deviations + 20 nothing is left of a double.
    steps = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int"))
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    table = F.aggregate(steps, start, lambda s, k: F.struct(
        (s["p"] * mean / k).alias("p"),
        F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["p"] * mean / k)).alias("sums")),
        lambda s: s["sums"])
    return rates.select("source", "rate", "pieces", table.alias("below"))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, smoothing: float = 0.5,
                seed: int = 0, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mixed corpus: all columns of ``docs`` and ``copy`` (1, 2, ...), in random order.

    Each document's number of copies is the inverse Poisson distribution, with
    its source's rate as mean, at a number hashed from its id and ``seed``. The
    same document gets the same number in every run; rows that repeat an id are
    copied alike. Copies go to random partitions and are ordered at random in
    them, so any run of output rows is a sample of the mix. A column of ``docs``
    that is already called ``copy`` is replaced.
    """
    kept = docs.drop("copy")
    own, pieces, below, count = (unused_name(kept, name) for name in ("_source", "_pieces", "_below", "_count"))
    # Written first: its size is then known, and with few sources the texts need not be shuffled to join it.
    rates = materialize(repetition_rates(kept, weights, smoothing, source, text), "rates").select(
        F.col("source").alias(own), F.col("pieces").alias(pieces), F.col("below").alias(below))
    rows = kept.join(rates, F.col(source).eqNullSafe(F.col(own)), "left")
    copies = F.aggregate(F.sequence(F.lit(1), F.col(pieces)), F.lit(0), lambda n, piece: n + F.size(F.filter(
        below, lambda p: p < uniform(F.col(doc_id), piece, F.lit(seed)))))
    rows = rows.withColumn(count, copies).where(F.col(count) > 0).drop(own, pieces, below)
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col(count)))).drop(count)
    place, order = (F.xxhash64(F.lit(seed), F.lit(k), F.col(doc_id), F.col("copy")) for k in ("place", "order"))
    return rows.repartition(place).sortWithinPartitions(order)
