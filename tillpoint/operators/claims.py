"""Who gets a unique value: inserts and updates that claim tax numbers or emails, in their order of arrival.

A request is refused if another row holds the value at that moment. What rows
hold depends on which earlier requests went through, and so does the id of a new
row and with it what later requests mean. But a request depends on earlier ones
only. So all requests are judged at once, against the requests thought to go
through, and judged again until nothing changes: after each round those whose
chain of earlier requests is one longer are settled for good. Requests that have
nothing to do with each other are settled side by side.

In a round nothing is compared in pairs. Every value has a running count of its
holders, and every row carries its last version forward, so the work follows the
number of requests, however many of them fight for one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.columns import folded
from tillpoint.operators.scans import last_before, total_before
from tillpoint.session import checkpoint_root, discard, materialize

BEFORE_ALL = -(2 ** 62)  # the place in the order of what stood before the first request


def key_of(column: str | Column, is_folded: bool) -> Column:
    """A unique value as it is compared: as it is, or ignoring case and accents."""
    return folded(column) if is_folded else F.col(column) if isinstance(column, str) else column


def settle_claims(current: DataFrame, keys: Sequence[tuple[str, bool]], inserts: DataFrame | None = None,
                  updates: DataFrame | None = None, company_check: bool = False) -> DataFrame:
    """Per request: ``seq, is_insert, id, accepted, taken``.

    ``current`` holds the rows before the first request. ``inserts`` has ``seq``,
    the key columns and ``able``: false for requests refused for another reason,
    which are only told whether a value was taken. ``updates`` has ``seq``, the
    ``id`` it is meant for and the key columns it writes. With ``company_check``
    all three have ``company_id``, and an update must come from the row's company.
    Accepted inserts get ids after the highest one, without gaps. A null value is
    nobody's. All keys of a table are compared in the same way.
    """
    checkpoint_root(current.sparkSession)
    names = [c for c, _ in keys]
    company = F.col("company_id") if company_check else F.lit(None)
    common = [company.cast("bigint").alias("company_id"), *names]
    nothing = F.lit(None).cast("bigint")
    parts = []
    if inserts is not None:
        parts.append(inserts.select("seq", F.lit(True).alias("is_insert"), "able", nothing.alias("target"), *common))
    if updates is not None:
        parts.append(updates.select("seq", F.lit(False).alias("is_insert"), F.lit(True).alias("able"),
                                    F.col("id").alias("target"), *common))
    requests = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    judged = materialize(requests.withColumns({"accepted": F.col("able"), "taken": F.lit(False)}), "claims")
    holders = materialize(_holders(current.select("id", *common), judged, keys), "claim-holders")
    top = current.agg(F.max("id")).first()[0] or 0
    while True:
        # Written, since what is held and the verdict both start from it, and each would work it out several times.
        versions = materialize(_with_old(judged, holders, keys, top, company_check), "claim-versions")
        following = materialize(_judge(versions, keys), "claims")
        done = following.where("accepted != was").isEmpty()
        discard(judged, versions)
        judged = following
        if done:
            discard(holders)
            return judged.select("seq", "is_insert", "id", "accepted", "taken")


def _holders(current: DataFrame, requests: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """The rows that matter: those a request is meant for, and those that hold a value somebody wants."""
    found = current.join(requests.select(F.col("target").alias("id")), "id", "left_semi")
    for name, is_folded in keys:
        wanted = requests.where(F.col(name).isNotNull()).select(key_of(name, is_folded).alias("_wanted"))
        found = found.unionByName(current.join(wanted, key_of(name, is_folded) == F.col("_wanted"), "left_semi"))
    return found.dropDuplicates(["id"])


def _with_old(requests: DataFrame, holders: DataFrame, keys: Sequence[tuple[str, bool]], top: int,
              company_check: bool) -> DataFrame:
    """Requests and the rows before them with ``id``, ``_old``, what an update finds in its row, and ``_exists``."""
    names = [c for c, _ in keys]
    rows = total_before(requests.drop("id", "taken", "was"), [], "seq",
                        (F.col("is_insert") & F.col("accepted")).cast("int"), "_earlier")
    new_id = F.when(F.col("accepted"), F.lit(top) + F.col("_earlier") + 1)
    rows = rows.withColumn("id", F.when(F.col("is_insert"), new_id).otherwise(F.col("target"))).drop("_earlier")
    before = holders.withColumns({"seq": F.lit(BEFORE_ALL), "is_insert": F.lit(True), "able": F.lit(False),
                                  "target": F.lit(None).cast("bigint"), "accepted": F.lit(True)})
    # Refused inserts have no row; each stands for itself below the lowest id.
    rows = rows.unionByName(before).withColumn("_row", F.coalesce("id", -F.col("seq") + BEFORE_ALL))
    version = F.struct("company_id", *names)
    rows = last_before(rows, ["_row"], "seq", F.when(F.col("accepted"), version), "_old").drop("_row")
    old = F.when(~F.col("is_insert"), F.col("_old"))
    exists = F.col("is_insert") | F.col("_old").isNotNull()
    if company_check:
        exists = F.col("is_insert") | F.coalesce(F.col("_old.company_id") == F.col("company_id"), F.lit(False))
    return rows.withColumns({"_old": old, "_exists": exists})


def _judge(rows: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """One round: every request against the state that the accepted ones before it leave."""
    names = [c for c, _ in keys]
    is_folded = keys[0][1]
    sides = []
    writes = F.col("accepted") & F.col("_exists")
    for place, name in enumerate(names):
        same = F.coalesce(key_of(F.col(f"_old.{name}"), is_folded) == key_of(name, is_folded), F.lit(False))
        gain, loss = F.when(writes & ~same, 1).otherwise(0), F.when(writes & ~same, -1).otherwise(0)
        sides += [F.struct(F.lit(place).alias("place"), F.col(name).alias("value"), gain.alias("change"),
                           (F.col("seq") > BEFORE_ALL).alias("asks"), same.cast("int").alias("own")),
                  F.struct(F.lit(place).alias("place"), F.col(f"_old.{name}").alias("value"), loss.alias("change"),
                           F.lit(False).alias("asks"), F.lit(0).alias("own"))]
    claims = rows.select("seq", F.inline(F.array(*sides))).where("value is not null and (asks or change != 0)")
    claims = total_before(claims.withColumn("value", key_of("value", is_folded)), ["place", "value"], "seq",
                          F.col("change"), "_held")
    taken = claims.where("asks and _held > own").select("seq").distinct().withColumn("taken", F.lit(True))
    return (rows.where(F.col("seq") > BEFORE_ALL).join(taken, "seq", "left")
            .withColumns({"was": F.col("accepted"), "taken": F.coalesce("taken", F.lit(False))})
            .withColumn("accepted", F.col("able") & F.col("_exists") & ~F.col("taken")).drop("_old", "_exists"))
