"""Hard negatives for contrastive training, with angular bounds before exact scores.

Each vector is stored with its norm and its angles to a few reference
directions. By the triangle inequality on the sphere these angles bound the
angle between any two vectors, and with the norms they bound the inner product.
A run of stored vectors is scored against an anchor only if its bounds reach
into a range of scores that the anchor still looks for.

Anchors are a stated query set. They are taken in blocks of a fixed size, and
each block visits all vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.session import materialize, new_work_dir

SCALE = 256
DIRECTIONS = 16
BLOCK = 8192      # anchors at a time
RUN = 512         # vectors that share one bound; a power of two
EXACT = 2.0**53   # inner products below this are exact in doubles
EMPTY = np.iinfo(np.int64).min

_STORED = ("row long, id long, label long, anchor boolean, vector array<long>, norm double, angles array<float>")
_FOUND = "query long, slot int, anchor_id long, wanted_id long, wanted_score long, score long, id long, row long"


def directions(size: int, n: int = DIRECTIONS) -> np.ndarray:
    """Reference directions as unit vectors: random, but the same in every run."""
    made = np.random.default_rng(size).normal(size=(n, size))
    return made / np.linalg.norm(made, axis=1, keepdims=True)


def store_vectors(rows: DataFrame, size: int) -> DataFrame:
    """``id, label, anchor, vector`` with whole-number components, norms and angles, written once.

    Shorter vectors are filled up with zeros. Vectors of a batch that point the
    same way are put side by side.
    """
    towards = directions(size)

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("length").to_numpy()
            if not len(n):
                continue
            whole = np.zeros((len(n), size))
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            whole[np.repeat(np.arange(len(n)), n), place] = np.floor(
                batch.column("vector").flatten().to_numpy(zero_copy_only=False) * float(SCALE))
            norm = np.linalg.norm(whole, axis=1)
            if norm.max() ** 2 >= EXACT:
                raise ValueError("components are too large for exact scores")
            cosine = whole @ towards.T / np.maximum(norm, 1)[:, None]
            angles = np.arccos(np.clip(cosine, -1, 1)).astype(np.float32)
            order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1)))
            kept = batch.select(["row", "id", "label", "anchor"]).take(pa.array(order))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, _lists(whole[order].astype(np.int64)), pa.array(norm[order]), _lists(angles[order])],
                [*kept.schema.names, "vector", "norm", "angles"])

    numbered = rows.withColumns({"row": F.monotonically_increasing_id(), "length": F.size("vector")})
    return materialize(numbered.mapInArrow(convert, _STORED), "vectors")


def _lists(table: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1], pa.array(table.ravel()))


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


@dataclass
class Search:
    """What a block of anchors looks for: per anchor some ranges of scores, among vectors of its label or of others."""

    rows: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    same_label: bool
    best: int              # vectors wanted for each range
    low: np.ndarray        # (anchor, range), both ends included; low > high: nothing
    high: np.ndarray
    wanted_ids: np.ndarray
    wanted_scores: np.ndarray


def read_block(block: pa.Table, best: int) -> Search:
    """A search for the ``best`` other vectors of each anchor's own label."""
    own = {c: block[c].to_numpy() for c in ("row", "id", "label", "norm")}
    n = len(own["row"])
    flat = {c: block[c].combine_chunks() for c in ("vector", "angles")}
    return Search(own["row"], own["id"], own["label"], _matrix(flat["vector"], n).astype(float), own["norm"],
                  _matrix(flat["angles"], n).astype(float), True, best, np.full((n, 1), -2**53), np.full((n, 1), 2**53),
                  np.zeros((n, 1), np.int64), np.zeros((n, 1), np.int64))


def look_for(search: Search, positives: pa.Table, best: int, low: int, high: int) -> Search:
    """The same anchors, after vectors of other labels that score ``low`` to ``high`` percent of each positive."""
    n = len(search.rows)
    slots = 1 + max(positives["place"].to_pylist(), default=0)
    at = np.searchsorted(search.rows, positives["query"].to_numpy()), positives["place"].to_numpy()
    ids, scores = np.zeros((n, slots), np.int64), np.zeros((n, slots), np.int64)
    lows, highs = np.ones((n, slots), np.int64), np.zeros((n, slots), np.int64)
    score = positives["score"].to_numpy()
    ids[at], scores[at] = positives["id"].to_numpy(), score
    lows[at], highs[at] = -(-low * score // 100), high * score // 100
    return Search(search.rows, search.ids, search.labels, search.vectors, search.norms, search.angles, False, best,
                  lows, highs, ids, scores)


def score_bounds(search: Search, norms: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score any vector of a run can have with each anchor, with room for rounding."""
    least, most = angles.min(axis=0), angles.max(axis=0)
    near = np.maximum(search.angles - most, least - search.angles).max(axis=1).clip(0, np.pi)
    far = np.minimum(search.angles + most, 2 * np.pi - search.angles - least).min(axis=1).clip(0, np.pi)
    room = 1 + 1e-5 * search.norms * norms.max()
    top, bottom = np.cos(near), np.cos(far)
    return (search.norms * bottom * np.where(bottom > 0, norms.min(), norms.max()) - room,
            search.norms * top * np.where(top > 0, norms.max(), norms.min()) + room)


def scan(batches: Iterable[pa.RecordBatch], search: Search) -> Iterator[pa.RecordBatch]:
    """The best vectors of these batches for every range of every anchor; equal scores go by id."""
    shape = (*search.low.shape, search.best)
    score, ids, rows = np.full(shape, EMPTY), np.zeros(shape, np.int64), np.zeros(shape, np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, RUN):
            run = batch.slice(start, RUN)
            n = run.num_rows
            norms = run.column("norm").to_numpy()
            least, most = score_bounds(search, norms, _matrix(run.column("angles"), n))
            floor = np.maximum(search.low, score[:, :, -1])
            open_to = ((most[:, None] >= floor) & (least[:, None] <= search.high) & (search.low <= search.high))
            asked = np.flatnonzero(open_to.any(axis=1))
            if not len(asked):
                continue
            run_ids, run_rows = run.column("id").to_numpy(), run.column("row").to_numpy()
            order = np.lexsort((run_rows, run_ids))
            run_ids, run_rows = run_ids[order], run_rows[order]
            vectors = _matrix(run.column("vector"), n)[order].astype(float)
            exact = (search.vectors[asked] @ vectors.T).astype(np.int64)
            fits = (search.labels[asked, None] == run.column("label").to_numpy()[order]) == search.same_label
            fits &= search.rows[asked, None] != run_rows
            ranked = exact * RUN + (RUN - 1 - np.arange(n))  # a larger number is a better score or, at the same one, id
            for slot in range(shape[1]):
                good = fits & (exact >= floor[asked, slot, None]) & (exact <= search.high[asked, slot, None])
                some = np.flatnonzero(good.any(axis=1))
                if not len(some):
                    continue
                best = np.where(good[some], ranked[some], EMPTY)
                best = np.partition(best, -search.best, axis=1)[:, -search.best:] if n > search.best else best
                at = np.minimum(RUN - 1 - best % RUN, n - 1)
                who = asked[some]
                new = np.concatenate([score[who, slot], np.where(best == EMPTY, EMPTY, best // RUN)], axis=1)
                new_ids = np.concatenate([ids[who, slot], run_ids[at]], axis=1)
                new_rows = np.concatenate([rows[who, slot], run_rows[at]], axis=1)
                first = np.lexsort((new_rows, new_ids, -np.maximum(new, EMPTY + 1)), axis=1)[:, :search.best]
                for kept, found in ((score, new), (ids, new_ids), (rows, new_rows)):
                    kept[who, slot] = np.take_along_axis(found, first, axis=1)
    query, slot, place = np.nonzero(score != EMPTY)
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
        search.rows[query], slot.astype(np.int32), search.ids[query], search.wanted_ids[query, slot],
        search.wanted_scores[query, slot], score[query, slot, place], ids[query, slot, place], rows[query, slot, place])],
        ["query", "slot", "anchor_id", "wanted_id", "wanted_score", "score", "id", "row"])


def find_best(stored: DataFrame, search: Search) -> DataFrame:
    """The best vectors of the whole table for every range of every anchor, with their ``place`` from 0."""
    spark = stored.sparkSession
    held = spark.sparkContext.broadcast(search)
    # Every task answers for all anchors of the block, so there are only as many tasks as can run at once.
    few = stored.coalesce(spark.sparkContext.defaultParallelism)
    found = few.mapInArrow(lambda batches: scan(batches, held.value), _FOUND)
    place = Window.partitionBy("query", "slot").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("place", F.row_number().over(place) - 1).where(F.col("place") < search.best)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, vec_id: str = "vec_id", label: str = "label",
                        embedding: str = "embedding", positives: int = 5, negatives: int = 5, low: int = 80,
                        high: int = 100) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that come close to the positive.

    ``anchors`` is a condition that picks the anchors. Components become
    ``floor(256 * x)`` and scores are inner products of these. Positives are the
    highest-scoring other rows of an anchor's label; negatives have another label
    and score between ``low`` and ``high`` percent of the positive. Equal scores
    are ranked by id. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Rows without an id, label or vector, or with a component that is null or not
    finite, take no part. Vectors may differ in length: missing components count
    as 0. Every row stands for itself, also when ids or vectors repeat. Components
    so large that a score might pass 2 ** 53 stop the job. Other columns are not
    read. An empty table gives no rows.
    """
    value = F.col(embedding)
    good = F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = vectors.where(good & F.col(label).isNotNull() & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), value.cast("array<double>").alias("vector"))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    stored = store_vectors(rows, size)
    asked = stored.where("anchor")
    blocks = -(-asked.count() // BLOCK)
    spark, path = vectors.sparkSession, new_work_dir(vectors.sparkSession, "hard-negatives")
    columns = ["anchor_id", F.col("wanted_id").alias("positive_id"), (F.col("place") + 1).alias("rank"),
               F.col("id").alias("negative_id"), F.col("wanted_score").alias("positive_score"),
               F.col("score").alias("negative_score")]
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).orderBy("row").toArrow()
        if own.num_rows:
            search = read_block(own, positives)
            search = look_for(search, find_best(stored, search).toArrow(), negatives, low, high)
            find_best(stored, search).select(*columns).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
