"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are linked where they differ in few bits. Equal fingerprints count
once. Blocks of bits that agree bring together the fingerprints that can be
linked at all; within such a group the distances to a table of reference
fingerprints (pivots) are compared first: by the triangle inequality two
fingerprints within ``d`` bits have distances to every pivot that differ by at
most ``d``. The pairs left are verified by counting bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.batches import slices, texts_as_bytes, unused_name, with_columns
from tillpoint.llm.graph import connected_components
from tillpoint.llm.groups import tile_groups, tiles
from tillpoint.session import materialize

PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, np.uint64)


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of the shingle hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.diff(ends, prepend=0))[:n].tolist()
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, stops, strict=True)], np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > n, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``fingerprint`` (64 bits as a signed long).

    A-Z count as lower case and ASCII white space separates words. A text with
    fewer words than ``shingle`` is one shingle; one without words, and a null,
    has fingerprint 0. A column that is already called ``fingerprint`` is replaced.
    """
    kept = docs.drop("fingerprint")

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, text):
            prints = [fingerprint(x, shingle) for x in texts_as_bytes(piece.column(text))]
            yield with_columns(piece, fingerprint=pa.array(np.array(prints, np.uint64).view(np.int64)))

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(each, f"{fields}, fingerprint bigint")


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Bit masks of all choices of ``blocks - max_bits`` blocks: two fingerprints that
    differ in at most ``max_bits`` bits agree on one of them at least."""
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(masks, blocks - max_bits)]


def _forest(left: np.ndarray, right: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what linked pairs between ``left`` and ``right`` connect.

    Breadth first: a fingerprint that has been reached leaves the ones still to
    be compared, so a dense group costs little more than its size.
    """
    same = left is right or (len(left) == len(right) and bool((left == right).all()))
    sides = [left, left] if same else [left, right]
    tables = [np.bitwise_count(side[:, None] ^ PIVOTS).astype(np.int8) for side in sides]
    waiting = [np.arange(len(side)) for side in sides]
    links = []
    while len(waiting[0]):
        start, waiting[0] = waiting[0][0], waiting[0][1:]
        if same:
            waiting[1] = waiting[0]
        queue = [(0, start)]
        while queue:
            side, i = queue.pop()
            other = 1 - side
            rest = waiting[other]
            if not len(rest):
                continue
            near = rest[np.abs(tables[other][rest, 0] - tables[side][i, 0]) <= max_bits]
            near = near[(np.abs(tables[other][near] - tables[side][i]) <= max_bits).all(axis=1)]
            near = near[np.bitwise_count(sides[other][near] ^ sides[side][i]) <= max_bits]
            if len(near):
                links += [(int(sides[side][i]), int(sides[other][j])) for j in near]
                waiting[other] = rest[~np.isin(rest, near, assume_unique=True)]
                if same:
                    waiting[0] = waiting[1] = waiting[other]
                queue += [(other, j) for j in near]
    return links


def link_fingerprints(prints: DataFrame, max_bits: int, blocks: int = 7) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has distinct values in ``fingerprint``. Not every linked pair is
    listed, but every two linked fingerprints are connected by the rows returned.
    Large groups are compared in tiles, so no task holds a whole group.
    """
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
        for i, m in enumerate(block_masks(max_bits, blocks))])).alias("key"))

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in tiles(batches):
            part, values = tile.column("part").to_numpy(), tile.column("fingerprint").to_numpy().view(np.uint64)
            sides = [values[part == k] for k in np.unique(part)]
            found = _forest(sides[0], sides[-1], max_bits)
            if found:
                ends = np.array(found, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    members = tile_groups(keyed, "key", "fingerprint").select("tile", "part", "fingerprint")
    return members.mapInArrow(each, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (smallest id of the group) per row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    groups are what links connect. Texts without words share fingerprint 0 and
    are linked like any others. A null id forms groups too but is never their
    smallest id, unless the group has no other.
    """
    rows = materialize(add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle)
                       .drop("text"), "fingerprints")
    # One node per distinct fingerprint; its smallest document stands for all equal ones.
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    groups = materialize(connected_components(link_fingerprints(prints.select("fingerprint"), max_bits)), "components")
    placed = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group, with its own columns.

    Rows that repeat an id are kept or dropped together; a null id is kept only
    where its group has no other.
    """
    groups = near_duplicate_groups(docs, shingle, max_bits)
    name = unused_name(docs, "_kept")
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(name)), "left_semi")
