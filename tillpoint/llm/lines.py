"""Near-duplicate lines across a corpus, by a segment-partition edit join.

A line that is ``d`` edits away from another, and cut into ``d + 1`` segments,
keeps one of them whole. So the segments of every line are indexed by line
length and place, and every line looks up its own substrings where, for lines of
that length, such a segment can have moved. Lines that meet are screened by
their letter counts and verified with a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.batches import slices, unused_name
from tillpoint.llm.graph import connected_components
from tillpoint.llm.groups import tile_groups, tiles
from tillpoint.llm.sieve import build_sieve, passes
from tillpoint.session import discard, materialize

CHARS_PER_EDIT = 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def within(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions and replacements turn ``a`` into ``b``.

    Bit ``d + edits`` of ``reach[e]`` tells whether ``e`` edits lead to a place in
    ``b`` that is ``d`` characters ahead of the place in ``a``.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    low, high = 0, min(len(a), len(b))
    while low < high and a[low] == b[low]:
        low += 1
    a, b = a[low:], b[low:]
    width = (1 << (2 * edits + 1)) - 1
    reach = [((1 << (e + 1)) - 1) << edits & width for e in range(edits + 1)]
    for i, c in enumerate(a):
        same = 0
        for j in range(max(0, i - edits), min(len(b), i + edits + 1)):
            if b[j] == c:
                same |= 1 << (j - i + edits)
        before = 0
        for e in range(edits + 1):
            now = reach[e] & same
            if e:
                now |= before | before >> 1 | reach[e - 1] << 1
            before, reach[e] = reach[e], now & width
        if not any(reach):
            return False
    return bool(reach[edits] >> (len(b) - len(a) + edits) & 1)


def allowed_edits(length, most: int):
    """Edits up to which lines count as the same: one for every CHARS_PER_EDIT characters."""
    return np.minimum(length // CHARS_PER_EDIT, most)


def segment_keys(lines: list[str], most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(line number, key) of every indexed segment and looked-up substring, and letter counts.

    Two lines within their allowed edits (those of the shorter one) share a key.
    """
    length = np.array([len(x) for x in lines], np.int64)
    start = np.cumsum(length) - length
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    powers = np.ones(len(codes) + 1, np.uint64)
    powers[1:] = np.uint64(_BASE)
    back = np.ones(len(codes) + 1, np.uint64)
    back[1:] = np.uint64(_INVERSE)
    np.cumprod(powers, out=powers)
    np.cumprod(back, out=back)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * back[:-1])])
    rows, keys = [], []
    for shift in range(most + 1):  # how much longer the line is than the one it looks for
        other = length - shift
        edits = allowed_edits(np.maximum(other, 0), most)
        for i in range(most + 1):
            first, last = i * other // (edits + 1), (i + 1) * other // (edits + 1)
            for move in range(-most, most + 1):
                low = np.maximum(-i, shift - (edits - i))
                high = np.minimum(i, shift + (edits - i))
                # With no shift and no move the substring is the line's own indexed segment.
                fits = (edits > 0) & (shift <= edits) & (i <= edits) & (
                    ((low <= move) & (move <= high)) | (shift == 0 and move == 0))
                fits &= (first + move >= 0) & (last + move <= length)
                at = np.flatnonzero(fits)
                a, b = start[at] + first[at] + move, start[at] + last[at] + move
                value = (sums[b] - sums[a]) * powers[a]
                place = (other[at] * 8 + i).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
                value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) ^ place
                rows.append(at)
                keys.append(value)
    line = np.repeat(np.arange(len(lines)), length)
    letters = np.bincount(line * 16 + codes % 16, minlength=16 * len(lines)).reshape(-1, 16)
    packed = ((letters % 16).astype(np.uint64) << (4 * np.arange(16, dtype=np.uint64))).sum(axis=1, dtype=np.uint64)
    return np.concatenate(rows), np.concatenate(keys), packed


def _alike(letters: np.ndarray, edits: int) -> np.ndarray:
    """Lines that some other line equals but for ``edits`` edits, going by letter counts."""
    counts = (letters[:, None] >> (4 * np.arange(16, dtype=np.uint64)) & np.uint64(15)).astype(np.uint8)
    found = np.zeros(len(letters), bool)
    for a in range(0, len(letters), 64):
        apart = counts[a : a + 64, None] - counts[None] & 15
        near = np.minimum(apart, 16 - apart).sum(axis=2, dtype=np.int16) <= 2 * edits
        near[np.arange(len(near)), np.arange(a, a + len(near))] = False
        found[a : a + 64] = near.any(axis=1)
    return found


def _connect(ids: list[int], texts: list[str], most: int) -> Iterator[tuple[int, int]]:
    """Links that connect all lines of a tile that verified pairs connect; what is reached is not compared again."""
    waiting = list(range(len(ids)))
    while waiting:
        queue = [waiting.pop()]
        while queue:
            i = queue.pop()
            rest = []
            for j in waiting:
                edits = int(allowed_edits(min(len(texts[i]), len(texts[j])), most))
                if within(texts[i], texts[j], edits):
                    yield ids[i], ids[j]
                    queue.append(j)
                else:
                    rest.append(j)
            waiting = rest


def link_lines(lines: DataFrame, most: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all near-equal lines; ``lines`` has distinct ``id`` and ``line``."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "line", 2 << 20):
            yield pa.RecordBatch.from_arrays([pa.array(segment_keys(piece.column("line").to_pylist(), most)[1].view(np.int64))], ["key"])

    # Most segments stand in one line only. They are counted first, by their keys alone, and
    # only those that may stand in two are sent out with their lines.
    counted = lines.select("line").mapInArrow(keys, "key bigint").groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    counted = materialize(counted.select("key"), "shared-segments")
    shared = lines.sparkSession.sparkContext.broadcast(build_sieve(counted, "key"))
    discard(counted)

    def shared_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "line", 2 << 20):
            at, key, letters = segment_keys(piece.column("line").to_pylist(), most)
            often = passes(shared.value, key)
            at, key = at[often], key[often]
            ids = piece.column("id").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(ids[at]), pa.array(letters[at].view(np.int64))], ["key", "id", "letters"])

    def screen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in tiles(batches):
            ids, first = np.unique(tile.column("id").to_numpy(), return_index=True)
            if len(ids) > 1:
                near = _alike(tile.column("letters").to_numpy()[first].view(np.uint64), most)
                if near.any():
                    yield pa.RecordBatch.from_arrays([tile.column("key").take(pa.array(first[near])), pa.array(ids[near])], ["key", "id"])

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in tiles(batches):
            links = list(_connect(tile.column("id").to_pylist(), tile.column("line").to_pylist(), most))
            if links:
                a, b = zip(*links, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    keyed = materialize(lines.select("id", "line").mapInArrow(shared_keys, "key bigint, id bigint, letters bigint"), "segments")
    near = tile_groups(keyed, "key", "id").select("tile", "key", "id", "letters").mapInArrow(screen, "key bigint, id bigint")
    near = materialize(near.distinct(), "near-lines")
    discard(keyed)
    texts = near.join(lines.select("id", "line"), "id")
    return tile_groups(texts, "key", "id").select("tile", "id", "line").mapInArrow(verify, "a bigint, b bigint")


def find_repeated_lines(docs: DataFrame, most: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``repeated``: numbers (from 1) of its lines that stand elsewhere before.

    Lines are equal if few edits turn one into the other (see ``allowed_edits``),
    directly or through further lines. The first occurrence, by document id and
    line number, is not listed. Blank lines never count. Documents without
    repeated lines are left out.
    """
    broken = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.col(text), "\n")).alias("number", "line"))
    broken = broken.where(F.btrim("line", F.lit(" \t\x0b\f\r")) != "")
    places = materialize(broken.select("doc_id", (F.col("number") + 1).alias("number"), F.xxhash64("line").alias("id")), "line-places")
    lines = materialize(broken.groupBy(F.xxhash64("line").alias("id")).agg(F.any_value("line").alias("line")), "lines")
    links = materialize(link_lines(lines, most), "line-links")
    discard(lines)
    classes = connected_components(links)
    own = places.groupBy("id").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("n"))
    own = materialize(own.join(classes, F.col("id") == F.col("node"), "left").select(
        "id", "first", "n", F.coalesce("component", "id").alias("class")), "line-classes")
    whole = own.groupBy("class").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1").drop("n")
    repeated = materialize(own.join(whole, "class").select("id", "kept"), "repeated-lines")
    extra = places.join(repeated, "id").where(~F.struct("doc_id", "number").eqNullSafe(F.col("kept")))
    return extra.groupBy("doc_id").agg(F.sort_array(F.collect_list("number")).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, most: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without lines that stand elsewhere before, and ``n_dropped``, how many those were.

    A document all of whose lines stand elsewhere has nothing of its own and is
    left out. Null and blank texts stay as they are. Rows that repeat an id are
    taken for one document and lose the same lines. A column that is already
    called ``n_dropped`` is replaced.
    """
    kept = docs.drop("n_dropped")
    own, repeated, parts = (unused_name(kept, name) for name in ("_id", "_repeated", "_lines"))
    found = find_repeated_lines(kept, most, doc_id, text).select(F.col("doc_id").alias(own), F.col("repeated").alias(repeated))
    rows = kept.join(found, F.col(doc_id).eqNullSafe(F.col(own)), "left")
    rows = rows.withColumns({parts: F.split(F.col(text), "\n"), "n_dropped": F.coalesce(F.size(repeated), F.lit(0))})
    rest = F.array_except(F.sequence(F.lit(1), F.size(parts)), F.col(repeated))
    left = F.array_join(F.transform(rest, lambda i: F.element_at(parts, i)), "\n")
    rows = rows.withColumn(text, F.when(F.col("n_dropped") > 0, left).otherwise(F.col(text)))
    rows = rows.where((F.col("n_dropped") == 0) | (F.btrim(text, F.lit(" \t\n\x0b\f\r")) != ""))
    return rows.select(*(F.col(f"`{c}`") for c in kept.columns), "n_dropped")
