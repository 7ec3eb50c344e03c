"""Passages that repeat, with small changes, in different documents.

Runs of words that two documents share are the seeds; they tell which documents to
compare. Shared runs in the same order in both are chained: a Fenwick tree gives each
run the best chain it can continue, with a cost for the words left out between.
Chains are then aligned word by word.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.batches import slices, texts_as_bytes, with_columns
from tillpoint.llm.groups import tiles
from tillpoint.llm.sieve import build_sieve, passes
from tillpoint.session import discard, materialize

SEED_WORDS = 4     # words of a seed; where one word in five is changed, four in a row are left
RUN_WORDS = 4      # words in a row that two compared texts share, at least
GAP_COST = 0.2     # of a word left out between two runs of a chain, in either document
PART_BYTES = 8 << 20  # of text, whose seeds are compared at a time
NEVER = 65535
_MIX = 0x9E3779B97F4A7C15


def find_seeds(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, word position, hash) of the seeds of each text: every ``SEED_WORDS`` words in a row."""
    words = [t.lower().split() for t in texts]
    n = np.array([len(w) for w in words], np.int64)
    if n.sum() < SEED_WORDS:
        return (np.zeros(0, np.int64),) * 3
    codes = np.fromiter((zlib.crc32(w) for own in words for w in own), np.uint64, int(n.sum())) + np.uint64(1)
    hashes = np.zeros(len(codes) - SEED_WORDS + 1, np.uint64)
    for i in range(SEED_WORDS):
        hashes = hashes * np.uint64(_MIX) + codes[i : i + len(hashes)]
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(_MIX)
    text = np.repeat(np.arange(len(n)), n)
    at = np.flatnonzero(text[: len(hashes)] == text[SEED_WORDS - 1 :])
    return text[at], at - (np.cumsum(n) - n)[text[at]], hashes[at].view(np.int64)


def common_runs(a: list[bytes], b: list[bytes], places: dict[tuple[bytes, ...], int]) -> list[tuple[int, int, int]]:
    """(start, other start, length) of the runs of words that stand in both texts; ``places`` is from ``first_places``."""
    runs, i = set(), 0
    while i + RUN_WORDS <= len(a):
        k = places.get(tuple(a[i : i + RUN_WORDS]))
        if k is None:
            i += 1
            continue
        start, end = i, i + RUN_WORDS
        while start and k and a[start - 1] == b[k - 1]:
            start, k = start - 1, k - 1
        while end < len(a) and k + end - start < len(b) and a[end] == b[k + end - start]:
            end += 1
        runs.add((start, k, end - start))
        i = end - RUN_WORDS + 1
    return sorted(runs)


def first_places(words: list[bytes]) -> dict[tuple[bytes, ...], int]:
    """Where each ``RUN_WORDS`` words in a row stand first."""
    runs = list(zip(*(words[i:] for i in range(RUN_WORDS)), strict=False))
    return dict(zip(reversed(runs), range(len(runs) - 1, -1, -1), strict=True))


def chain_runs(runs: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Split shared runs, in order, into chains that rise in both texts, best first."""
    rank = {p: i + 1 for i, p in enumerate(sorted({b for _, b, _ in runs}))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rank) + 1)  # best (score, run) up to a rank
    score, before = [0.0] * len(runs), [-1] * len(runs)
    for j, (a, b, n) in enumerate(runs):
        best, i = (0.0, -1), rank[b] - 1
        while i:
            best = max(best, tree[i])
            i &= i - 1
        gain = best[0] - GAP_COST * (a + b)
        score[j], before[j] = (n + gain, best[1]) if best[1] >= 0 and gain > 0 else (n, -1)
        entry, i = (score[j] + GAP_COST * (a + b + 2 * n), j), rank[b]
        while i < len(tree):
            tree[i] = max(tree[i], entry)
            i += i & -i
    chains, used = [], [False] * len(runs)
    for j in sorted(range(len(runs)), key=lambda j: (-score[j], j)):
        chain = []
        while j >= 0 and not used[j]:
            used[j] = True
            chain.append(runs[j])
            j = before[j]
        if chain:
            chains.append(chain[::-1])
    return chains


def common_words(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence of two word lists, by bit-parallel rows."""
    same = 0
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    a, b = a[same:], b[same:]
    places: dict[bytes, int] = {}
    for i, w in enumerate(a):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for w in b:
        hit = row & places.get(w, 0)
        if hit:
            row = (row + hit | row - hit) & full
    return same + len(a) - row.bit_count()


def further_ends(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    """For 0, 1, 2 ... common words in order, how far into both lists the nearest ones reach."""
    places: dict[bytes, list[int]] = {}
    for y in range(len(b) - 1, -1, -1):
        places.setdefault(b[y], []).append(y)
    last: list[int] = []  # the first place in b by which so many words are common
    ends = [(0, 0)]
    for x, w in enumerate(a, 1):
        for y in places.get(w, ()):
            n = bisect_left(last, y)
            if n == len(last):
                last.append(y)
                ends.append((x, y + 1))
            else:
                last[n] = y
                ends[n + 1] = min(ends[n + 1], (x, y + 1), key=max)
    return ends


def align_chain(a: list[bytes], b: list[bytes], chain: list[tuple[int, int, int]], min_words: int,
                similarity: float) -> Iterator[tuple[int, int, int, int, float]]:
    """(start, end, other start, other end, similarity) of the passages a chain covers.

    A chain is widened through changed words to further common ones, where that
    makes it long enough or more alike than it has to be. Where it is not
    similar enough as a whole, it is cut at its widest gap and each part is tried.
    """
    parts = [chain]
    while parts:
        part = parts.pop()
        (i, k, _), (j, m, n) = part[0], part[-1]
        j, m = j + n, m + n
        common = common_words(a[i:j], b[k:m])
        before = further_ends(a[max(0, i - min_words) : i][::-1], b[max(0, k - min_words) : k][::-1])
        after = further_ends(a[j : j + min_words], b[m : m + min_words])
        best = None
        if common + len(before) + len(after) - 2 >= similarity * min_words:
            for p, (x, y) in enumerate(before):
                for q, (v, w) in enumerate(after):
                    own, other = j - i + x + v, m - k + y + w
                    size, alike = max(own, other), common + p + q
                    if min(own, other) >= min_words and alike >= similarity * size:
                        best = max(best or (-1.0,), (alike - similarity * size, i - x, j + v, k - y, m + w, alike / size))
        if best:
            yield best[1:]
        elif len(part) > 1 and max(j - i, m - k) >= min_words:
            gaps = [q[0] - p[0] + q[1] - p[1] - 2 * p[2] for p, q in zip(part, part[1:], strict=False)]
            cut = gaps.index(max(gaps)) + 1
            parts += [part[:cut], part[cut:]]


def least_shared(min_words: int, similarity: float) -> int:
    """At how many places of a passage RUN_WORDS words in a row agree at least: each word changed, added or left out ends one run."""
    alike = math.ceil(similarity * min_words)
    return max(1, alike - (RUN_WORDS - 1) * (min_words - alike + 1))


def align_texts(a: list[bytes], b: list[bytes], places: dict[tuple[bytes, ...], int], min_words: int,
                similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Passages of all chains of two texts; one that lies mostly within a better one is the same passage."""
    found: list[tuple[int, int, int, int, float]] = []
    shared = sum(map(places.__contains__, zip(*(a[i:] for i in range(RUN_WORDS)), strict=False)))
    if shared < least_shared(min_words, similarity):
        return found
    for chain in chain_runs(common_runs(a, b, places)):
        for p in align_chain(a, b, chain, min_words, similarity):
            if not any(2 * (min(p[1], q[1]) - max(p[0], q[0])) > p[1] - p[0] and
                       2 * (min(p[3], q[3]) - max(p[2], q[2])) > p[3] - p[2] for q in found):
                found.append(p)
    return found


def _deal(parts: np.ndarray | None, n_parts: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with the values of its rows as bytes; a single row with a null ``tile`` without ``parts``.

    Spark shuffles a few long rows where it would have shuffled millions of short ones.
    """
    if parts is None:
        tile, bounds = pa.array([None], pa.int32()), np.array([0, len(next(iter(columns.values())))])
    else:
        order = np.argsort(parts.astype(np.uint16) if n_parts <= 1 << 16 else parts, kind="stable")
        columns = {name: values[order] for name, values in columns.items()}
        bounds = np.searchsorted(parts[order], np.arange(n_parts + 1))
        tile = pa.array(np.arange(n_parts, dtype=np.int32))
    packed = [pa.Array.from_buffers(pa.binary(), len(tile), [None, pa.py_buffer((bounds * v.itemsize).astype(np.int32)), pa.py_buffer(v.tobytes())])
              for v in columns.values()]
    batch = pa.RecordBatch.from_arrays([tile, *packed], ["tile", *columns])
    return batch.filter(pa.array(np.diff(bounds) > 0))


def _dealt(tile: pa.RecordBatch, **kinds: type) -> list[np.ndarray]:
    """The values that ``_deal`` packed, for all rows of a tile."""
    return [np.frombuffer(b"".join(tile.column(name).to_pylist()), kind) for name, kind in kinds.items()]


def first_holders(key: np.ndarray, node: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose key another text has too, and for each of them the row of the first text that has it.

    Rows that say the same, from copies of a text, count once.
    """
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    order = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    order = order[np.lexsort((at[order], node[order], key[order]))]
    k, n, a = key[order], node[order], at[order]
    new = np.ones(len(order), bool)
    new[1:] = (k[1:] != k[:-1]) | (n[1:] != n[:-1]) | (a[1:] != a[:-1])
    order, k, n = order[new], k[new], n[new]
    starts = np.flatnonzero(np.append(True, k[1:] != k[:-1])[: len(k)])
    sizes = np.diff(np.append(starts, len(k)))
    several = np.repeat(n[starts] != n[starts + sizes - 1], sizes)
    return order[several], order[np.repeat(starts, sizes)][several]


def _spans(node: np.ndarray, at: np.ndarray, other: np.ndarray, other_at: np.ndarray) -> pa.RecordBatch:
    """For each two texts the first and last of the places where they meet."""
    order = np.lexsort((other, node))
    node, at, other, other_at = (x[order] for x in (node, at, other, other_at))
    starts = np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (other[1:] != other[:-1]))[: len(node)])
    ends = [f.reduceat(x, starts) if len(starts) else x for x in (at, other_at) for f in (np.minimum, np.maximum)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (node[starts], other[starts], *ends)],
                                      ["node", "other", "low", "high", "other_low", "other_high"])


def _rank(node: np.ndarray) -> np.ndarray:
    """Where texts stand among all, in 15 bits."""
    return ((node >> 49) + (1 << 14)).astype(np.uint16)


def least_rank(node: np.ndarray, at: np.ndarray, first: np.ndarray, least: int, width: int) -> np.ndarray:
    """For each seed the lowest rank of a text that can have ``least`` seeds within ``width`` words of it; ``NEVER`` if none can.

    Rows are in the order of texts and places. ``first`` is the first text with a
    seed, so a text has none of the seeds whose first text comes after it.
    """
    if least > 2 * width + 1:
        return np.full(len(node), NEVER, np.uint16)
    ranks, out = _rank(first), np.zeros(len(node), np.uint16)
    for own in np.array_split(np.arange(len(node)), len(node) // 16384 + 1):
        around = np.full((len(own), 2 * width + 1), NEVER, np.uint16)
        for away in range(-width, width + 1):
            near = np.clip(own + away, 0, len(node) - 1)
            inside = (node[near] == node[own]) & (np.abs(at[near] - at[own]) <= width) & (near == own + away)
            around[inside, away + width] = ranks[near[inside]]
        around.partition(least - 1, axis=1)
        out[own] = around[:, least - 1]
    return out


def _candidates(docs: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """Pairs ``node``, ``other`` of texts to compare, and between which words their common seeds stand.

    Two seeds that fit into one passage lead to the first text that has both. So a
    passage in n texts makes about n - 1 pairs, not n * n, and a text with only a
    piece of it does not stand in for those that have more. Texts that cannot share
    as many seeds thereabouts as a passage has are no pair; a phrase in common is not enough.
    """
    reach, least = min_words - SEED_WORDS, least_shared(min_words, similarity)
    texts = docs.select("node", "text")
    # The number of parts follows the text, so that a part always fits into a task.
    n_parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1

    def deal(hashes: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        hashes = hashes.view(np.uint64)
        return _deal(((hashes >> np.uint64(32)) % np.uint64(n_parts)).astype(np.int32), n_parts,
                     key=hashes.astype(np.uint32), **columns)

    def seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for piece in slices(batches, "text", 2 << 20):
            nodes = piece.column("node").to_numpy()
            fresh = [i for i, x in enumerate(nodes.tolist()) if x not in seen and not seen.add(x)]
            text, at, value = find_seeds(texts_as_bytes(piece.column("text").take(pa.array(fresh, pa.int64()))))
            if len(at):
                # Two halves, as the upper one is nearly always zero and takes no room when compressed.
                yield deal(value, node=nodes[fresh][text], at=at.astype(np.uint16), at_high=(at >> 16).astype(np.uint16))

    def share(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Seeds that stand in several texts, with the first of these, dealt out by text."""
        for tile in tiles(batches):
            key, node, at, high = _dealt(tile, key=np.uint32, node=np.int64, at=np.uint16, at_high=np.uint16)
            at = high.astype(np.int32) << 16 | at
            own, first = first_holders(key, node, at)
            again = np.append(False, (key[own[1:]] == key[own[:-1]]) & (node[own[1:]] == node[own[:-1]]))[: len(own)]
            order = np.lexsort((at[own], node[own]))
            own, first, again = own[order], first[order], again[order]
            if len(own):
                yield _deal((node[own].view(np.uint64) % np.uint64(n_parts)).astype(np.int32), n_parts, key=key[own], node=node[own],
                            at=at[own], other=node[first], other_at=at[first], again=again)

    def couples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs with the first text that has two seeds as near each other, where the seeds tell it; or else a key of both seeds."""
        for tile in tiles(batches):
            rows = _dealt(tile, key=np.uint32, node=np.int64, at=np.int32, other=np.int64, other_at=np.int32, again=np.bool_)
            order = np.lexsort((rows[2], rows[1]))
            rows = [x[order] for x in rows]
            new = np.append(True, rows[1][1:] != rows[1][:-1])[: len(order)]
            starts = np.flatnonzero(new)
            cuts = [*starts[np.flatnonzero(np.diff(starts >> 15, prepend=-1))].tolist(), len(order)]
            for begin, end in zip(cuts, cuts[1:], strict=False):
                seed, node, at, other, other_at, again = (x[begin:end] for x in rows)
                rank = least_rank(node, at, other, least, min_words)
                # A seed that repeats within a text counts at its first place.
                kept = ~again & (rank < NEVER)
                seed, node, at, other, other_at, rank = (x[kept] for x in (seed, node, at, other, other_at, rank))
                nothing = np.zeros(0, np.int64)
                known, first, second = [nothing], [nothing], [nothing]
                for ahead in range(1, len(at)):
                    near = np.flatnonzero((node[ahead:] == node[:-ahead]) & (at[ahead:] - at[:-ahead] <= reach))
                    if not len(near):
                        break
                    apart = other_at[near + ahead] - other_at[near]
                    told = (other[near + ahead] == other[near]) & (apart > 0) & (apart <= reach)
                    known += [near[told], near[told] + ahead]
                    first.append(near[~told])
                    second.append(near[~told] + ahead)
                places = np.unique(np.concatenate(known))
                places = places[(other[places] != node[places]) & (_rank(other[places]) >= rank[places])]
                if len(places):
                    yield with_columns(_deal(None, 1, node=node[places], at=at[places], other=other[places], other_at=other_at[places]),
                                       key=pa.nulls(1, pa.binary()), rank=pa.nulls(1, pa.binary())).select(columns)
                i, k = np.concatenate(first), np.concatenate(second)
                order = np.argsort(i, kind="stable")  # rows of a text follow each other, which compresses well
                i, k = i[order], k[order]
                if len(i):
                    key = (seed[i].astype(np.uint64) * np.uint64(_MIX) + seed[k]) * np.uint64(_MIX)
                    batch = deal(key ^ key >> np.uint64(29), node=node[i], at=at[i], rank=np.maximum(rank[i], rank[k]))
                    nulls = pa.nulls(batch.num_rows, pa.binary())
                    yield with_columns(batch, other=nulls, other_at=nulls).select(columns)

    def known_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield _spans(*_dealt(batch.slice(i, 1), node=np.int64, at=np.int32, other=np.int64, other_at=np.int32))

    def met_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in tiles(batches):
            key, node, at, rank = _dealt(tile, key=np.uint32, node=np.int64, at=np.int32, rank=np.uint16)
            own, first = first_holders(key, node, at)
            far = (node[own] != node[first]) & (_rank(node[first]) >= rank[own])
            own, first = own[far], first[far]
            yield _spans(node[own], at[own], node[first], at[first])

    def by_tile(rows: DataFrame) -> DataFrame:
        return rows.repartition(n_parts, "tile").sortWithinPartitions("tile")

    columns = ["tile", "key", "node", "at", "other", "other_at", "rank"]
    held = "tile int, key binary, node binary, at binary"
    halves = f"{held}, at_high binary"
    both = f"{held}, other binary, other_at binary"
    spans = "node bigint, other bigint, low int, high int, other_low int, other_high int"
    shared = by_tile(texts.mapInArrow(seeds, halves)).mapInArrow(share, f"{both}, again binary")
    keyed = materialize(by_tile(shared).mapInArrow(couples, f"{both}, rank binary"), "seed-couples")
    met = by_tile(keyed.where("tile is not null").select("tile", "key", "node", "at", "rank")).mapInArrow(met_spans, spans)
    told = keyed.where("tile is null").select("node", "at", "other", "other_at").mapInArrow(known_spans, spans)
    pairs = told.unionByName(met).groupBy("node", "other").agg(
        F.min("low").alias("low"), (F.max("high") + min_words).alias("high"),
        F.min("other_low").alias("other_low"), (F.max("other_high") + min_words).alias("other_high"))
    pairs = materialize(pairs, "text-pairs")
    discard(keyed)
    return pairs


def _align_pairs(pairs: DataFrame, texts: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """Passages of pairs of texts, compared in and around the words that each pair names.

    ``cut`` tells that a passage may go on beyond the words compared.
    """
    margin = 2 * min_words

    def part(words: list[bytes], low: int, high: int) -> tuple[list[bytes], int, bool]:
        low = max(0, low - margin)
        return words[low : high + margin], low, high + margin < len(words)

    def shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, []
        for piece in slices(batches, "text"):
            parts = []
            for node, text, low, high in zip(piece.column("node").to_pylist(), texts_as_bytes(piece.column("text")),
                                             piece.column("low").to_pylist(), piece.column("high").to_pylist(), strict=True):
                if node != last:
                    last, own = node, text.lower().split()
                parts.append(part(own, low, high))
            words, low, more = zip(*parts, strict=True)
            kept = [piece.column(c) for c in ("node", "other", "other_low", "other_high")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array([b" ".join(w) for w in words], pa.binary()), pa.array(low, pa.int32()), pa.array(more, pa.bool_())],
                ["node", "other", "other_low", "other_high", "words", "low", "more"])

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            out, last, places = [], None, {}
            for r, text in zip(piece.drop_columns(["text"]).to_pylist(), texts_as_bytes(piece.column("text")), strict=True):
                now = r["other"], r["other_low"], r["other_high"]
                if now != last:
                    last = now
                    b, other_low, other_more = part(text.lower().split(), *now[1:])
                    places = first_places(b)
                a, low = r["words"].split(), r["low"]
                for start, end, other_start, other_end, alike in align_texts(a, b, places, min_words, similarity):
                    cut = ((low > 0 and start < min_words) or (r["more"] and len(a) - end < min_words) or
                           (other_low > 0 and other_start < min_words) or (other_more and len(b) - other_end < min_words))
                    out.append((r["node"], r["other"], start + low, end + low, other_start + other_low, other_end + other_low, alike, cut))
            columns = list(zip(*out, strict=True)) or [()] * 8
            kinds = [pa.int64(), pa.int64(), *[pa.int32()] * 4, pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["node", "other", "start", "end", "other_start", "other_end", "similarity", "cut"])

    short = pairs.join(texts, "node").mapInArrow(
        shorten, "node bigint, other bigint, other_low int, other_high int, words binary, low int, more boolean")
    both = short.join(texts.select(F.col("node").alias("other"), "text"), "other")
    return both.mapInArrow(align, "node bigint, other bigint, start int, end int, other_start int, other_end int, similarity double, cut boolean")


def _both(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("node", "other")).alias("node")).distinct()


def _texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Texts without most of those that ``nodes`` does not name, left out before they are shuffled."""
    shared = texts.sparkSession.sparkContext.broadcast(build_sieve(nodes, "node"))

    def wanted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(shared.value, batch.column("node").to_numpy().view(np.uint64))))

    return texts.mapInArrow(wanted, "node bigint, text string")


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that stand in two documents.

    A row gives a document, where its passage starts and ends (in words), the
    same for another document, and how alike they are: common words in order,
    of the longer of the two. Documents with equal texts are each paired with the
    one of the smallest id, which stands for them in all other pairs. A-Z count
    as lower case. Null, empty and short texts have no passages; rows without an
    id are left out.
    """
    rows = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("node"))
    pairs = _candidates(rows, min_words, similarity)
    texts = materialize(_texts_of(_both(pairs), rows.select("node", "text")).dropDuplicates(["node"]), "texts")

    near = materialize(_align_pairs(pairs, texts, min_words, similarity), "passages")
    # Few passages go on beyond the words sent. Their texts are compared once more, as a whole.
    longer = materialize(near.where("cut").select("node", "other").distinct(), "long-pairs")
    everything = {"low": F.lit(0), "other_low": F.lit(0), "high": F.lit(1 << 30), "other_high": F.lit(1 << 30)}
    found = near.join(longer, ["node", "other"], "left_anti").unionByName(
        _align_pairs(longer.withColumns(everything), _texts_of(_both(longer), texts), min_words, similarity)).drop("cut")
    own = materialize(rows.select("doc_id", "node").distinct(), "text-ids")
    first = own.groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    # Only texts with copies need their number of words.
    copied = materialize(first.where("copies > 1"), "copied-texts")
    length = F.regexp_count("text", F.lit("[^ \\t\\n\\x0B\\f\\r]+"))
    sizes = _texts_of(copied, rows.select("node", "text")).groupBy("node").agg(F.max(length).alias("n"))
    names = first.select("node", F.col("first").alias("doc_id"))
    passages = found.distinct().join(names, "node").join(
        names.select(F.col("node").alias("other"), F.col("doc_id").alias("other_id")), "other")
    place = ["start", "end", "other_start", "other_end", "similarity"]
    copies = own.join(copied, "node").join(sizes.where(F.col("n") >= min_words), "node").where(F.col("doc_id") != F.col("first"))
    copies = copies.select("doc_id", F.col("first").alias("other_id"), F.lit(0).alias("start"), F.col("n").alias("end"),
                           F.lit(0).alias("other_start"), F.col("n").alias("other_end"), F.lit(1.0).alias("similarity"))
    return passages.select("doc_id", "other_id", *place).union(copies)
