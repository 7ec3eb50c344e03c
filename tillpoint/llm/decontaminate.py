"""Benchmark decontamination with suffix arrays over the training text.

The training text is cut into shards (runs of documents that fit a task's
memory). Each shard gets a suffix array over word positions; every suffix of
every benchmark item is looked up in it by binary search. That gives, per
document, the words inside any verbatim occurrence of a benchmark window, the
items concerned, and the longest verbatim match with its location.

The benchmark is the stated query set: it is read in blocks of bounded size,
and each block visits all training text. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.batches import slices, texts_as_bytes, unused_name, with_columns

# Word characters are 0-9, a-z and everything outside ASCII, after lower-casing A-Z.
_FOLD = bytes(
    c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)
)
BLOCK_BYTES = 8 << 20
SCREEN_SIZE = 1 << 20
NO_ID = -(1 << 63)  # stands for the id of items that have none

MATCH_TYPE = ("struct<n_words:bigint,hits:array<struct<start:int,end:int>>,items:array<bigint>,"
              "longest:struct<item_id:bigint,item_start:int,start:int,n_words:int>>")


def fold_words(text: bytes) -> list[bytes]:
    """Lower-cased words of a text in UTF-8."""
    return text.translate(_FOLD).split()


@dataclass
class BenchmarkBlock:
    """Benchmark suffixes as fixed-length keys of word numbers."""

    vocabulary: dict[bytes, int]
    items: np.ndarray          # item id of every suffix
    offsets: np.ndarray        # where the suffix starts in its item
    suffixes: np.ndarray       # (suffix, depth) word numbers, 0 beyond the item's end
    is_window: np.ndarray      # the suffix begins with a whole window
    window_length: np.ndarray  # words of that window
    screens: list[np.ndarray]  # word pairs that windows have at offsets 0, 2 and so on, as hash tables


def build_block(rows: list[tuple[int, bytes]], window: int) -> BenchmarkBlock | None:
    """Number the words of some benchmark items and lay out all their suffixes."""
    vocabulary: dict[bytes, int] = {}
    numbered = []
    for item, text in rows:
        words = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in fold_words(text)]
        if words:
            numbered.append((item, words))
    if not numbered:
        return None
    depth = max(window, 32)
    ids, offsets, keys, is_window, lengths = [], [], [], [], []
    for item, words in numbered:
        padded = np.array(words + [0] * depth, np.uint32)
        n, own = len(words), min(window, len(words))
        ids.append(np.full(n, item, np.int64))
        offsets.append(np.arange(n, dtype=np.int32))
        keys.append(np.lib.stride_tricks.sliding_window_view(padded, depth)[:n])
        is_window.append(np.arange(n) + own <= n)
        lengths.append(np.full(n, own, np.int32))
    suffixes, lengths = np.concatenate(keys), np.concatenate(lengths)
    whole = np.concatenate(is_window)
    screens = []
    for offset in range(0, int(lengths.min()) - 1, 2):
        table = np.zeros(SCREEN_SIZE, bool)
        table[_pair_slot(suffixes[whole, offset], suffixes[whole, offset + 1])] = True
        screens.append(table)
    return BenchmarkBlock(vocabulary, np.concatenate(ids), np.concatenate(offsets), suffixes, whole, lengths, screens)


def _pair_slot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * np.uint32(2654435761) ^ second * np.uint32(40503)) % np.uint32(SCREEN_SIZE)


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    wide = np.ascontiguousarray(rows.astype(">u4"))
    return wide.view(f"S{4 * wide.shape[1]}").ravel()


def search_shard(words: np.ndarray, starts: np.ndarray, block: BenchmarkBlock, window: int) -> dict[str, np.ndarray]:
    """Look up all benchmark suffixes in the suffix array of one shard.

    ``words`` holds the word numbers of all documents of the shard, each
    document followed by a 0; ``starts`` their first positions.
    """
    depth = block.suffixes.shape[1]
    padded = np.concatenate([words, np.zeros(depth, np.uint32)])
    # Training suffixes that cannot begin with a window stay out of the array: their first
    # word, or a pair of words further on, stands in no window at that place.
    positions = np.flatnonzero(words)
    for k, table in enumerate(block.screens):
        positions = positions[table[_pair_slot(padded[positions + 2 * k], padded[positions + 2 * k + 1])]]
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[positions]
    # Nothing after a document's end belongs to the suffix.
    keys = np.where(np.logical_or.accumulate(keys == 0, axis=1), np.uint32(0), keys)
    keys = _sortable(keys)
    order = np.argsort(keys, kind="stable")
    array, keys = positions[order], keys[order]

    found: dict[str, np.ndarray] = {}
    # Every distinct window: the range of training suffixes that begin with it.
    rows = np.flatnonzero(block.is_window)
    prefix = np.where(np.arange(depth) < block.window_length[rows, None], block.suffixes[rows], np.uint32(0))
    low_keys, which = np.unique(_sortable(prefix), return_inverse=True)
    sample = np.zeros(len(low_keys), np.int64)
    sample[which] = np.arange(len(rows))
    lengths = block.window_length[rows[sample]]
    above = np.where(np.arange(depth) < lengths[:, None], prefix[sample], np.uint32(0xFFFFFFFF))
    low, high = np.searchsorted(keys, low_keys), np.searchsorted(keys, _sortable(above), "right")
    count = high - low
    at = array[np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]
    found["at"], found["length"] = at, np.repeat(lengths, count)
    # Items of each window, once per document that has it.
    doc = np.searchsorted(starts, at, "right") - 1
    seen = np.unique(np.stack([np.repeat(np.arange(len(low_keys)), count), doc]), axis=1)
    owner = np.unique(np.stack([which.ravel(), block.items[rows]]), axis=1)
    left, right = np.searchsorted(owner[0], seen[0]), np.searchsorted(owner[0], seen[0], "right")
    many = right - left
    item = owner[1][np.repeat(left, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
    found["doc_item"] = np.unique(np.stack([np.repeat(seen[1], many), item]), axis=1)
    if len(at):
        suffix = np.repeat(rows[sample], count)
        found["best"] = _longest(words, starts, at, suffix, found["length"], block)
    return found


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    place = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return among[place] == values


def _longest(words, starts, at, suffix, length, block) -> np.ndarray:
    """Columns (document, words matched, suffix, position): the longest match of each document.

    Occurrences that continue the one before, in text and item alike, belong to
    the same match; the first of each is followed to the right as far as the
    words agree.
    """
    packed = np.sort(suffix.astype(np.uint64) << np.uint64(32) | at.astype(np.uint64))
    before = (suffix.astype(np.uint64) << np.uint64(32) | at.astype(np.uint64)) - np.uint64((1 << 32) + 1)
    first = ~_member(before, packed) | (suffix == 0) | (at == 0)
    suffix, at, n = suffix[first], at[first], length[first].astype(np.int64)
    text, bench = np.append(words, np.uint32(0)), np.append(block.suffixes[:, 0], np.uint32(0))
    last = np.flatnonzero(np.append(block.offsets[1:] == 0, True))
    end = last[np.searchsorted(last, suffix)] + 1
    going = np.arange(len(suffix))
    while len(going):
        a, b = suffix[going] + n[going], at[going] + n[going]
        going = going[(a < end[going]) & (text[np.minimum(b, len(words))] == bench[a])]
        n[going] += 1
    rows = np.stack([np.searchsorted(starts, at, "right") - 1, n, suffix, at])
    rows = rows[:, np.lexsort((rows[3], rows[2], -rows[1], rows[0]))]
    return rows[:, np.diff(rows[0], prepend=-1) > 0]


def match_batch(batch: pa.RecordBatch, block: BenchmarkBlock | None, text: str, window: int) -> pa.Array:
    """What each document of a batch shares with a benchmark block, as MATCH_TYPE."""
    number = block.vocabulary.get if block else None
    counts, parts = [], []
    for raw in texts_as_bytes(batch.column(text)):
        own = fold_words(raw)
        counts.append(len(own))
        if block:
            parts.append(np.fromiter(map(number, own, repeat(0)), np.uint32, len(own)))
            parts.append(np.zeros(1, np.uint32))
    n = np.array(counts, np.int64)
    starts = np.cumsum(n + 1) - n - 1
    hits: dict[int, list] = {}
    items: dict[int, list] = {}
    longest: dict[int, dict] = {}
    if block:
        found = search_shard(np.concatenate(parts), starts, block, window)
        if len(found["at"]):
            edge = np.zeros(int(n.sum()) + len(n) + 1, np.int32)
            np.add.at(edge, found["at"], 1)
            np.add.at(edge, found["at"] + found["length"], -1)
            inside = np.diff((np.cumsum(edge) > 0).astype(np.int8), prepend=0, append=0)
            for a, b in zip(np.flatnonzero(inside == 1), np.flatnonzero(inside == -1), strict=True):
                d = int(np.searchsorted(starts, a, "right")) - 1
                hits.setdefault(d, []).append({"start": int(a - starts[d]), "end": int(b - starts[d])})
            for d, item in found["doc_item"].T.tolist():
                items.setdefault(d, []).append(None if item == NO_ID else item)
            for d, length, suffix, position in found["best"].T.tolist():
                item = int(block.items[suffix])
                longest[d] = {"item_id": None if item == NO_ID else item, "item_start": int(block.offsets[suffix]),
                              "start": int(position - starts[d]), "n_words": length}
    rows = [{"n_words": c, "hits": hits.get(i, []), "items": items.get(i, []), "longest": longest.get(i)}
            for i, c in enumerate(counts)]
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    best = pa.struct([("item_id", pa.int64()), ("item_start", pa.int32()), ("start", pa.int32()), ("n_words", pa.int32())])
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(span)),
                                     ("items", pa.list_(pa.int64())), ("longest", best)]))


def _blocks(benchmark: DataFrame, item_id: str, text: str, window: int, block_bytes: int) -> Iterator[BenchmarkBlock | None]:
    """The benchmark in blocks of about ``block_bytes`` of text, whatever its size."""
    items = benchmark.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(item_id).cast("long"), F.lit(NO_ID)).alias("item"), F.col(text).cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-total // block_bytes))
    for i in range(n):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i)
        yield build_block(sorted((r.item, bytes(r.text)) for r in part.toLocalIterator()), window)


def match_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                    item_id: str = "item_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All columns of ``docs`` plus ``matches``: one MATCH_TYPE element per benchmark block.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window, an item without words none. Null and empty texts have no words and
    match nothing; an empty benchmark matches nothing. Repeated documents and
    items are each judged by themselves; items without an id are searched for too
    and reported together under a null id. A column of ``docs`` that is already
    called ``matches`` is replaced.
    """
    spark = docs.sparkSession
    kept = docs.drop("matches")
    new = unused_name(docs, "_new")
    out = kept.withColumn("matches", F.array().cast(f"array<{MATCH_TYPE}>"))
    for block in _blocks(benchmark, item_id, text, window, block_bytes):
        shared = spark.sparkContext.broadcast(block)

        def search(batches, shared=shared):
            for piece in slices(batches, text):
                yield with_columns(piece, **{new: match_batch(piece, shared.value, text, window)})

        fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in out.schema.fields)
        out = (out.mapInArrow(search, f"{fields}, {new} {MATCH_TYPE}")
               .withColumn("matches", F.concat("matches", F.array(new))).drop(new))
    return out


def match_report(matched: DataFrame) -> DataFrame:
    """Per document: its words, words inside any benchmark window, and the items concerned."""
    hits = F.array_sort(F.flatten(F.transform("matches", lambda m: m["hits"])))
    # Words covered by sorted intervals that may overlap between blocks.
    covered = F.aggregate(
        hits, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda s, h: F.struct(
            (s["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(s["to"], h["start"].cast("long")))).alias("n"),
            F.greatest(s["to"], h["end"].cast("long")).alias("to")),
        lambda s: s["n"])
    return (matched.withColumn("n_words", F.col("matches")[0]["n_words"])
            .withColumn("n_hit", covered)
            .withColumn("items", F.array_distinct(F.flatten(F.transform("matches", lambda m: m["items"]))))
            .withColumn("longest", F.array_max(F.transform("matches", lambda m: F.struct(
                m["longest"]["n_words"].alias("n_words"), m["longest"]["item_id"].alias("item_id"),
                m["longest"]["item_start"].alias("item_start"), m["longest"]["start"].alias("start")))))
            .drop("matches"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                  item_id: str = "item_id") -> DataFrame:
    """The documents that share no window with the benchmark, with their own columns."""
    aside = unused_name(docs, "_matches")
    matched = match_benchmark(docs.withColumnRenamed("matches", aside), benchmark, window, text, item_id)
    clean = matched.where(F.forall("matches", lambda m: F.size(m["hits"]) == 0)).drop("matches")
    return clean.withColumnRenamed(aside, "matches").select(*(F.col(f"`{c}`") for c in docs.columns))
