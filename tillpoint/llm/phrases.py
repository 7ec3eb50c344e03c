"""Phrase collocations, counted by dynamic itemset counting.

The texts are dealt to a few shards, which are scanned in turns, round and
round. Words are counted from the first scan on. As soon as both parts of a
longer phrase (all its words but the last, all but the first) have been seen
often enough, the phrase itself is counted too, from the next scan until every
shard has been scanned once since. So lengths are counted side by side, and
phrases with a rare part are never counted at all.

What has been seen often enough is kept as bit maps of fixed size. They only
ever gain bits, and a phrase's scans are told from the maps alone, so a chance
hit in a map costs a little work and never changes a count.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.batches import slices, texts_as_bytes
from tillpoint.llm.sieve import build_sieve, passes
from tillpoint.session import materialize, new_work_dir

NO_LANGUAGE = "und"
TOKENS_AT_ONCE = 4_000_000  # a task counts this many words before it hands them on

# A-Z are lower-cased, tabs are blanks, and . , ; : ! ? and line breaks become a byte that no UTF-8 text has.
_BREAK = b"\xff"
_FOLD = bytes(255 if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_COUNTS = "lang string, n_words int, phrase string, since int, n bigint"


def _rotate(h: np.ndarray, by: int) -> np.ndarray:
    return h << np.uint64(by) | h >> np.uint64(64 - by) if by else h


def phrase_hash(lang: Column | str, phrase: Column | str) -> Column:
    """The hash under which a phrase is entered in a bit map: its words' hashes, each turned by its place."""
    lang, phrase = (F.col(c) if isinstance(c, str) else c for c in (lang, phrase))
    turned = F.transform(F.split(phrase, " "), lambda w, i: F.when(i == 0, F.xxhash64(lang, w)).otherwise(
        F.call_function("shiftleft", F.xxhash64(lang, w), i).bitwiseOR(
            F.call_function("shiftrightunsigned", F.xxhash64(lang, w), F.lit(64) - i))))
    return F.aggregate(turned, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


class _Counter:
    """Counts of one language's phrases over a run of texts."""

    def __init__(self, lang: str, scan: int, shards: int, max_words: int, maps: dict[tuple[int, int], np.ndarray]):
        self.lang, self.scan, self.shards, self.max_words, self.maps = lang, scan, shards, max_words, maps
        self.seed = xxhash.xxh64_intdigest(lang.encode(), 42)
        self.clear()

    def clear(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[_BREAK]  # the break is word 0
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        words = text.translate(_FOLD).replace(_BREAK, b" \xff ").split()
        words.append(_BREAK)
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        self.size += len(words)

    def _since(self, length: int, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The scan since which phrases of ``length`` words that start at ``at`` are counted; -1 if not in this one.

        ``hashes`` are those of the phrases one word shorter.
        """
        since = np.full(len(at), -1, np.int32)
        for scan in range(self.scan, self.scan - self.shards - 1, -1):
            seen = self.maps.get((length - 1, scan))
            if seen is None:
                break
            ready = passes(seen, hashes[at]) & passes(seen, hashes[at + 1])
            since[ready] = scan if scan > self.scan - self.shards else -1  # -1: every shard has been scanned since
        return since

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Counts of the texts added so far; row 0 words long: all words."""
        if not self.size:
            return
        ids = np.concatenate(self.parts)
        words = pa.array(list(self.numbers), pa.binary())
        if self.scan < self.shards:
            n = np.bincount(ids, minlength=len(words))
            n[0] = 0
            own = np.flatnonzero(n)
            yield self._batch(0, pa.array([b""]), np.zeros(1), n.sum(keepdims=True))
            yield self._batch(1, words.take(pa.array(own)), np.zeros(len(own)), n[own])
        word_hashes = np.fromiter((xxhash.xxh64_intdigest(w, self.seed) for w in self.numbers), np.uint64, len(words))[ids]
        hashes, starts = word_hashes, np.flatnonzero(ids)
        for length in range(2, self.max_words + 1):
            starts = starts[:-1][np.diff(starts) == 1]  # where two phrases one word shorter start side by side
            since = self._since(length, hashes, starts)
            at, since = starts[since >= 0], since[since >= 0]
            if len(at):
                key, texts = ids[at], words
                for i in range(1, length):
                    found, first, key, n = np.unique(key << 32 | ids[at + i], return_index=True, return_inverse=True,
                                                     return_counts=True)
                    texts = pc.binary_join_element_wise(texts.take(pa.array(found >> 32)),
                                                        words.take(pa.array(found & 0xFFFFFFFF)), b" ")
                yield self._batch(length, texts, since[first], n)
            hashes = hashes[:-1] ^ _rotate(word_hashes[length - 1:], length - 1)
        self.clear()

    def _batch(self, length: int, texts: pa.Array, since: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        rows = len(texts)
        return pa.RecordBatch.from_arrays(
            [pa.array([self.lang] * rows, pa.string()), pa.array(np.full(rows, length, np.int32)),
             texts.cast(pa.string()), pa.array(since.astype(np.int32)), pa.array(n.astype(np.int64))],
            ["lang", "n_words", "phrase", "since", "n"])


def count_phrases(docs: DataFrame, min_count: int = 10, max_words: int = 3, shards: int = 2, text: str = "text",
                  lang: str = "lang") -> DataFrame:
    """``lang, n_words, phrase, n``: every phrase of up to ``max_words`` words that stands ``min_count`` times or more.

    Words are what blanks and tabs leave; a phrase does not reach over
    ``. , ; : ! ?`` or a line break. Overlapping places count, and so do
    repeated rows. Everything is counted by language; a null one is ``und``, a
    null text is empty. One row with no words and an empty phrase gives all words
    of a language, rare ones included. No texts give no rows. A text may be of any
    length; a task holds one of them and TOKENS_AT_ONCE words besides.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "phrase-shards")
    (docs.select(F.coalesce(lang, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"),
                 F.pmod(F.xxhash64(text), F.lit(shards)).alias("shard"))
     .where(F.octet_length("text") > 0).write.partitionBy("shard").parquet(path))
    texts = spark.read.schema("lang string, text string, shard int").parquet(path)
    maps: dict[tuple[int, int], np.ndarray] = {}
    counted, open_counts = [], None
    for scan in range(shards * max_words):
        held = spark.sparkContext.broadcast({k: zlib.compress(m, 1) for k, m in maps.items()})

        def count(batches: Iterable[pa.RecordBatch], scan=scan, held=held) -> Iterator[pa.RecordBatch]:
            counters: dict[str, _Counter] = {}
            known = {k: np.frombuffer(zlib.decompress(m), np.uint64) for k, m in held.value.items()}
            for piece in slices(batches, "text"):
                for own, raw in zip(piece.column("lang").to_pylist(), texts_as_bytes(piece.column("text")), strict=True):
                    if own not in counters:
                        counters[own] = _Counter(own, scan, shards, max_words, known)
                    counters[own].add(raw)
                if sum(c.size for c in counters.values()) > TOKENS_AT_ONCE:
                    for c in counters.values():
                        yield from c.flush()
            for c in counters.values():
                yield from c.flush()

        new = texts.where(F.col("shard") == scan % shards).select("lang", "text").mapInArrow(count, _COUNTS)
        rows = new if open_counts is None else new.unionByName(open_counts)
        sums = materialize(rows.groupBy("lang", "n_words", "phrase", "since").agg(F.sum("n").alias("n")), "phrase-counts")
        held.destroy()
        # Counts that every shard has gone into are whole; rare phrases leave then.
        whole = F.col("since") <= scan - shards + 1
        counted.append(sums.where(whole & ((F.col("n") >= min_count) | (F.col("n_words") == 0))))
        open_counts = sums.where(~whole)
        for length in range(1, max_words):
            often = sums.where((F.col("n_words") == length) & (F.col("n") >= min_count))
            fresh = build_sieve(often, phrase_hash("lang", "phrase"))
            before = maps.get((length, scan))
            maps[length, scan + 1] = fresh if before is None else before | fresh
        maps = {(length, at): m for (length, at), m in maps.items() if at > scan - shards}
    out = counted[0]
    for part in counted[1:]:
        out = out.unionByName(part)
    return out.select("lang", "n_words", "phrase", "n")


def score(a: str, left: str, right: str) -> Column:
    """``1000000 * a * a / (left * right)`` rounded down, exact for counts up to 10 ** 15."""
    a, left, right = (F.col(c).cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1000000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, min_count: int = 10, max_words: int = 3, top: int = 2000, covered: float = 0.5,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose words stand together more often than apart.

    A phrase that stands ``a`` times is cut in two; with ``l`` and ``r`` as the
    counts of its parts the score is ``1000000 * a * a / (l * r)``, rounded down,
    of the cut that gives the least (the first of several). A phrase is left out
    if a longer one that contains it stands at least ``covered`` times as often.
    Equal scores are ranked by count and then by text in byte order. Returns
    ``lang, rank, phrase, a, l, r, n, score``; ``n`` counts all words of the
    language. ``count_phrases`` says what is counted.
    """
    counts = materialize(count_phrases(docs, min_count, max_words, text=text, lang=lang), "phrases")
    longer = counts.where("n_words >= 2").withColumn("_w", F.split("phrase", " "))

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("_w", start, length), " ")

    cuts = longer.select("lang", "phrase", "n_words", F.col("n").alias("a"), "_w", F.explode(
        F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "n_words", "a", "k", part(F.lit(1), F.col("k")).alias("_left"),
                       part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("_right"))
    for side, n in (("_left", "l"), ("_right", "r")):
        own = counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
        cuts = cuts.join(own, ["lang", side])
    cuts = cuts.withColumn("score", score("a", "l", "r"))
    best = cuts.groupBy("lang", "phrase", "n_words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("n_words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("n_words") - size + 1), lambda at: part(at, size))))
    inside = (longer.where("n_words >= 3").select("lang", F.explode(spans).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("_longer")))
    kept = best.join(inside, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | (F.col("_longer") < F.col("a") * F.lit(covered)))
    place = Window.partitionBy("lang").orderBy(F.desc("_cut.score"), F.desc("a"), "phrase")
    words = counts.where("n_words = 0").select("lang", "n")
    return (kept.withColumn("rank", F.row_number().over(place).cast("long")).where(F.col("rank") <= top).join(words, "lang")
            .select("lang", "rank", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score"))
