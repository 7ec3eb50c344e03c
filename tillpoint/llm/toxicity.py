"""Toxicity of documents, read through disguises of single words.

A disguised word (digits and signs for letters, stretched letters, letters set
apart) is restored by the noisy channel: a lattice of what each character may
stand for is decoded with the Viterbi algorithm under a character language model
counted over the corpus. The restored text is then scored with word
probabilities learned from labelled documents.
Inflected forms are recognised by how they begin.
"""

from __future__ import annotations

import functools
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.batches import slices, texts_as_bytes, with_columns

# What digits and signs stand for when they replace letters.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
PUNCTUATION = "!|+("  # signs that also stand beside words as what they are
DISGUISE_COST = 1.0
MIN_TEXTS = 4     # labelled texts that hold a mark
MIN_RATE = 0.8    # share of them that are toxic
BEST = 8  # paths kept at every step of the decoder
SETTLED = 40  # characters after which the reading of earlier ones is settled

# Letters are 1-26, everything between words is 0, bytes outside ASCII are 27.
_CODES = bytes(c - 96 if 97 <= c <= 122 else c - 64 if 65 <= c <= 90 else 27 if c >= 128 else 0 for c in range(256))
_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_DISGUISED = re.compile(
    rb"(?<![a-z0-9])[a-z](?:[ ._*-][a-z]){3,}(?![a-z0-9])"          # letters set apart
    rb"|(?<![^\s\"'(,;:])[$@!|+(]?[a-z0-9]*[a-z][0-9@$!|+(][a-z0-9@$!|+(]*"   # signs inside a word or at its end
    rb"|(?<![^\s\"'(,;:])[0-9@$!|+(]{1,3}[a-z][a-z0-9@$!|+(]*"      # signs at its start
    rb"|(?<![a-z])[a-z]*?([a-z])\1\1[a-z]*"                        # stretched letters
)

_STRETCHED = re.compile(rb"([^ ._*-])\1{3,}")


def count_characters(docs: DataFrame, text: str = "text") -> DataFrame:
    """``gram`` and ``n``: how often each run of three characters occurs in all texts."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(28**3, np.int64)
        for piece in slices(batches, text):
            codes = np.frombuffer(b" ".join([b"", *texts_as_bytes(piece.column(text)), b""]).translate(_CODES), np.uint8)
            codes = codes.astype(np.int32)
            total += np.bincount(codes[:-2] * 784 + codes[1:-1] * 28 + codes[2:], minlength=28**3)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["gram", "n"])

    return docs.select(text).mapInArrow(each, "gram int, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def language_model(counts: DataFrame) -> np.ndarray:
    """Log probability of a character after two others, smoothed with shorter contexts.

    The table has at most 28 ** 3 entries, whatever the size of the corpus.
    """
    n = np.zeros(28**3)
    for row in counts.toLocalIterator():
        n[row.gram] = row.n
    three = n.reshape(28, 28, 28)
    one = (three.sum((0, 1)) + 1) / (three.sum() + 28)
    two = (three.sum(0) + 20 * one) / (three.sum((0, 2))[:, None] + 20)
    return np.log((three + 20 * two) / (three.sum(2)[:, :, None] + 20))


def word_marks(word: bytes) -> list[bytes]:
    """What a word is recognised by: itself, and its first 4 to 7 bytes for its inflected forms."""
    return [word + b" ", *(word[:k] for k in range(4, min(len(word), 7) + 1))]


def _family(text: Column) -> Column:
    """Equal for nearly all copies of a text with small changes: its smallest hash of four words."""
    run = F.transform(F.split(F.lower(text), "\\s+"), lambda w: F.xxhash64(w))
    for length in (1, 2):
        run = F.zip_with(run, F.slice(run, length + 1, F.greatest(F.lit(1), F.size(run))), lambda a, b: F.xxhash64(a, b))
    return F.array_min(run)


# 1: a letter, 2: a sign that may stand for one, 0: anything else.
_SHAPES = bytes(1 if 97 <= (c | 32) <= 122 and c < 128 else 2 if chr(c) in STANDS_FOR else 0 for c in range(256))


def may_hide_words(texts: list[bytes]) -> np.ndarray:
    """Whether each text has a sign beside a letter, a letter three times in a row, or letters set apart.

    A quick look at all texts at once; only the ones found are searched for disguised words.
    """
    joined = b"    ".join([*texts, b"    "]).lower()
    text = np.frombuffer(joined, np.uint8)
    shape = np.frombuffer(joined.translate(_SHAPES), np.uint8)
    letter = shape == 1
    found = np.zeros(len(text), bool)
    found[:-1] = (shape[:-1] == 2) & letter[1:] | letter[:-1] & (shape[1:] == 2)
    found[:-2] |= letter[:-2] & (text[:-2] == text[1:-1]) & (text[:-2] == text[2:])
    alone = letter[:-1] & ~letter[1:]
    alone[1:] &= ~letter[:-2]
    found[:-5] |= alone[:-4] & alone[2:-2] & alone[4:]
    ends = np.cumsum([len(t) + 4 for t in texts])
    count = np.concatenate([[0], np.cumsum(found)])
    return count[ends] > count[ends - [len(t) + 4 for t in texts]]


class Restorer:
    """Decodes disguised words; results are remembered for the life of a task."""

    def __init__(self, model: np.ndarray, known: Iterable[bytes]):
        self.model, self.known = model.tolist(), frozenset(known)
        self.word = functools.lru_cache(200_000)(self._word)

    def words(self, texts: list[bytes]) -> Iterator[set[bytes]]:
        """The words of each text, both as written and with disguised ones restored."""
        for raw, hides in zip(texts, may_hide_words(texts) if texts else [], strict=True):
            words = {*raw.translate(_LETTERS).split()}
            if hides:
                words.update(_DISGUISED.sub(lambda m: self.word(m[0]), raw.lower()).translate(_LETTERS).split())
            yield words

    def _word(self, raw: bytes) -> bytes:
        seen = _STRETCHED.sub(rb"\1\1\1", raw).decode("ascii")
        # States are the last two characters; each keeps its best paths.
        paths: dict[tuple[int, int], list[tuple[float, str]]] = {(0, 0): [(0.0, "")]}
        read = ""
        for i, c in enumerate(seen):
            after = defaultdict(list)
            again = i > 0 and c == seen[i - 1]
            apart = c in " ._*-"
            options = c if c.isalpha() else STANDS_FOR.get(c, "")
            cost = 0.0 if c.isalpha() else DISGUISE_COST
            for (a, b), best in paths.items():
                if apart:
                    after[a, b] += best
                elif again or not options:
                    after[a, b] += [(s - DISGUISE_COST, t) for s, t in best]
                if apart or c in PUNCTUATION:  # here may be a word break
                    after[b, 0] += [(s + self.model[a][b][0], t + " ") for s, t in best]
                for o in options:
                    k = ord(o) - 96
                    p = self.model[a][b][k] - cost
                    after[b, k] += [(s + p, t + o) for s, t in best]
            paths = {state: sorted(set(best), reverse=True)[:BEST] for state, best in after.items()}
            if i % SETTLED == SETTLED - 1:
                # What lies far back no longer depends on what follows.
                head = self._likeliest([x for best in paths.values() for x in best])[:-SETTLED]
                paths = {state: [(s, t[len(head):]) for s, t in best if t.startswith(head)] for state, best in paths.items()}
                paths = {state: best for state, best in paths.items() if best}
                read += head
        return (read + self._likeliest([(s + self.model[a][b][0], t) for (a, b), best in paths.items() for s, t in best])).encode()

    def _likeliest(self, readings: list[tuple[float, str]]) -> str:
        """The best reading; among near-equal ones a word with a known meaning is the likelier one."""
        readings = sorted(readings, reverse=True)
        near = (t for s, t in readings if s > readings[0][0] - 12)
        return next((t for t in near if not self.known.isdisjoint(t.encode().split())), readings[0][1])


def learn_words(docs: DataFrame, labels: DataFrame, model: np.ndarray, max_labelled: int = 20_000,
                max_words: int = 5_000, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> dict[bytes, float]:
    """Marks (see ``word_marks``) of toxic texts, with the share of texts holding them that are toxic.

    At most about ``max_labelled`` labelled rows are used, chosen by a hash of
    their id, and copies of a text, near ones too, count once. A mark is taken if it is far commoner in toxic
    texts than chance allows for as many marks as there are. Rows without an
    id or with a label other than 0 and 1 teach nothing; without labels of both kinds nothing is learned.
    """
    rated = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_toxic"))
    n = rated.count()
    share = min(1.0, max_labelled / max(n, 1))
    chosen = rated.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select(F.col(doc_id).alias("_key"), F.col(text).alias("text")).where("text is not null")
    rows = rows.join(F.broadcast(chosen), F.col("_key") == F.col("_id")).groupBy(
        _family(F.col("text")).alias("family")).agg(F.any_value("text").alias("text"), F.max("_toxic").alias("toxic"))

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = Restorer(model, ()).words
        counts: dict[bytes, list[int]] = defaultdict(lambda: [0, 0])
        texts = [0, 0]
        for piece in slices(batches, "text"):
            for words, toxic in zip(restore(texts_as_bytes(piece.column("text"))), piece.column("toxic").to_pylist(), strict=True):
                texts[toxic] += 1
                for mark in {mark for word in words for mark in word_marks(word)}:
                    counts[mark][toxic] += 1
        counts[b""] = texts
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), *(pa.array([c[k] for c in counts.values()], pa.int64()) for k in (0, 1))],
            ["word", "clean", "toxic"])

    counts = rows.select("text", "toxic").mapInArrow(each, "word binary, clean bigint, toxic bigint")
    counts = counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).cache()
    try:
        texts = counts.where(F.octet_length("word") == 0).first()
        if texts is None or not texts.clean or not texts.toxic:
            return {}
        prior = texts.toxic / (texts.clean + texts.toxic)
        both = F.col("clean") + F.col("toxic")
        rate = F.col("toxic") / both
        # Log likelihood ratio of the word's own rate against the overall one.
        gain = F.col("toxic") * F.log(rate / prior) + F.when(
            F.col("clean") > 0, F.col("clean") * F.log((1 - rate) / (1 - prior))).otherwise(0.0)
        # A word in fewer texts cannot pass, so it is not among those that chance has a go at.
        tried = counts.where(both >= MIN_TEXTS).count()
        marked = counts.where((F.octet_length("word") > 0) & (F.col("toxic") > 0) & (rate > MIN_RATE) & (both >= MIN_TEXTS))
        marked = marked.where(gain > math.log(max(tried, 2)))
        top = marked.orderBy(F.desc(gain), "word").limit(max_words).collect()
    finally:
        counts.unpersist()
    return {bytes(r.word): (r.toxic + prior) / (r.clean + r.toxic + 1) for r in top}


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, text: str = "text",
                   doc_id: str = "doc_id") -> DataFrame:
    """All columns of ``docs`` and ``toxicity``, from 0 to 1.

    ``learn_from`` selects the label rows to learn from. The score is the
    probability that at least one marked word of the restored text is meant as it
    was in the labelled texts. Null and empty texts, and all texts where nothing
    could be learned, get 0.01. A column already called ``toxicity`` is replaced.
    """
    kept = docs.drop("toxicity")
    model = language_model(count_characters(docs, text))
    words = learn_words(docs, labels if learn_from is None else labels.where(learn_from), model, doc_id=doc_id, text=text)
    shared = docs.sparkSession.sparkContext.broadcast((model, words))

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words = shared.value
        restore = Restorer(model, {m[:-1] for m in words if m.endswith(b" ")}).words
        doubt: dict[bytes, float] = {}
        for piece in slices(batches, text):
            scores = []
            if len(doubt) > 1_000_000:
                doubt.clear()
            for found in restore(texts_as_bytes(piece.column(text))):
                for word in [w for w in found if w not in doubt]:
                    doubt[word] = 1 - max((words.get(m, 0.0) for m in word_marks(word)), default=0.0)
                scores.append(1 - 0.99 * math.prod(sorted(x for x in map(doubt.get, found) if x < 1)))
            yield with_columns(piece, toxicity=pa.array(scores, pa.float64()))

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(each, f"{fields}, toxicity double")
