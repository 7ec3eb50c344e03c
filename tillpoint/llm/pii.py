"""Personal data in texts, and the words that give it away.

E-mail and IP addresses, card and phone numbers are found by their form. They
are the protected entities. How strongly a word near an entity reveals it is
estimated from the whole corpus: the pointwise mutual information of word and
entity, as a share of the entity's own information. 1 means that the word occurs
only together with the entity. Words over a threshold are generalised (replaced
by what kind of word they are), those over a higher one removed.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.batches import slices, texts_as_bytes, unused_name
from tillpoint.llm.sieve import build_sieve, passes
from tillpoint.session import materialize

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
CONTEXT = 80  # characters on either side of an entity in which words may give it away

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats and the look-behind keep long runs of digits linear; they match the same spans.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")
_WORD = re.compile("[A-Za-z\x80-\U0010ffff]+")
_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)  # digit sums of twice each digit


def passes_luhn(digits: str) -> bool:
    return (sum(map(int, digits[::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        head = text[free:at]
        start = free + len(head.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data in a text, in order; offsets in code points.

    Spans of one kind do not overlap; the leftmost counts. What has the form but
    not the content (a part over 255, a wrong checksum, too few digits) is none.
    """
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), m.end(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def words_near(text: str, start: int, end: int, taken: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, bytes]]:
    """Whole words within CONTEXT characters of a span that touch no span of ``taken``."""
    low, high = max(0, start - CONTEXT), min(len(text), end + CONTEXT)
    for m in _WORD.finditer(text, low, high):
        cut = m.start() == low > 0 and _WORD.match(text[low - 1]) or m.end() == high < len(text) and _WORD.match(text[high])
        if not cut and not any(a < m.end() and m.start() < b for a, b, _ in taken):
            yield m.start(), m.end(), m[0].encode("utf-8", "replace").translate(_LETTERS)


SPAN = "struct<start:int,end:int,kind:string>"


def _scan(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every document's entities, and the words near them."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
    near = pa.struct([("entity", pa.binary()), ("term", pa.binary()), ("start", pa.int32()), ("end", pa.int32())])

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            spans, words = [], []
            for body in piece.column("text").to_pylist():
                own = find_entities(body or "")
                around = []
                for i, (a, b, kind) in enumerate(own):
                    entity = f"{kind}:{body[a:b].lower()}".encode()
                    local = [s for s in own[max(0, i - 40) : i + 40] if s[1] > a - CONTEXT and s[0] < b + CONTEXT]
                    around += [{"entity": entity, "term": t, "start": x, "end": y} for x, y, t in words_near(body, a, b, local)]
                spans.append([{"start": a, "end": b, "kind": kind} for a, b, kind in own])
                words.append(around)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(spans, pa.list_(span)), pa.array(words, pa.list_(near))],
                ["doc_id", "spans", "near"])

    kind = dict(docs.select(F.col(doc_id).alias("doc_id")).dtypes)["doc_id"]
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        each, f"doc_id {kind}, spans array<{SPAN}>, near array<struct<entity:binary,term:binary,start:int,end:int>>")


def _count_terms(docs: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """In how many documents each of ``terms`` (column ``term``) occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(build_sieve(terms, F.crc32("term")))

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def out():
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                              ["term", "n"])

        for piece in slices(batches, text):
            for raw in texts_as_bytes(piece.column(text)):
                words = list({*raw.translate(_LETTERS).split()})
                if words:
                    wanted = passes(shared.value, np.fromiter(map(zlib.crc32, words), np.uint64, len(words)))
                    counts.update(words[i] for i in np.flatnonzero(wanted))
            if len(counts) > 500_000:
                yield out()
                counts.clear()
        yield out()

    found = docs.select(text).mapInArrow(each, "term binary, n bigint")
    return found.groupBy("term").agg(F.sum("n").alias("n_term")).join(terms, "term", "left_semi")


def find_personal_data(docs: DataFrame, generalise_from: float = 0.9, remove_from: float = 0.99, min_documents: int = 3,
                       doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``entities`` and ``terms`` (with ``action``: generalise or remove) of every document.

    A word is judged once it stands near an entity in ``min_documents``
    documents; fewer tell nothing about the two. Null and empty texts have no
    spans. Rows that repeat an id are scanned and returned one by one.
    """
    rows = materialize(_scan(docs, doc_id, text).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    near = rows.select("row", F.explode("near").alias("near")).select("row", "near.*")
    seen = near.select("row", "entity", "term").distinct()
    together = materialize(seen.groupBy("entity", "term").agg(F.count("*").alias("n_both"))
                           .where(F.col("n_both") >= min_documents), "disclosure")
    alone = rows.select("row", F.explode(F.array_distinct(F.transform("near", lambda x: x["entity"]))).alias("entity"))
    n_entity = alone.groupBy("entity").agg(F.count("*").alias("n_entity"))
    n_term = _count_terms(docs, text, together.select("term").distinct())
    total = rows.agg(F.count("*").alias("total"))
    judged = together.join(n_entity, "entity").join(n_term, "term").crossJoin(total)
    own = F.log(F.col("total") / F.col("n_entity"))
    shared = F.log(F.col("total") * F.col("n_both") / (F.col("n_entity") * F.col("n_term")))
    judged = judged.withColumn("disclosure", F.when(own > 0, shared / own).otherwise(0.0))
    telling = judged.where(F.col("disclosure") >= generalise_from).select("entity", "term", F.when(
        F.col("disclosure") >= remove_from, "remove").otherwise("generalise").alias("action"))
    telling = materialize(telling, "disclosure")
    spans = near.join(telling, ["entity", "term"]).groupBy("row", "start", "end").agg(F.max("action").alias("action"))
    terms = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "action"))).alias("terms"))
    return rows.join(terms, "row", "left").select(
        "doc_id", F.col("spans").alias("entities"),
        F.coalesce("terms", F.array().cast("array<struct<start:int,end:int,action:string>>")).alias("terms"))


def sanitise(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **thresholds: float) -> DataFrame:
    """``docs`` with entities replaced by their kind, and telling words generalised or removed.

    ``doc_id`` must be unique. A generalised word becomes ``<name>`` if it has a
    capital letter and ``<word>`` otherwise; null texts stay null.
    """
    own, spans = unused_name(docs, "_id"), unused_name(docs, "_spans")
    found = find_personal_data(docs, doc_id=doc_id, text=text, **thresholds)
    changed = found.where((F.size("entities") > 0) | (F.size("terms") > 0)).select(
        F.col("doc_id").alias(own), F.array_sort(F.concat(
            F.transform("entities", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))),
            F.transform("terms", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["action"].alias("kind")))
        )).alias(spans))
    body = F.col(text)

    def put(kept, s):
        old = F.substring(body, s["start"] + 1, s["end"] - s["start"])
        new = F.when(s["kind"] == "remove", "").when(s["kind"] == "generalise", F.when(
            F.lower(old) != old, "<name>").otherwise("<word>")).otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">")))
        # Where spans overlap, the part already replaced is passed over.
        return F.when(s["end"] <= kept["to"], kept).otherwise(F.struct(
            F.concat(kept["text"], F.substring(body, kept["to"] + 1, F.greatest(F.lit(0), s["start"] - kept["to"])), new).alias("text"),
            s["end"].alias("to")))

    clean = F.aggregate(spans, F.struct(F.lit("").alias("text"), F.lit(0).alias("to")), put,
                        lambda s: F.concat(s["text"], F.substring(body, s["to"] + 1, F.length(body))))
    rows = docs.join(changed, F.col(doc_id) == F.col(own), "left")
    return rows.withColumn(text, F.when(F.col(own).isNotNull(), clean).otherwise(body)).select(
        *(F.col(f"`{c}`") for c in docs.columns))
