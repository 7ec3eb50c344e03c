"""Web archives: writing pages as WARC records, reading them back, and assembling captures.

A capture is one transaction: the request, the response (or a revisit of an
earlier one) and the metadata, which name each other in WARC-Concurrent-To.
Archives are written and read with Spark's text source, so any file system that
Spark knows will do. Compressed files are read as streams, one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.session import materialize

CRLF = "\r\n"
BETWEEN = CRLF * 2           # ends every record
NEXT = BETWEEN + "WARC/1."   # the end of a record and the start of the next
CAPTURED = ("response", "revisit", "resource")


def base32_sha1(data: Column | str) -> Column:
    """SHA-1 in base 32, as WARC digests write it."""
    digest = F.upper(F.sha1(data))
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, *parts: Column | str) -> Column:
    h = F.md5(F.to_json(F.array(F.lit(kind), *[F.coalesce(F.col(p).cast("string") if isinstance(p, str) else p.cast("string"),
                                                          F.lit("none")) for p in parts])))
    cuts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _record(kind: Column | str, record_id: Column, block: Column, content_type: str, **fields: Column) -> Column:
    """One record; a field that is null is left out."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
             F.concat(F.lit("WARC-Record-ID: "), record_id),
             *(F.concat(F.lit(f"WARC-{name.replace('_', '-')}: "), value) for name, value in fields.items()),
             F.lit(f"Content-Type: {content_type}"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(BETWEEN), block)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, page_id: str = "page_id", url: str = "url",
                   payload: str = "html") -> None:
    """Write each page as request, response and metadata records into compressed archives below ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest id is the response and the others are revisits without a
    payload. Null payloads are empty. Rows equal in id and payload are the same
    capture; a null id counts as larger than any other.
    """
    rows = pages.select(
        F.col(page_id).alias("page_id"), F.regexp_replace(F.col(url), "[\\x00-\\x20]+", "%20").alias("url"),
        F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", base32_sha1("payload"))
    # Only payloads that occur more than once are looked up; their pages are not gathered anywhere.
    repeated = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(F.col("digest").alias("_digest")).agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(repeated, F.col("digest") == F.col("_digest"), "left")
    revisit = F.col("_digest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    own = _record_id("capture", "page_id", "digest")
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    about = {"Date": date, "Target_URI": F.col("url")}
    host = F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    request = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{CRLF}Host: "), host, F.lit(BETWEEN))
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{BETWEEN}"),
                      F.when(revisit, "").otherwise(F.col("payload")))
    records = [
        _record("request", _record_id("request", "page_id", "digest"), request, "application/http; msgtype=request",
                Concurrent_To=own, **about),
        _record(F.when(revisit, "revisit").otherwise("response"), own, answer, "application/http; msgtype=response",
                Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
                Refers_To=F.when(revisit, _record_id("capture", "first", "digest")),
                Profile=F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), **about),
        _record("metadata", _record_id("metadata", "page_id", "digest"),
                F.concat(F.lit("page_id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(CRLF)),
                "application/warc-fields", Concurrent_To=own, **about),
    ]
    rows.select(F.concat_ws(BETWEEN, *records).alias("value")).write.option("lineSep", BETWEEN).option(
        "compression", "gzip").text(path)


RECORD = ("record_id string, type string, date string, target_uri string, concurrent_to array<string>, refers_to string, "
          "payload_digest string, payload_bytes bigint, truncated boolean, block binary")
_ARROW = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("date", pa.string()), ("target_uri", pa.string()),
    ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("truncated", pa.bool_()), ("block", pa.binary())])


def parse_record(data: bytes, keep_block: bool) -> dict | None:
    """The fields of a record that starts after its version line; None without a type."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields: dict[str, list[str]] = {}
    for line in head.decode("utf-8", "replace").split(CRLF)[1:]:
        name, colon, value = line.partition(":")
        if colon:
            fields.setdefault(name.strip().lower(), []).append(value.strip())
    if "warc-type" not in fields:
        return None
    def one(name: str) -> str | None:
        return fields.get(name, [None])[0]

    length = one("content-length") or ""
    length = int(length) if length.isascii() and length.isdigit() and len(length) < 16 else 0
    truncated, block = len(block) < length, block[:length]
    payload = block.partition(b"\r\n\r\n")[2] if (one("content-type") or "").startswith("application/http") else block
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if one("warc-type") == "revisit":
        digest = (one("warc-payload-digest") or "").removeprefix("sha1:") or None
    return {"record_id": one("warc-record-id"), "type": one("warc-type"), "date": one("warc-date"),
            "target_uri": one("warc-target-uri"), "concurrent_to": fields.get("warc-concurrent-to", []),
            "refers_to": one("warc-refers-to"), "payload_digest": digest, "payload_bytes": len(payload),
            "truncated": truncated, "block": block if keep_block or one("warc-type") == "metadata" else None}


def _record_length(data: bytes) -> int:
    """Bytes from the version line to the end of the block, as the header says."""
    head, found, _ = data.partition(b"\r\n\r\n")
    sizes = [x.partition(b":")[2].strip() for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    return len(head) + len(found) + (int(sizes[0]) if sizes and sizes[0].isdigit() and len(sizes[0]) < 16 else 0)


def _whole_records(pieces: Iterable[tuple[str, bytes]]) -> Iterator[bytes]:
    """Records as long as their headers say, from the pieces that the text source cuts files into.

    A record whose content holds the separator comes in several pieces. And the
    text source misses a separator now and then, where line ends before it cross
    one of its buffers; then a piece holds several records.
    """
    between = NEXT.encode()
    parts: list[bytes] = []
    file, have, need = None, 0, 0
    for name, piece in pieces:
        if parts and name != file:
            yield between.join(parts)
            parts = []
        while piece is not None:
            if not parts:
                file, have, need = name, -len(between), _record_length(piece)
            have += len(between) + len(piece)
            parts.append(piece)
            piece = None
            if have >= need:
                data, parts = between.join(parts), []
                yield data[:need]
                if data.startswith(between, need):
                    piece = data[need + len(between) :]
    if parts:
        yield between.join(parts)


def read_archives(spark: SparkSession, path: str, keep_blocks: bool = True) -> DataFrame:
    """One row per record of all archives below ``path``.

    ``payload_bytes`` and ``payload_digest`` (bare base 32 SHA-1) are of the
    payload read; a revisit has the digest it declares. A record whose file ends
    before it does is marked ``truncated``. Without ``keep_blocks`` only metadata
    blocks are returned. Files must be compressed: those are never split.
    """
    lines = spark.read.option("lineSep", NEXT).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (pair for b in batches for pair in zip(b.column("file").to_pylist(), b.column("value").to_pylist(), strict=True))
        rows, held = [], 0
        for data in _whole_records(pieces):
            if record := parse_record(data, keep_blocks):
                rows.append(record)
                held += len(record["block"] or b"") + 500
            if held > 4 << 20:
                yield pa.RecordBatch.from_pylist(rows, _ARROW)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ARROW)

    return lines.mapInArrow(each, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: the response, revisit or resource record, its ``requests`` and ``metadata``.

    Records belong together where either names the other as concurrent, or both
    a third record. A record id counts once however often it was read; records
    without an id, and requests or metadata of no capture, are left out.
    """
    records = materialize(records.where(F.col("record_id").isNotNull()).dropDuplicates(["record_id"]), "records")
    main = F.col("type").isin(*CAPTURED)
    links = records.select("record_id", main.alias("main"), F.explode("concurrent_to").alias("other"))
    others = records.where(F.col("type").isin("request", "metadata"))
    captures = records.where(main)
    ids = captures.select(F.col("record_id").alias("capture"))
    direct = links.where(~F.col("main")).join(ids, F.col("other") == F.col("capture")).select("record_id", "capture").union(
        links.where("main").select(F.col("other").alias("record_id"), F.col("record_id").alias("capture")))
    through = links.where(~F.col("main")).join(
        direct.select(F.col("record_id").alias("other"), "capture"), "other").select("record_id", "capture")
    places = direct.union(through).distinct()
    placed = others.join(places, "record_id").select("capture", "type", F.struct(
        "record_id", "date", "target_uri", "payload_bytes", "block").alias("record"))
    nested = placed.groupBy("capture").agg(
        F.sort_array(F.collect_list(F.when(F.col("type") == "request", F.col("record")))).alias("requests"),
        F.sort_array(F.collect_list(F.when(F.col("type") == "metadata", F.col("record")))).alias("metadata"))
    return captures.join(nested, F.col("record_id") == F.col("capture"), "left").drop("capture", "concurrent_to")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Give every revisit the payload length of the response it refers to, and that capture's ``origin``."""
    found = captures.where("type = 'response'").select(
        F.col("record_id").alias("_id"), F.col("payload_bytes").alias("_bytes"), F.struct("record_id", "metadata").alias("origin"))
    rows = captures.join(found, (F.col("type") == "revisit") & (F.col("refers_to") == F.col("_id")), "left")
    return rows.withColumn("payload_bytes", F.coalesce("_bytes", "payload_bytes")).drop("_id", "_bytes")
