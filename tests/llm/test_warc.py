import base64
import hashlib

from tillpoint.llm.warc import NEXT, _whole_records, assemble_captures, read_archives, resolve_revisits, write_archives
from tillpoint.session import new_work_dir

PAGES = [
    (5, "http://a.example/1", "<p>same</p>"), (2, "http://a.example/2", "<p>same</p>"), (9, None, "<p>same</p>"),
    (1, "http://b.example/x y", "ünï\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n trap \r\n\r\nWARC/1."), (3, "", None), (4, "u", ""),
    (6, "http://c.example/", "z" * 300_000), (6, "http://c.example/", "z" * 300_000), (None, "http://d.example/", "no id")]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    path = new_work_dir(spark, "archives")
    write_archives(pages, path, min_revisit_bytes=5)
    records = read_archives(spark, path)
    assert records.where("truncated").count() == 0
    captures = {int(r.metadata[0].block[9:]) if r.metadata[0].block[9:].strip() else None: r
                for r in resolve_revisits(assemble_captures(records)).collect()}
    assert set(captures) == {p[0] for p in PAGES}
    for page, url, html in PAGES:
        r = captures[page]
        revisit = page in (5, 9)
        assert (r.type, r.payload_digest, r.payload_bytes) == ("revisit" if revisit else "response", digest(html), len((html or "").encode()))
        assert r.refers_to == (captures[2].record_id if revisit else None)
        assert len(r.requests) == 1 and r.target_uri == (url.replace(" ", "%20") if url else url or r.target_uri)
        if not revisit:
            assert r.block.partition(b"\r\n\r\n")[2] == (html or "").encode()


def test_records_are_cut_by_their_length():
    """Whatever separators the text source finds or misses."""
    between = NEXT.encode()
    blocks = [b"a", b"", b"x" + between + b"Content-Length: 3\r\n\r\n", b"fields: 1\r\n", between * 3]
    records = [b"1\r\nContent-Length: %d\r\n\r\n%s" % (len(b), b) for b in blocks]
    whole = between.join(records)
    for cuts in range(1 << whole.count(between)):
        pieces = [b""]
        for i, part in enumerate(whole.split(between)):
            if i and cuts >> (i - 1) & 1:
                pieces[-1] += between + part
            elif i:
                pieces.append(part)
            else:
                pieces[0] = part
        pieces[-1] += b"\r\n\r\n"
        assert list(_whole_records([("a", p) for p in pieces] + [("b", records[0])])) == [*records, records[0]]


def test_records_linked_in_either_direction(spark):
    rows = [("r1", "response", ["q1"]), ("q1", "request", []), ("m1", "metadata", ["q1"]), ("m2", "metadata", ["r1"]),
            ("r1", "response", ["q1"]), ("q9", "request", ["gone"]), (None, "response", []), ("r2", "resource", [])]
    records = spark.createDataFrame([(i, t, None, None, c, None, None, 0, False, None) for i, t, c in rows], (
        "record_id string, type string, date string, target_uri string, concurrent_to array<string>, refers_to string, "
        "payload_digest string, payload_bytes bigint, truncated boolean, block binary"))
    got = {r.record_id: (r.requests, r.metadata) for r in assemble_captures(records).collect()}
    assert set(got) == {"r1", "r2"} and got["r2"] == (None, None)
    assert [x.record_id for x in got["r1"][0]] == ["q1"] and [x.record_id for x in got["r1"][1]] == ["m1", "m2"]


def test_empty_table(spark):
    path = new_work_dir(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert assemble_captures(read_archives(spark, path)).count() == 0
