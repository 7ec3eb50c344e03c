import re

import pytest

from tests.llm.corpus import ODD, change, frame, text
from tillpoint.llm.decontaminate import decontaminate, match_benchmark, match_report


def words(t):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))


def expected(docs, items, window=10):
    windows = {}
    for item, t in items:
        w = words(t)
        k = min(window, len(w))
        for a in range(len(w) - k + 1 if k else 0):
            windows.setdefault(tuple(w[a:a + k]), set()).add(item)
    out = {}
    for i, t in docs.items():
        w, hit, found = words(t), set(), set()
        for k in {len(x) for x in windows}:
            for a in range(len(w) - k + 1):
                if own := windows.get(tuple(w[a:a + k])):
                    hit.update(range(a, a + k))
                    found |= own
        out[i] = (len(w), len(hit), found)
    return out


ITEMS = [(1, text(30, 1)), (2, text(12, 2)), (3, "Ünik word, HERE"), (4, None), (5, ""), (6, text(12, 2)), (7, "the " * 40), (None, text(15, 8)), (None, text(15, 9))]
TEXTS = {
    1: text(80, 10), 2: text(20, 11) + " " + text(30, 1).upper() + " " + text(20, 12),
    3: "a ünik-word here. " + text(12, 2).replace("\n", ", "), 4: change(text(30, 1), 2, 5), 5: text(12, 2)[:-3], 6: "a " + text(15, 8) + " b",
    7: text(15, 8) + " c " + text(15, 9), **ODD}


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_matches_equal_brute_force(spark, block_bytes):
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    docs = frame(spark, TEXTS).withColumnRenamed("lang", "matches")
    rows = match_report(match_benchmark(docs, items, block_bytes=block_bytes)).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in rows} == expected(TEXTS, ITEMS)
    longest = next(r.longest for r in rows if r.doc_id == 2)
    assert (longest.n_words, longest.item_id, longest.item_start, longest.start) == (30, 1, 0, 20)


def test_keeps_clean_documents_whole(spark):
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    docs = frame(spark, TEXTS).withColumnRenamed("lang", "matches")
    docs = docs.withColumns({"_matches": docs.doc_id, "_new": docs.doc_id})
    kept = decontaminate(docs, items)
    assert kept.columns == docs.columns
    clean = {i for i, (_, hit, _) in expected(TEXTS, ITEMS).items() if not hit}
    assert {r.doc_id: r.text for r in kept.collect()} == {i: TEXTS[i] for i in clean}
    assert decontaminate(docs, items.limit(0)).count() == docs.count()
    assert decontaminate(docs.limit(0), items).count() == 0
