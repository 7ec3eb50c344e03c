import random
import re

import xxhash

from tests.llm.corpus import ODD, change, frame, text
from tillpoint.llm import groups
from tillpoint.llm.graph import connected_components
from tillpoint.llm.simhash import keep_one_per_group, link_fingerprints, near_duplicate_groups


def brute_print(t):
    w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    h = [xxhash.xxh64_intdigest(" ".join(w[a:a + 4]).encode(), 42) for a in range(max(1, len(w) - 3))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def brute_groups(prints, near):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if group[i] < group[j] and near(prints[i], prints[j]):
                    group[j], changed = group[i], True
    return group


BASE = text(400, 1)
TEXTS = {1: BASE, 2: BASE.upper(), **{i: change(BASE, 2, i) for i in range(3, 12)}, **{i: text(60, i) for i in range(20, 40)},
         **{k: v for k, v in ODD.items() if k is not None}}


def test_groups_equal_brute_force(spark):
    prints = {i: brute_print(t) for i, t in TEXTS.items()}
    expected = brute_groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    rows = near_duplicate_groups(frame(spark, TEXTS)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (prints[i], expected[i]) for i in TEXTS}
    kept = keep_one_per_group(frame(spark, TEXTS).withColumnRenamed("lang", "fingerprint"))
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_dense_groups_in_tiles(spark, monkeypatch):
    """A ball of close fingerprints and many far ones, with tiles far smaller than the ball."""
    monkeypatch.setattr(groups, "TILE", 8)
    r = random.Random(3)
    centre = r.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 3))) for _ in range(60)} | {r.getrandbits(64) for _ in range(60)}
    prints = {p: p for p in prints}
    signed = {p - 2**64 if p >> 63 else p: p for p in prints}
    rows = link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), 4).collect()
    assert all((signed[x.a] ^ signed[x.b]).bit_count() <= 4 for x in rows)
    links = {(signed[x.a], signed[x.b]) for x in rows} | {(signed[x.b], signed[x.a]) for x in rows}
    assert brute_groups(prints, lambda a, b: (a, b) in links) == brute_groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 301), (301, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}, 300: 300, 301: 300}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
