import uuid
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import ODD, frame, text
from tillpoint.llm import shards
from tillpoint.session import new_work_dir


def test_balance_is_even_and_moves_little():
    sizes = {s: 1000 + s * 7919 % 997 for s in range(4000)}
    first = shards.balance(sizes, 8)
    load = Counter({d: 0 for d in range(8)})
    for s, d in first.items():
        load[d] += sizes.get(s, 0)
    assert set(first) == set(range(4096)) and max(load.values()) - min(load.values()) <= 2000
    assert shards.balance(sizes, 8, current=first) == first

    grown = shards.balance(sizes, 9, current=first)
    moved = {s for s in first if grown[s] != first[s]}
    assert {grown[s] for s in moved} == {8} and 300 < len(moved) < 520
    assert shards.balance(sizes, 8, current=grown).keys() == grown.keys()
    assert all(d < 8 for d in shards.balance(sizes, 8, current=grown).values())

    sizes[5] = 900_000  # one slot has grown far beyond the others
    again = shards.balance(sizes, 8, current=first)
    load = Counter()
    for s, d in again.items():
        load[d] += sizes.get(s, 0)
    assert again[5] == first[5] and max(load.values()) < 1.2 * sum(load.values()) / 8


def test_maps_are_versioned(spark):
    path = new_work_dir(spark, f"maps-{uuid.uuid4().hex}")
    assert shards.versions(spark, path) == []
    assert [shards.save_map(spark, {0: 1, 1: 0}, path), shards.save_map(spark, {0: 1, 1: 1}, path)] == [1, 2]
    assert {tuple(r) for r in shards.load_map(spark, path).collect()} == {(0, 1), (1, 1)}
    assert {tuple(r) for r in shards.load_map(spark, path, 1).collect()} == {(0, 1), (1, 0)}


def test_every_row_has_a_place(spark):
    docs = frame(spark, {i: text(5 + i % 40, i) for i in range(300)} | ODD | {7: ["a", "b", "a"]}).withColumnRenamed("lang", "place")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    sizes = shards.slot_sizes(docs, "doc_id", size, 64)
    shard_map = spark.createDataFrame(sorted(shards.balance(sizes, 5, 64).items()), "slot int, shard int")
    rows = shards.place_rows(docs, shard_map, slots=64).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    for shard in range(5):
        places = sorted(r.place for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    assert len({(r.doc_id, r.virtual_slot, r.shard) for r in rows}) == len({r.doc_id for r in rows})
    assert shards.place_rows(docs.limit(0), shard_map, slots=64).count() == 0
