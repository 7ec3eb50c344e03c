import math
from collections import Counter

from tests.llm.corpus import ODD, frame
from tillpoint.llm.mixing import mix_sources, repetition_rates


def test_table_is_the_poisson_distribution(spark):
    docs = frame(spark, {i: "x" * 10 for i in range(99)})
    row = next(r for r in repetition_rates(docs, {"src0": 3.0, "src1": 1.0}).collect() if r.source == "src0")
    assert math.isclose(row.rate, 2.25) and row.pieces == 1
    for k in range(8):
        assert math.isclose(row.below[k], sum(math.exp(-2.25) * 2.25**i / math.factorial(i) for i in range(k + 1)))


def test_sources_reach_their_weights(spark):
    docs = frame(spark, {i: "x" * 10 for i in range(6000)}).withColumnRenamed("lang", "copy")
    mixed = mix_sources(docs, {"src0": 0.6, "src1": 0.4}).collect()
    n = Counter(r.source for r in mixed)
    assert abs(n["src0"] - 3600) < 250 and abs(n["src1"] - 2400) < 200 and not n["src2"]
    assert max(r.copy for r in mixed) > 3 and len({(r.doc_id, r.copy) for r in mixed}) == len(mixed)
    again = mix_sources(docs, {"src0": 0.6, "src1": 0.4}).collect()
    assert Counter((r.doc_id, r.copy) for r in mixed) == Counter((r.doc_id, r.copy) for r in again)
    order = [r.doc_id for r in mixed]
    assert sum(a < b for a, b in zip(order, order[1:], strict=False)) < 0.6 * len(order)


def test_large_rates_and_odd_rows(spark):
    docs = frame(spark, {1: "a", 2: "b" * 5000, **ODD})
    assert mix_sources(docs.where("doc_id = 1 or doc_id = 2"), {"src1": 1.0}).count() > 4500
    mixed = {(r.doc_id, r.text) for r in mix_sources(docs).collect()}
    assert mixed and mixed <= {(r.doc_id, r.text) for r in docs.collect()}
    assert mix_sources(docs.limit(0)).count() == 0
