import random

from tests.llm.corpus import ODD, frame, text
from tillpoint.llm.secrets import common_words, find_candidates, score_candidates, train_filter


def hexes(n, seed):
    r = random.Random(seed)
    return "7" + "".join(r.choice("0123456789abcdef") for _ in range(n - 1))


# The credentials are made up.
TEXTS = {i: f"{text(8, i)} " + (f'password={hexes(24, i)}' if i % 2 else f"commit {hexes(40, i)}") + f" {text(8, i + 900)}" for i in range(200)}


def test_candidates(spark):
    docs = frame(spark, {1: f"see token='{hexes(20, 1)}';k={hexes(16, 2)} end", 2: hexes(15, 3), **ODD, 3: [hexes(16, 4)] * 2})
    rows = find_candidates(docs.withColumnRenamed("lang", "value")).collect()
    got = sorted((r.doc_id, r.word, r.part, r.value, tuple(r.beside)) for r in rows)
    assert got == [(1, 2, 0, hexes(20, 1), ("token", "see", "end")), (1, 2, 1, hexes(16, 2), ("token", "see", "end")),
                   (3, 1, 0, hexes(16, 4), ()), (3, 1, 0, hexes(16, 4), ())]


def test_forest_sorts_out_false_findings(spark):
    docs = frame(spark, TEXTS | ODD)
    found, words = find_candidates(docs), common_words(docs, most=50)
    labelled = found.where("doc_id % 5 != 0").selectExpr("*", "doc_id % 2 = 1 as is_secret")
    scored = score_candidates(found, train_filter(labelled, words), words).where("doc_id % 5 = 0").collect()
    assert len(scored) == 40 and sum(r.is_secret == (r.doc_id % 2 == 1) for r in scored) >= 39
    assert train_filter(labelled.where("is_secret"), words) is None
    assert score_candidates(found, None, []).where("is_secret").count() == found.count()
    assert find_candidates(docs.limit(0)).count() == 0
