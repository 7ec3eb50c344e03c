import random

from tests.llm.corpus import ODD, frame, text
from tillpoint.llm.lines import allowed_edits, drop_repeated_lines, segment_keys, within


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_banded_distance():
    r = random.Random(1)
    for _ in range(3000):
        a, b = ("".join(r.choice("ab") for _ in range(r.randint(0, 9))) for _ in range(2))
        assert [within(a, b, k) for k in range(4)] == [distance(a, b) <= k for k in range(4)]


def test_near_lines_share_a_key():
    r = random.Random(2)
    for _ in range(500):
        a = "".join(r.choice("abcdefgh é") for _ in range(r.randint(20, 100)))
        b = list(a)
        for _ in range(r.randint(1, 2)):
            i = r.randrange(len(b))
            b[i:i + 1] = r.choice((["x"], [], [b[i], "q"]))
        b = "".join(b)
        if distance(a, b) <= allowed_edits(min(len(a), len(b)), 2):
            at, key, _ = segment_keys([a, b], 2)
            assert set(key[at == 0].tolist()) & set(key[at == 1].tolist())


def test_drops_repeated_and_nearly_repeated_lines(spark):
    line, own = "All rights reserved by the made-up company of 2019.", [text(12, i) for i in range(6)]
    texts = {1: f"{own[0]}\n{line}\n\nshort", 2: f"{line.replace('2019', '2020')}\n{own[1]}\nshort", 3: f"{own[2]}\n{own[2]}\nshirt",
             4: line.replace("2019", "2021"), 5: f"{own[3]}\n\n", **ODD, 906: "one"}
    docs = frame(spark, texts).withColumnRenamed("lang", "n_dropped").withColumnRenamed("source", "repeated")
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    expected = {i: (t, 0) for i, t in texts.items() if i not in (4, 906)}
    expected |= {2: (own[1], 2), 3: (f"{own[2]}\nshirt", 1)}
    assert got == expected
    assert drop_repeated_lines(docs.limit(0)).count() == 0
