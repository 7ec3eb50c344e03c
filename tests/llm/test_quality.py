import re

from pyspark.sql import functions as F

from tests.llm.corpus import ODD, frame, text
from tillpoint.llm.quality import apply_cascade, judge_quality, text_statistics


def expected(t):
    t = t or ""
    w = re.findall("[^\x20\x09-\x0d]+", t)
    seen = {}
    for a in range(len(w) - 7):
        seen.setdefault(tuple(w[a:a + 8]), []).append(a)
    repeated = {x for at in seen.values() if len(at) > 1 for a in at for x in range(a, a + 8)}
    lines = [x for x in t.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated)


TEXTS = {1: text(60, 1), 2: text(20, 2) + " " + text(20, 2), 3: "a b c d e f g h\x0ba b c d e f g h i", 4: "é# x | *\n\n é \n é ",
         5: text(40, 3) + "\n" + text(40, 3), 6: "LOUD " * 7 + text(30, 4).upper(), **ODD}


def test_statistics_equal_brute_force(spark):
    rows = text_statistics(frame(spark, TEXTS).withColumnRenamed("lang", "n_words")).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: expected(t) for i, t in TEXTS.items()}


def test_verdict_does_not_depend_on_the_order_of_rules(spark):
    docs = frame(spark, TEXTS)
    rows = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert rows[1].kept and not rows[2].kept and not rows[6].kept and not rows[900].kept
    rules = {"short": F.length("text") < 10, "odd": F.col("doc_id") % 2 == 1}
    one, two = (apply_cascade(docs, rules, order) for order in (["short", "odd"], ["odd", "short"]))
    kept = [{r.doc_id for r in x.where("rejected_by is null").collect()} for x in (one, two)]
    assert kept[0] == kept[1]
    assert one.where("doc_id = 903").first().rejected_by == "short" and two.where("doc_id = 903").first().rejected_by == "odd"


def test_empty_table(spark):
    assert judge_quality(frame(spark, TEXTS).limit(0)).count() == 0
