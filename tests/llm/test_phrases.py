import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import ODD, frame
from tillpoint.llm import phrases


def pieces(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for p in re.split("[.,;:!?\n-\r]", text) if (w := re.findall("[^ \t]+", p))]


def brute_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for w in pieces(text):
            counts[lang or "und", 0, ""] += len(w)
            for k in range(1, max_words + 1):
                counts.update((lang or "und", k, " ".join(w[i:i + k])) for i in range(len(w) - k + 1))
    return counts


def brute_collocations(rows, min_count, max_words, top):
    counts = brute_counts(rows, max_words)
    found = {}
    for (lang, k, phrase), a in counts.items():
        if k < 2 or a < min_count:
            continue
        w = phrase.split(" ")
        cuts = []
        for i in range(1, k):
            left, right = counts[lang, i, " ".join(w[:i])], counts[lang, k - i, " ".join(w[i:])]
            cuts.append((1000000 * a * a // (left * right), i, left, right))
        found[lang, phrase] = (a, *min(cuts))
    out = set()
    for lang in {lang for lang, _ in found}:
        own = []
        for (other, phrase), (a, score, _, left, right) in found.items():
            inside = [b for (x, longer), (b, *_) in found.items() if x == lang and longer != phrase
                      and f" {phrase} " in f" {longer} " and 2 * b >= a]
            if other == lang and not inside:
                own.append((-score, -a, phrase.encode(), phrase, left, right))
        for rank, (score, a, _, phrase, left, right) in enumerate(sorted(own)[:top], 1):
            out.add((lang, rank, phrase, -a, left, right, counts[lang, 0, ""], -score))
    return out


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    words = ["the", "of", "New", "york", "times", "a\x00b", "ça", "\x85", "b c", "x"]
    made = {i: "".join(r.choice(words) + r.choice([" ", " ", "  ", "\t", " ", ", ", "\n", "."]) for _ in range(120))
            for i in range(40)}
    return made | {i: t for i, t in ODD.items() if i != 904} | {50: ["New York Times again"] * 12}


def rows_of(docs):
    return [(r.lang, r.text) for r in docs.collect()]


@pytest.mark.parametrize(("shards", "max_words", "at_once"), [(1, 3, 50), (2, 3, 4_000_000), (3, 4, 500)])
def test_counts_equal_brute_force(spark, texts, monkeypatch, shards, max_words, at_once):
    monkeypatch.setattr(phrases, "TOKENS_AT_ONCE", at_once)
    docs = frame(spark, texts).selectExpr("text", "if(doc_id % 3 = 0, null, if(doc_id % 3 = 1, 'en', 'fr')) lang", "1 as n")
    counts = brute_counts(rows_of(docs), max_words)
    got = phrases.count_phrases(docs, 12, max_words, shards).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == {(*key, n) for key, n in counts.items() if n >= 12 or not key[1]}


@pytest.mark.parametrize("max_words", [3, 4])
def test_collocations_equal_brute_force(spark, texts, max_words):
    docs = frame(spark, texts).selectExpr("text", "if(doc_id % 2 = 0, null, 'en') lang")
    got = phrases.collocations(docs, 10, max_words, top=60).collect()
    expected = brute_collocations(rows_of(docs), 10, max_words, 60)
    assert len(got) == len(expected) > 80 and {tuple(r) for r in got} == expected


def test_large_counts_are_scored_exactly(spark):
    row = spark.sql("select 3000000007L a, 3000000019L l, 3000000037L r")
    score = row.select(phrases.score("a", "l", "r")).first()[0]
    assert score == 1000000 * 3000000007**2 // (3000000019 * 3000000037)


def test_no_texts(spark):
    docs = frame(spark, {1: None, 2: ""})
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0
