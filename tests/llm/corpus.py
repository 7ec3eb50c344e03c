"""Small made-up corpora for the tests: random words, with copies, near copies and odd rows."""

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sa", "to", "vi") for b in ("ban", "der", "fi", "gol", "hu", "jen", "pas", "rit")]
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def text(n: int, seed: int) -> str:
    r = random.Random(seed)
    words = [r.choice(WORDS) + r.choice(WORDS) for _ in range(n)]
    return "".join(w + ("\n" if i % 15 == 14 else " ") for i, w in enumerate(words)).strip()


def change(old: str, words: int, seed: int) -> str:
    r = random.Random(seed)
    new = old.split(" ")
    for _ in range(words):
        new[r.randrange(len(new))] = r.choice(WORDS)
    return " ".join(new)


def frame(spark, texts: dict):
    """A documents table; ids may map to a list of texts, for rows that repeat an id."""
    rows = [(i, t, "en", f"src{(i or 0) % 3}", len(t or "")) for i, own in texts.items()
            for t in (own if isinstance(own, list) else [own])]
    return spark.createDataFrame(rows, DOCS)


ODD = {900: None, 901: "", 902: " \n\t ", 903: "one", 904: "x" * 200_000, 905: "the " * 3000, None: "without an id at all"}
