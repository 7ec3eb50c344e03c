"""Quality rules as a short-circuit cascade, in native expressions only.

Word counts, symbols, repeated lines and repeated 8-word windows are computed
inside each row with array functions, so documents are never exploded or
shuffled. The rules beyond the basic ones are ordered by rejections per unit of
cost, both estimated on a sample, and evaluated lazily: a document stops at the
first rule that rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.batches import unused_name

WINDOW = 8


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to every document.

    Words are runs without ASCII white space; null and empty texts have none.
    ``n_dup_lines`` counts lines that hold a word and equal an earlier line;
    ``n_repeat_words`` counts the words inside windows of 8 words that
    occur twice or more in the text. Columns of these names are replaced.
    """
    # Helper columns start with an underscore; the table's own ones of that kind step aside.
    aside = {c: unused_name(docs, f"own{c}") for c in docs.columns if c.startswith("_")}
    body = F.coalesce(F.col(aside.get(text, text)), F.lit(""))
    # One blank between words makes the split a plain search instead of a regular expression.
    spaced = body
    for c in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    rows = docs.withColumnsRenamed(aside).withColumn("_spaced", spaced).withColumns({
        "_words": F.filter(F.split("_spaced", " "), lambda w: w != ""),
        "_lines": F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\f\r")) != ""),
        "word_chars": F.length(F.replace("_spaced", F.lit(" "), F.lit(""))).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long"),
    })
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_run": F.transform("_words", lambda w: F.xxhash64(w)),
    }).drop("_spaced", "_words", "_lines")
    # Hashes of runs of 1, 2, 4 and 8 words, each made from two of half the length.
    # zip_with fills up with nulls, so the last runs are cut off at the end.
    length = 1
    while length < WINDOW:
        rows = rows.withColumn("_run", F.zip_with("_run", F.slice("_run", length + 1, F.size("_run")),
                                                  lambda a, b: F.xxhash64(a, b)))
        length *= 2
    rows = rows.withColumn("_windows", F.slice("_run", 1, F.greatest(F.lit(0), F.size("_run") - (WINDOW - 1)))).drop("_run")
    # Only texts with a repeated window have their windows sorted.
    rows = rows.withColumn("_sorted", F.when(
        F.size("_windows") > F.size(F.array_distinct("_windows")),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    # A window is repeated if it equals its neighbour before or after it in sorted order.
    head = F.expr("slice(_sorted, 1, size(_sorted) - 1)")
    tail = F.expr("slice(_sorted, 2, size(_sorted) - 1)")
    rows = rows.withColumn("_at", F.when(F.col("_sorted").isNotNull(), F.sort_array(F.array_distinct(F.flatten(
        F.zip_with(head, tail, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
                   .otherwise(F.array().cast("array<int>"))))))))
    covered = F.aggregate(
        "_at", F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda s, i: F.struct((s["n"] + i + WINDOW - F.greatest(s["to"], i)).alias("n"), (i + WINDOW).alias("to")),
        lambda s: s["n"])
    return (rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_windows", "_sorted", "_at").withColumnsRenamed({new: old for old, new in aside.items()}))


def basic_failure(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Too few words, or too many of them inside repeated windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def default_rules(text: str = "text") -> dict[str, Column]:
    """Rejecting conditions over ``text_statistics`` and the text itself."""
    body, n = F.coalesce(F.col(text), F.lit("")), F.col("n_words")
    return {
        "word length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n),
        "symbols": 5 * F.col("n_symbols") > n,
        "repeated lines": 10 * F.col("n_dup_lines") > 3 * F.size(F.split(body, "\n")),
        "shouting": 2 * F.regexp_count(body, F.lit("\\p{Lu}")) > F.col("word_chars"),
    }


def order_rules(rows: DataFrame, rules: Mapping[str, Column], sample_rows: int = 2000) -> list[str]:
    """Rule names by rejections per second, estimated on up to ``sample_rows`` rows.

    Each rule runs once over the sample, on the executors. A rule that rejects
    nothing there comes last; ties keep the given order. The order changes only
    the work done, never which documents are kept.
    """
    sample = rows.limit(sample_rows).cache()
    try:
        sample.count()
        worth = {}
        for name, rule in rules.items():
            began = time.perf_counter()
            rejected = sample.where(rule).count()
            worth[name] = rejected / max(time.perf_counter() - began, 1e-6)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -worth[name])


def apply_cascade(rows: DataFrame, rules: Mapping[str, Column], order: list[str]) -> DataFrame:
    """Add ``rejected_by``: the first rule in ``order`` that rejects the row, else null.

    A condition that is null does not reject. With no rules every row is kept.
    """
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(rules[name], F.lit(name)).otherwise(verdict)
    return rows.withColumn("rejected_by", verdict)


def judge_quality(docs: DataFrame, text: str = "text", sample_rows: int = 2000,
                  rules: Mapping[str, Column] | None = None) -> DataFrame:
    """All columns of ``docs``, the statistics, ``base_failed``, ``rejected_by`` and ``kept``.

    An empty table gives an empty result. Repeated rows are judged alike.
    """
    rules = default_rules(text) if rules is None else rules
    # The first rows of a table may come from one source; spread the sample over its files.
    share = text_statistics(docs.sample(0.02, seed=7), text)
    order = order_rules(share, rules, sample_rows)
    rows = text_statistics(docs, text).withColumn("base_failed", basic_failure())
    return apply_cascade(rows, rules, order).withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
