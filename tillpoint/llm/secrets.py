"""Secrets in texts: candidates by form, and a random forest that sorts out the false ones.

Everything runs as native expressions and Spark ML. The forest learns from
findings that somebody has labelled: how long a candidate is, how its kinds of
characters change, how much of it common words cover, where it was found and
which words stand beside it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sixteen characters and more of an encoding, with a digit among them.
CANDIDATE = "(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"
BLANK = "[ \\t\\n\\x0B\\f\\r]+"


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """One row per candidate: ``doc_id``, ``path``, ``word`` and ``part`` (where it is), ``value``, ``beside``.

    ``beside`` holds what stands before it in the same word, and the two words
    before and the one after, as lower-case letters. Null and empty texts have no
    candidates; a null path stays null. Rows that repeat an id are scanned one by one.
    """
    rows = docs.where(F.col(text).rlike(CANDIDATE)).select(
        F.col(doc_id).alias("doc_id"), F.col(path).cast("string").alias("path"), F.split(text, BLANK).alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.struct((i + 1).alias("at"), w.alias("word"))),
                      lambda p: p["word"].rlike(CANDIDATE))
    rows = rows.select("doc_id", "path", "words", F.size("words").alias("n"), F.explode(places).alias("place"))
    values = F.regexp_extract_all(F.col("place.word"), F.lit(CANDIDATE), F.lit(0))
    near = F.concat(F.array(F.regexp_extract(F.col("place.word"), "^(.*?)" + CANDIDATE, 1)),
                    F.slice("words", F.greatest(F.lit(1), F.col("place.at") - 2), F.least(F.lit(2), F.col("place.at") - 1)),
                    F.slice("words", F.col("place.at") + 1, 1))
    near = F.filter(F.transform(near, lambda w: F.regexp_replace(F.lower(w), "[^a-z]+", "")), lambda w: w != "")
    rows = rows.select("doc_id", "path", F.col("place.at").alias("word"), near.alias("beside"), F.posexplode(values).alias("part", "value"))
    return rows.select("doc_id", "path", "word", "part", "value", "beside")


def common_words(docs: DataFrame, text: str = "text", most: int = 2000) -> list[str]:
    """The words of 3 to 12 letters that stand in most documents: a dictionary of fixed size."""
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower(text), "[^a-z]+"))).alias("word"))
    words = words.where(F.length("word").between(3, 12)).groupBy("word").agg(F.count("*").alias("n"))
    return [r.word for r in words.orderBy(F.desc("n"), "word").limit(most).collect()]


def add_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Numbers and tokens that the forest reads."""
    size = F.length("value")
    runs = F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))
    known = F.aggregate(F.array_intersect(runs, F.lit(dictionary or [""])), F.lit(0), lambda n, w: n + F.length(w))
    count = {
        "digits": "[0-9]", "capitals": "[A-Z]", "beyond_hex": "[g-zG-Z+/_-]",
        "letter_to_digit": "(?<=[A-Za-z])[0-9]", "digit_to_letter": "(?<=[0-9])[A-Za-z]",
        "case_changes": "(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]",
    }
    shares = {name: F.regexp_count("value", F.lit(pattern)) / size for name, pattern in count.items()}
    tokens = F.concat(F.coalesce("beside", F.array().cast("array<string>")),
                      F.array(F.concat(F.lit("path:"), F.coalesce("path", F.lit("")))))
    return found.withColumns({**shares, "size": size.cast("double"), "covered": known / size, "tokens": tokens})


NUMBERS = ["size", "covered", "digits", "capitals", "beyond_hex", "letter_to_digit", "digit_to_letter", "case_changes"]


def train_filter(findings: DataFrame, dictionary: list[str], label: str = "is_secret", max_findings: int = 50_000,
                 trees: int = 40, seed: int = 0) -> PipelineModel | None:
    """Learn from labelled findings, about ``max_findings`` at most, chosen by a hash of their values.

    Rows without a label teach nothing. Without findings of both kinds there is
    nothing to learn, and no filter is returned.
    """
    rated = findings.where(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("double"))
    kinds = {r.label: r["count"] for r in rated.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return None
    share = min(1.0, max_findings / sum(kinds.values()))
    rated = rated.where(F.pmod(F.xxhash64("value", "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=128, binary=True),
        VectorAssembler(inputCols=[*NUMBERS, "hashed"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed, featureSubsetStrategy="onethird"),
    ]).fit(add_features(rated, dictionary))


def score_candidates(found: DataFrame, model: PipelineModel | None, dictionary: list[str]) -> DataFrame:
    """All columns of ``found``, ``score`` (probability of a real secret) and ``is_secret``.

    Without a model every candidate counts as a secret, with a null score.
    """
    if model is None:
        return found.withColumns({"score": F.lit(None).cast("double"), "is_secret": F.lit(True)})
    rated = model.transform(add_features(found, dictionary))
    return rated.withColumn("score", vector_to_array("probability")[1]).withColumn(
        "is_secret", F.col("score") >= 0.5).select(*found.columns, "score", "is_secret")
