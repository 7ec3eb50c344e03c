"""Columns that are called like the helper columns of an operator come through unharmed."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import frame, text
from tillpoint.llm import lines, mixing, pii, quality, simhash, toxicity

NAMES = ["_id", "_repeated", "_lines", "_source", "_pieces", "_below", "_count", "_spans", "_kept", "_words", "_run", "_at"]


@pytest.mark.parametrize("operator", [lines.drop_repeated_lines, mixing.mix_sources, pii.sanitise, quality.judge_quality,
                                      simhash.keep_one_per_group], ids=lambda f: f.__name__)
def test_keeps_columns_of_helper_names(spark, operator):
    docs = frame(spark, {i: text(30, 7000 + i) for i in range(6)})
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in NAMES})
    rows = operator(docs).collect()
    assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in NAMES)


def test_labels_other_than_0_and_1_teach_nothing(spark):
    docs = frame(spark, {i: text(30, 7100 + i) for i in range(6)})
    labels = spark.createDataFrame([(i, i) for i in range(6)], "doc_id bigint, toxic int")
    assert toxicity.score_toxicity(docs, labels).count() == 6
