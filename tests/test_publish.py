import tempfile

from pyspark.sql import functions as F

from tillpoint.plans.jobs import _load
from tillpoint.sources import requests as rq
from tillpoint.sources.publish import is_committed, publish


def test_publish_writes_once(spark):
    out = tempfile.mkdtemp(prefix="publish-") + "/run"
    first = {"a": spark.range(3), "b": spark.range(5)}
    assert publish(first, out) is True
    assert is_committed(spark, out)
    assert publish({"a": spark.range(100), "b": spark.range(100)}, out) is False
    assert spark.read.parquet(f"{out}/a").count() == 3 and spark.read.parquet(f"{out}/b").count() == 5


def test_quarantine_keeps_raw_bodies(spark, sf_dir):
    reqs = _load(spark, sf_dir, "api_requests")["api_requests"]
    classified, quarantine = rq.parse_requests(reqs)
    bad = classified.where(~F.col("body_ok")).count()
    assert bad > 0 and quarantine.count() == bad
    assert quarantine.where(F.col("body").isNull()).count() == 0
    assert classified.count() == reqs.select("seq").distinct().count()
