"""Writing several outputs of one job as a unit that a rerun never writes twice."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

COMMIT_MARK = "_committed"


def is_committed(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.parquet(f"{folder}/{COMMIT_MARK}").limit(1).collect()
        return True
    except AnalysisException:
        return False


def publish(outputs: dict[str, DataFrame], folder: str) -> bool:
    """Write each output to ``folder/<name>``, then a commit mark; skip everything if already committed.

    Outputs must be deterministic functions of their inputs, so a run that
    stopped half-way rewrites the same rows (mode overwrite) before the mark
    is written. Returns False when the folder was already committed.
    """
    spark = next(iter(outputs.values())).sparkSession
    if is_committed(spark, folder):
        return False
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    spark.createDataFrame([(len(outputs),)], "outputs int").write.mode("overwrite").parquet(f"{folder}/{COMMIT_MARK}")
    return True
