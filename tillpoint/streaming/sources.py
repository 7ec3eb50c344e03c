"""Streaming reads of the back-office tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.schema import TABLES


BATCH_SIZE = 1 << 30  # bytes of new files that a micro-batch takes from a table


def stream_table(spark: SparkSession, table: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``table`` with its declared schema.

    A micro-batch takes new files up to ``BATCH_SIZE``, or ``max_files_per_trigger``
    of them if given. Each one looks up static tables and opens its state anew, so
    their number should follow the size of the data and not the number of files.

    ``path`` may be a folder that receives new files or a single table file;
    both are read through a glob with their parent as base path, so new
    files landing beside the first are picked up in arrival order.
    """
    reader = spark.readStream.schema(TABLES[table].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_SIZE)
    parent = path.rstrip("/").rsplit("/", 1)[0]
    return reader.option("basePath", parent).parquet(path.rstrip("/") + "*")


def run_to_end(query) -> None:
    """Wait for an available-now query to finish and surface its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
