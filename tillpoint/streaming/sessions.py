"""Sessions opened from login requests as the request log streams in.

Repeated deliveries of a request are dropped by streaming de-duplication on
seq (its state is checkpointed, so a copy arriving in a later micro-batch or
after a restart opens nothing). Tokens derive from a secret stored once in
the checkpoint folder, so a replayed micro-batch writes the same tokens.
"""

from __future__ import annotations

import secrets

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators.accounts import login_requests, resolve_logins, session_records


def token_secret(spark: SparkSession, checkpoint: str) -> str:
    """The secret kept beside the stream's checkpoint, created on first use."""
    path = f"{checkpoint.rstrip('/')}/_token_secret"
    try:
        return spark.read.parquet(path).first()["secret"]
    except AnalysisException:
        spark.createDataFrame([(secrets.token_hex(32),)], "secret string").coalesce(1).write.parquet(path)
        return spark.read.parquet(path).first()["secret"]


def sessions_stream(api_requests: DataFrame, staff: DataFrame, admins: DataFrame, secret: str) -> DataFrame:
    return session_records(resolve_logins(login_requests(api_requests), staff, admins), secret)


def start_sessions(api_requests: DataFrame, staff: DataFrame, admins: DataFrame, sink: str, checkpoint: str,
                   available_now: bool = True):
    secret = token_secret(api_requests.sparkSession, checkpoint)
    stream = sessions_stream(api_requests, staff, admins, secret)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{checkpoint.rstrip('/')}/query"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)
