"""JSON export in the web API's row format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def api_json_columns(df: DataFrame) -> DataFrame:
    """Re-type columns the way the API serialises rows.

    Timestamps become 'YYYY-MM-DD HH:MM:SS' strings, decimals strings with
    their scale (two places for money), booleans 1 or 0; integers and text
    are kept.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.DecimalType):
            c = c.cast("string")
        elif isinstance(f.dataType, T.BooleanType):
            c = c.cast("int")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON lines, one object per row, keeping null fields as nulls."""
    api_json_columns(df).write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_nested_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows with nested lists as JSON lines, nulls kept, zoneless times to the microsecond."""
    (df.write.mode(mode).option("ignoreNullFields", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").json(path))


def read_nested_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON lines written by ``write_nested_json`` back with their original schema."""
    return spark.read.schema(schema).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").json(path)


def read_json_lines(spark: SparkSession, path: str, key: str = "id") -> DataFrame:
    """Read written JSON lines back as text: (key, json)."""
    text = spark.read.text(path)
    return text.select(F.get_json_object("value", f"$.{key}").cast("bigint").alias(key),
                       F.col("value").alias("json"))


def export_json(df: DataFrame, path: str, key: str = "id") -> DataFrame:
    """Write ``df`` as API-style JSON lines to ``path`` and return them read back as (key, json)."""
    write_json(df, path)
    return read_json_lines(df.sparkSession, path, key)
