"""The audit log of master data: every value that a request changed."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators import changes
from tillpoint.sources import requests as rq


def value_changes(table: str, current: DataFrame, api_requests: DataFrame,
                  parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per request and column of one table: seq, column_name, table_name, row_id, old_value, new_value.

    Values are given as text: money with two decimals, flags as true or false.
    """
    spec = changes.UPDATES[table]
    written = changes.accepted_updates(spec, current, api_requests, parents)
    history = changes.with_old_values(spec.columns, current, written).where("_changed")
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"_old.{c}").cast("string").alias("old_value"),
                                F.col(c).cast("string").alias("new_value")) for c in spec.columns))
    edits = history.select("seq", F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.inline(values))
    deletes = changes.first_deletes(table, current, api_requests).select(
        "seq", F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit("active").alias("column_name"),
        F.col("was_active").cast("string").alias("old_value"), F.lit("false").alias("new_value"))
    return edits.where("old_value is distinct from new_value").unionByName(deletes)


def change_log(tables: dict[str, DataFrame], api_requests: DataFrame) -> DataFrame:
    """Who changed which value of which row, when, from what to what, over all updates and deletes of the log.

    ``tables`` holds the master tables before the log. Requests apply in seq
    order under the rules of ``apply_updates`` and ``soft_delete_rows``, so each
    old value is the new value of the change before it. ``updated_at`` is left out.
    """
    with ThreadPoolExecutor(len(changes.UPDATES)) as pool:  # tables do not wait for each other
        parts = list(pool.map(lambda t: value_changes(t, tables[t], api_requests, tables), changes.UPDATES))
    found = reduce(lambda a, b: a.unionByName(b), parts)
    who = rq.distinct_requests(api_requests.where(F.col("method").isin("PUT", "DELETE"))).select(
        "seq", "user_id", "ip_address", F.col("received_at").alias("changed_at"))
    return found.join(who, "seq").select("seq", "column_name", "table_name", "row_id", "old_value", "new_value",
                                         "user_id", "ip_address", "changed_at")
