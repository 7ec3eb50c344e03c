"""Streams must equal their batch counterparts, over several micro-batches and a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.oracle import assert_same
from tests.test_plans import plan_of
from tillpoint.plans import jobs
from tillpoint.plans.jobs import _load
from tillpoint.streaming import daily, sessions
from tillpoint.streaming.sources import run_to_end, stream_table


def _split(df, order_col, bounds, folder):
    """Write ``df`` as one Parquet file per range of ``order_col`` into ``folder``, in order."""
    os.makedirs(folder, exist_ok=True)
    edges = [None] + list(bounds) + [None]
    paths = []
    for i in range(len(edges) - 1):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) < edges[i + 1])
        path = f"{folder}/chunk-{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _deliver(chunk_dir, inbox, name):
    """Move a chunk's single data file into a stream's inbox folder."""
    part = next(f for f in sorted(os.listdir(chunk_dir)) if f.startswith("part-"))
    os.rename(f"{chunk_dir}/{part}", f"{inbox}/{name}.parquet")


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _shuffled(df, n, folder):
    """Write ``df`` as ``n`` files of rows in no order."""
    df.withColumn("_r", F.pmod(F.hash("id" if "id" in df.columns else "seq"), F.lit(n))).createOrReplaceTempView("unordered")
    spark = df.sparkSession
    for k in range(n):
        spark.table("unordered").where(F.col("_r") == k).drop("_r").coalesce(1).write.parquet(f"{folder}/chunk-{k}")


def test_stream_daily_sales_with_lines_before_and_after_invoices(spark, small_dir):
    t = _load(spark, small_dir, "invoices", "invoice_lines", "outlets")
    work = tempfile.mkdtemp(prefix="daily-")
    inv_dir, line_dir = f"{work}/inv", f"{work}/lines"
    # invoices arrive in id order, lines in reverse so many come before their invoice
    os.makedirs(inv_dir)
    for k, chunk in enumerate(_split(t["invoices"], "id", [300, 600], f"{work}/isrc")):
        _deliver(chunk, inv_dir, f"c{k}")
    _split(t["invoice_lines"].withColumn("_r", -F.col("id")), "_r", [-1500, -700], f"{work}/lsrc")
    os.makedirs(line_dir)
    for k in range(2):
        _deliver(f"{work}/lsrc/chunk-{k}", line_dir, f"c{k}")

    def run():
        run_to_end(daily.start_daily_sales(stream_table(spark, "invoices", inv_dir, 1), stream_table(spark, "invoice_lines", line_dir, 1),
                                           t["outlets"], f"{work}/sink", f"{work}/ck"))

    run()
    _deliver(f"{work}/lsrc/chunk-2", line_dir, "c2")  # after a stop, lines of invoices that came before it
    run()
    assert_same(daily.daily_sales(spark.read.parquet(f"{work}/sink")), small_dir, daily.DAILY_SALES_SQL)


def test_daily_sales_run_without_python(spark, small_dir):
    plan = plan_of(daily.daily_sales_deltas(*_load(spark, small_dir, "invoices", "invoice_lines", "outlets").values()))
    assert "Join" in plan and "Pandas" not in plan and "Python" not in plan


def test_the_number_of_micro_batches_does_not_follow_the_number_of_files(spark, small_dir):
    t = _load(spark, small_dir, "invoices")
    work = tempfile.mkdtemp(prefix="files-")
    t["invoices"].repartition(12).write.parquet(f"{work}/invoices.parquet")
    stream = jobs._stream(spark, work, "invoices").select("id")
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start(f"{work}/out")
    run_to_end(query)
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [t["invoices"].count()]
