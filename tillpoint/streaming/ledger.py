"""Streaming stock ledger: balances kept as sums per product and hour.

Sale and purchase lines arrive as one stream, in any order. A batch appends its
movements and, for every product and hour, the sum of their changes. The balance
of a movement is the opening stock, plus the sums of the hours before, plus the
movements before it in its own hour, counted when the ledger is read. So a late
line shifts all later balances by one sum, and no earlier movement is read or
written again, however many batches there are. A product on a tenth of all lines
is spread over its hours.

Everything of batch N is written under ``epoch=N`` with overwrite, then a commit
mark, so a replayed batch rewrites the same rows, and only committed batches are
read. Movements lie in folders by month.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.operators.stock import LEDGER_ORDER, hour_bucket, line_movements, with_either_user
from tillpoint.schema import MOVEMENT_COLUMNS, TABLES

HOUR = ["product_id", "hour"]


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _committed(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    """The rows of ``name`` that committed micro-batches wrote, with their ``epoch``."""
    rows, marks = _read(spark, f"{out}/{name}"), _read(spark, f"{out}/_commits")
    if rows is None or marks is None:
        return None
    return rows.join(marks.distinct(), "epoch", "left_semi")


class LedgerBatches:
    """The ``foreachBatch`` function of the ledger stream."""

    def __init__(self, products: DataFrame, invoices: DataFrame, purchase_orders: DataFrame, out: str,
                 bucket_hours: int = 1):
        self.opening = products.select(F.col("id").alias("product_id"), F.col("stock_qty").cast("bigint").alias("opening"))
        self.invoices = invoices
        self.purchase_orders = purchase_orders
        self.out = out.rstrip("/")
        self.bucket_hours = bucket_hours

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        marks = _read(spark, f"{self.out}/_commits")
        if marks is not None and not marks.where(F.col("epoch") == epoch).isEmpty():
            return
        month = F.coalesce(F.date_format("moved_at", "yyyy-MM"), F.lit("none"))
        lines = batch.join(self.opening, "product_id").withColumns(
            {"hour": hour_bucket("moved_at", self.bucket_hours), "month": month, "line": F.monotonically_increasing_id()})
        movements = with_either_user(lines.drop("opening"), self.invoices, self.purchase_orders)
        (movements.hint("rebalance", "month").sortWithinPartitions("month", *HOUR)
         .write.mode("overwrite").partitionBy("month").parquet(f"{self.out}/movements/epoch={epoch}"))
        sums = lines.groupBy(*HOUR, "opening").agg(F.sum("delta").alias("change"), F.count("*").alias("moves"))
        sums.write.mode("overwrite").parquet(f"{self.out}/_state/hours/epoch={epoch}")
        spark.createDataFrame([(epoch,)], "epoch long").write.mode("append").parquet(f"{self.out}/_commits")


def start_ledger(sale_lines: DataFrame, purchase_lines: DataFrame, products: DataFrame, invoices: DataFrame,
                 purchase_orders: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Start the ledger stream; movements land under ``out/movements``."""
    lines = line_movements(None, sale_lines, None, purchase_lines)
    writer = (lines.writeStream.foreachBatch(LedgerBatches(products, invoices, purchase_orders, out))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _hours(spark: SparkSession, out: str) -> DataFrame:
    """Every product's hours: opening stock, change and number of moves."""
    return _committed(spark, out.rstrip("/"), "_state/hours").groupBy(*HOUR).agg(
        F.max_by("opening", "epoch").alias("opening"), F.sum("change").alias("change"), F.sum("moves").alias("moves"))


def current_balances(spark: SparkSession, out: str) -> DataFrame:
    """Stock and number of movements of every product that has moved, from the hourly sums alone."""
    return _hours(spark, out).groupBy("product_id").agg(
        (F.first("opening") + F.sum("change")).alias("stock_qty"), F.sum("moves").alias("moves"))


def streamed_movements(spark: SparkSession, out: str) -> DataFrame:
    """All movements of committed micro-batches with their balances as of now."""
    written = _committed(spark, out.rstrip("/"), "movements")
    if written is None:
        return spark.createDataFrame([], TABLES["stock_movements"].schema)
    earlier = Window.partitionBy("product_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = _hours(spark, out).select(
        *HOUR, (F.col("opening") + F.coalesce(F.sum("change").over(earlier), F.lit(0))).alias("_stock"),
        F.coalesce(F.sum("moves").over(earlier), F.lit(0)).alias("_moves"))
    # A line whose header stands in its table twice has two rows, but moves stock once.
    inside = Window.partitionBy(*HOUR).orderBy(*LEDGER_ORDER, "epoch", "line")
    same = (F.lag("epoch").over(inside) == F.col("epoch")) & (F.lag("line").over(inside) == F.col("line"))
    rows = written.withColumn("_delta", F.when(same, 0).otherwise(F.col("delta"))).withColumns(
        {"_place": F.dense_rank().over(inside), "_change": F.sum("_delta").over(inside)}).join(starts, HOUR)
    return rows.withColumns({"movement_no": F.col("_moves") + F.col("_place"), "qty_after": F.col("_stock") + F.col("_change"),
                             "qty_before": F.col("_stock") + F.col("_change") - F.col("delta")}).select(*MOVEMENT_COLUMNS)
