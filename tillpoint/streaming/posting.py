"""Posting sale requests continuously as the request log streams in.

Repeated deliveries are dropped by streaming de-duplication on seq. Sales are
numbered in seq order, but requests may arrive in any order. So the log is cut
into ranges of seq, and a range is posted by itself: its sales, lines and stock
movements are numbered from wherever the batch began, and small tables keep how
many there are in each range and how much stock they take. Readers add up the
ranges before. A late request only posts its own range again; all later numbers
and balances move with the counts, and nothing else is read or written.

All outputs of batch N are written under ``epoch=N`` folders with overwrite, and a
commit mark is written last; a replayed batch therefore rewrites exactly the same
rows, and only committed batches are read. Of a range that several batches
posted, the last version counts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.functions.columns import pad_number
from tillpoint.operators.sales import last_numbers, post_sales

OUTPUTS = ["outcomes", "invoices", "lines", "movements", "quarantine"]
RANGE = 8192  # seqs that are posted together


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _committed(spark: SparkSession, out: str, name: str) -> DataFrame:
    marks = spark.read.parquet(f"{out}/_commits").select("epoch").distinct()
    return spark.read.parquet(f"{out}/{name}").join(marks, "epoch", "left_semi")


class StreamPoster:
    """The ``foreachBatch`` function of the posting stream, bound to its static tables and folders."""

    def __init__(self, tables: dict[str, DataFrame], out: str, width: int = RANGE):
        self.t = tables
        self.out = out.rstrip("/")
        self.width = width

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        marks = _read(spark, f"{self.out}/_commits")
        if marks is not None and not marks.where(F.col("epoch") == epoch).isEmpty():
            return
        if marks is None:
            last_numbers(self.t["invoices"], self.t["invoice_lines"]).write.mode("overwrite").parquet(f"{self.out}/_state/start")

        def path(name):
            return f"{self.out}/{name}/epoch={epoch}"

        of_range = F.floor(F.col("seq") / self.width).alias("range")
        batch.select("*", of_range).sortWithinPartitions("range").write.mode("overwrite").parquet(path("_requests"))
        batch = spark.read.parquet(path("_requests"))
        if marks is not None:
            touched = [r.range for r in batch.select("range").distinct().collect()]
            earlier = _committed(spark, self.out, "_requests").where(F.col("range").isin(touched))
            batch = batch.unionByName(earlier.select(*batch.columns))
        nothing = spark.range(1).select(*(F.lit(0).cast("bigint").alias(c) for c in (
            "last_sale_id", "last_invoice_no", "last_line_id")))
        posting = post_sales(batch.drop("range"), self.t["invoices"], self.t["invoice_lines"], self.t["products"],
                             self.t["customers"], self.t["staff"], self.t["outlets"], counters=nothing)
        posting.outcomes.select("*", of_range).write.mode("overwrite").parquet(path("outcomes"))
        posting.quarantine.select("*", of_range).write.mode("overwrite").parquet(path("quarantine"))
        sales = spark.read.parquet(path("outcomes")).where("accepted").select("sale_id", "range")
        posting.invoices.join(sales.withColumnRenamed("sale_id", "id"), "id").write.mode("overwrite").parquet(path("invoices"))
        posting.lines.join(sales, "sale_id").write.mode("overwrite").parquet(path("lines"))
        posting.movements.join(sales.withColumnRenamed("sale_id", "ref_id"), "ref_id").write.mode("overwrite").parquet(path("movements"))

        lines = spark.read.parquet(path("lines")).groupBy("range").agg(F.min("id").alias("first_line"), F.count("*").alias("lines"))
        # A range without any accepted sale still takes the place of its earlier version.
        ranges = spark.read.parquet(path("outcomes")).groupBy("range").agg(
            F.min("sale_id").alias("first_sale"), F.count("sale_id").alias("sales")).join(lines, "range", "left")
        ranges.fillna(0, ["lines"]).write.mode("overwrite").parquet(path("_state/ranges"))
        opening = self.t["products"].select(F.col("id").alias("product_id"), F.col("stock_qty").cast("bigint").alias("opening"))
        stock = spark.read.parquet(path("movements")).groupBy("product_id", "range").agg(
            F.min_by("qty_before", "movement_no").alias("first_qty"), F.min("movement_no").alias("first_move"),
            F.sum("qty").alias("sold"), F.count("*").alias("moves"))
        stock.join(opening, "product_id").write.mode("overwrite").parquet(path("_state/stock"))
        spark.createDataFrame([(epoch,)], "epoch long").write.mode("append").parquet(f"{self.out}/_commits")


def start_posting(api_requests: DataFrame, tables: dict[str, DataFrame], out: str, checkpoint: str,
                  available_now: bool = True, width: int = RANGE):
    """Start posting the sale requests of a streaming request log; outputs land under ``out``."""
    from tillpoint.sources.requests import distinct_requests, route_of
    sales = distinct_requests(api_requests.where(route_of() == "POST /api/sales"))
    writer = (sales.writeStream.foreachBatch(StreamPoster(tables, out, width))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _ranges(spark: SparkSession, out: str) -> DataFrame:
    """The last version of every range, and what is to be added to the numbers it was posted with."""
    ranges = _committed(spark, out, "_state/ranges")
    newest = ranges.groupBy("range").agg(F.max("epoch").alias("epoch"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    sales, lines = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("sales", "lines"))
    return ranges.join(newest, ["range", "epoch"], "left_semi").select(
        "range", "epoch", (sales + 1 - F.col("first_sale")).alias("_sales"), (lines + 1 - F.col("first_line")).alias("_lines"))


def _stock(spark: SparkSession, out: str, ranges: DataFrame) -> DataFrame:
    """What is to be added to the balances and movement numbers of each product in each range."""
    before = Window.partitionBy("product_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sold, moves = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("sold", "moves"))
    return _committed(spark, out, "_state/stock").join(ranges.select("range", "epoch"), ["range", "epoch"]).select(
        "product_id", "range", (F.col("opening") - sold - F.col("first_qty")).alias("_qty"),
        (moves + 1 - F.col("first_move")).alias("_moves"))


def posted(spark: SparkSession, out: str, name: str = "outcomes") -> DataFrame:
    """One output of everything posted so far, numbered in seq order."""
    out = out.rstrip("/")
    ranges = _ranges(spark, out)
    rows = _committed(spark, out, name).join(ranges, ["range", "epoch"])
    columns = [c for c in rows.columns if c not in ("range", "epoch", "_sales", "_lines")]
    start = spark.read.parquet(f"{out}/_state/start")
    rows = rows.crossJoin(F.broadcast(start))  # one row
    sale, line = F.col("last_sale_id") + F.col("_sales"), F.col("last_line_id") + F.col("_lines")
    own = {"outcomes": "sale_id", "invoices": "id"}.get(name)
    moved = {}
    if own:
        moved = {own: sale + F.col(own), "invoice_no": F.when(
            F.col(own).isNotNull(), pad_number(F.col("last_invoice_no") + F.col("_sales") + F.col(own), 6))}
    elif name == "lines":
        moved = {"id": line + F.col("id"), "sale_id": sale + F.col("sale_id")}
    elif name == "movements":
        rows = rows.join(_stock(spark, out, ranges), ["product_id", "range"])
        moved = {"line_id": line + F.col("line_id"), "ref_id": sale + F.col("ref_id"),
                 "movement_no": F.col("_moves") + F.col("movement_no"), "qty_before": F.col("_qty") + F.col("qty_before"),
                 "qty_after": F.col("_qty") + F.col("qty_after")}
    return rows.withColumns(moved).select(*columns)
