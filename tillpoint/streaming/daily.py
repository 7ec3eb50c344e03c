"""Per company and day, the count and net revenue of sales as invoices and lines stream in.

Lines may arrive before or long after their invoice, so the two streams are
joined without a time limit: the join's state keeps what has no partner yet, and
invoices for lines to come. Every invoice adds a sale and takes off its discount,
and every line that has met its invoice adds its amount. These changes are
appended to a Parquet sink with exactly-once semantics; the figures are their
sums, so nothing is double counted across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.schema import TOTAL


def daily_sales_deltas(invoices: DataFrame, invoice_lines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Streaming changes by company and day from streaming invoices and lines and static outlets."""
    sold = invoices.join(outlets.select(F.col("id").alias("outlet_id"), "company_id"), "outlet_id").select(
        F.col("id").alias("sale_id"), "company_id", F.to_date("sold_at").alias("sale_date"), "discount")
    amount = (F.col("line_total") - F.col("line_discount")).alias("amount")
    earned = invoice_lines.select("sale_id", amount).join(sold.drop("discount"), "sale_id")
    return sold.select("company_id", "sale_date", F.lit(1).alias("sales"),
                       (-F.coalesce("discount", F.lit(0))).cast(TOTAL).alias("net_revenue")).unionByName(
        earned.select("company_id", "sale_date", F.lit(0).alias("sales"), F.col("amount").cast(TOTAL).alias("net_revenue")))


def start_daily_sales(invoices: DataFrame, invoice_lines: DataFrame, outlets: DataFrame, sink: str,
                      checkpoint: str, available_now: bool = True):
    stream = daily_sales_deltas(invoices, invoice_lines, outlets)
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def daily_sales(deltas: DataFrame) -> DataFrame:
    """Current figures from the appended changes."""
    return deltas.groupBy("company_id", "sale_date").agg(
        F.sum("sales").cast("bigint").alias("sales"),
        F.sum("net_revenue").cast(TOTAL).alias("net_revenue"))


DAILY_SALES_SQL = """
WITH t AS (SELECT sale_id, SUM(line_total - line_discount) AS s FROM invoice_lines GROUP BY sale_id)
SELECT o.company_id, CAST(i.sold_at AS DATE) AS sale_date, CAST(COUNT(*) AS BIGINT) AS sales,
       CAST(SUM(COALESCE(t.s, 0) - COALESCE(i.discount, 0)) AS DECIMAL(38,2)) AS net_revenue
FROM invoices i JOIN outlets o ON o.id = i.outlet_id LEFT JOIN t ON t.sale_id = i.id
GROUP BY o.company_id, CAST(i.sold_at AS DATE)
"""
