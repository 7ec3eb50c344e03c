"""Margins, month-end inventory, stock cover and products bought together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.columns import as_total, ts_literal

DEFAULT_AS_OF = "2024-12-31 12:00:00"


def monthly_margin(invoices: DataFrame, invoice_lines: DataFrame, outlets: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost and margin per company, month and product category.

    Lines are summed per product before the products are joined, so a
    best-selling product is a few rows by then. Revenue of products without a
    cost price is reported as uncosted and is in no margin.
    """
    sales = (invoices.join(outlets.select(F.col("id").alias("outlet_id"), "company_id"), "outlet_id")
             .select(F.col("id").alias("sale_id"), "company_id", F.trunc("sold_at", "month").alias("month")))
    sold = (invoice_lines.where(F.col("line_discount").isNotNull())
            .select("sale_id", "product_id", "qty", (F.col("line_total") - F.col("line_discount")).alias("net"))
            .join(sales, "sale_id").groupBy("company_id", "month", "product_id")
            .agg(F.sum("qty").alias("qty"), F.sum("net").alias("revenue")))
    known = products.select(F.col("id").alias("product_id"), "category_id", "cost_price")
    costed = F.col("cost_price").isNotNull()
    rows = sold.join(known, "product_id", "left").groupBy("company_id", "month", "category_id").agg(
        F.sum("qty").alias("qty"), as_total(F.sum("revenue")).alias("revenue"),
        as_total(F.sum(F.when(costed, F.col("qty") * F.col("cost_price")).otherwise(0))).alias("cost"),
        as_total(F.sum(F.when(costed, F.lit(0)).otherwise(F.col("revenue")))).alias("uncosted_revenue"))
    return rows.withColumn("margin", as_total(F.col("revenue") - F.col("uncosted_revenue") - F.col("cost")))


MONTHLY_MARGIN_SQL = """
SELECT o.company_id, CAST(date_trunc('month', i.sold_at) AS DATE) AS month, p.category_id, CAST(SUM(l.qty) AS BIGINT) AS qty,
       CAST(SUM(l.line_total - l.line_discount) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(COALESCE(l.qty * p.cost_price, 0)) AS DECIMAL(38,2)) AS cost,
       CAST(SUM(CASE WHEN p.cost_price IS NULL THEN l.line_total - l.line_discount ELSE 0 END) AS DECIMAL(38,2)) AS uncosted_revenue,
       CAST(SUM(CASE WHEN p.cost_price IS NULL THEN 0 ELSE l.line_total - l.line_discount - l.qty * p.cost_price END) AS DECIMAL(38,2)) AS margin
FROM invoice_lines l JOIN invoices i ON i.id = l.sale_id JOIN outlets o ON o.id = i.outlet_id
LEFT JOIN products p ON p.id = l.product_id
WHERE l.line_discount IS NOT NULL
GROUP BY ALL
"""


def month_end_stock(products: DataFrame, invoice_lines: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Every product's stock at the end of every month of the ledger, with what came in and went out.

    Lines are summed per product and month first; only those sums are chained.
    Lines without a time come before every month.
    """
    def monthly(lines, bought, sold):
        return lines.select("product_id", F.trunc("created_at", "month").alias("month"),
                            (F.col("qty") * bought).cast("bigint").alias("bought"), (F.col("qty") * sold).cast("bigint").alias("sold"))

    moved = monthly(invoice_lines, 0, 1).unionByName(monthly(purchase_lines, 1, 0)).groupBy("product_id", "month").agg(
        F.sum("bought").alias("purchased_qty"), F.sum("sold").alias("sold_qty"))
    moved = moved.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    months = moved.agg(F.min("month").alias("a"), F.max("month").alias("b")).select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    undated = moved.where("month is null").select("product_id", (F.col("purchased_qty") - F.col("sold_qty")).alias("_before"))
    every = (products.select(F.col("id").alias("product_id"), "company_id", "stock_qty", "cost_price")
             .join(undated, "product_id", "left").crossJoin(F.broadcast(months)))
    rows = every.join(moved, ["product_id", "month"], "left").withColumns(
        {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("purchased_qty", "sold_qty")})
    so_far = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.col("stock_qty") + F.coalesce("_before", F.lit(0)) + F.sum(F.col("purchased_qty") - F.col("sold_qty")).over(so_far)
    return rows.withColumn("closing_qty", closing.cast("bigint")).select(
        "product_id", "month", "company_id", "purchased_qty", "sold_qty", "closing_qty",
        as_total(F.col("closing_qty") * F.col("cost_price")).alias("stock_value"))


MONTH_END_STOCK_SQL = """
WITH m AS (
  SELECT l.product_id, date_trunc('month', l.created_at) AS month, 0 AS b, l.qty AS s FROM invoice_lines l
  UNION ALL SELECT product_id, date_trunc('month', created_at), qty, 0 FROM purchase_lines),
k AS (SELECT m.* FROM m JOIN products p ON p.id = m.product_id),
r AS (SELECT UNNEST(generate_series(MIN(month)::TIMESTAMP, MAX(month)::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM k)
SELECT p.id AS product_id, CAST(r.month AS DATE) AS month, p.company_id,
       CAST(COALESCE(SUM(k.b) FILTER (k.month = r.month), 0) AS BIGINT) AS purchased_qty,
       CAST(COALESCE(SUM(k.s) FILTER (k.month = r.month), 0) AS BIGINT) AS sold_qty,
       CAST(p.stock_qty + COALESCE(SUM(k.b - k.s), 0) AS BIGINT) AS closing_qty,
       CAST((p.stock_qty + COALESCE(SUM(k.b - k.s), 0)) * p.cost_price AS DECIMAL(38,2)) AS stock_value
FROM products p CROSS JOIN r LEFT JOIN k ON k.product_id = p.id AND (k.month IS NULL OR k.month <= r.month)
GROUP BY p.id, r.month, p.company_id, p.stock_qty, p.cost_price
"""


def stock_cover(products: DataFrame, invoices: DataFrame, invoice_lines: DataFrame, as_of: str | dt.datetime | None = None,
                days: int = 30) -> DataFrame:
    """Days each active product's stock lasts, in all and down to its minimum, at the pace of the last ``days`` days."""
    end = ts_literal(as_of or DEFAULT_AS_OF)
    recent = invoices.where((F.col("sold_at") >= end - F.expr(f"INTERVAL {days} DAYS")) & (F.col("sold_at") <= end))
    sold = (invoice_lines.join(recent.select(F.col("id").alias("sale_id")), "sale_id", "left_semi")
            .groupBy("product_id").agg(F.sum("qty").alias("_sold")))
    rows = products.where("active").join(sold, F.col("id") == F.col("product_id"), "left")
    rows = rows.withColumn("sold_qty", F.coalesce("_sold", F.lit(0)).cast("bigint"))

    def lasts(stock):
        left = F.greatest(stock.cast("bigint"), F.when(stock.isNotNull(), F.lit(0)))
        return F.when(F.col("sold_qty") > 0, (left * days).cast("double") / F.col("sold_qty"))

    return rows.select(F.col("id").alias("product_id"), "company_id", "stock_qty", "min_qty", "sold_qty",
                       lasts(F.col("stock_qty")).alias("days_left"), lasts(F.col("stock_qty").cast("bigint") - F.col("min_qty")).alias("days_to_low"))


STOCK_COVER_SQL = """
WITH s AS (
  SELECT l.product_id, SUM(l.qty) AS q FROM invoice_lines l JOIN invoices i ON i.id = l.sale_id
  WHERE i.sold_at BETWEEN TIMESTAMP '2024-12-31 12:00:00' - INTERVAL 30 DAY AND TIMESTAMP '2024-12-31 12:00:00' GROUP BY 1)
SELECT p.id AS product_id, p.company_id, p.stock_qty, p.min_qty, CAST(COALESCE(s.q, 0) AS BIGINT) AS sold_qty,
       CASE WHEN s.q > 0 THEN CASE WHEN p.stock_qty > 0 THEN p.stock_qty * 30.0::DOUBLE / s.q ELSE 0 END END AS days_left,
       CASE WHEN s.q > 0 AND p.min_qty IS NOT NULL
            THEN CASE WHEN p.stock_qty > p.min_qty THEN (p.stock_qty - p.min_qty) * 30.0::DOUBLE / s.q ELSE 0 END END AS days_to_low
FROM products p LEFT JOIN s ON s.product_id = p.id WHERE p.active
"""


def bought_together(invoice_lines: DataFrame, k: int = 5) -> DataFrame:
    """The k products most often on the same invoice as each product, with share and lift.

    Pairs are formed inside invoices, which are short, and counted before they are shuffled.
    """
    baskets = invoice_lines.where("sale_id is not null and product_id is not null").groupBy("sale_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("items"))
    own = baskets.select(F.explode("items").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = baskets.where(F.size("items") > 1).select("items", F.explode("items").alias("product_id"))
    pairs = pairs.select("product_id", F.explode("items").alias("other_product_id")).where("product_id <> other_product_id")
    pairs = pairs.groupBy("product_id", "other_product_id").agg(F.count("*").alias("together"))
    best = Window.partitionBy("product_id").orderBy(F.desc("together"), "other_product_id")
    top = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    total = baskets.agg(F.count("*").alias("_all"))
    rows = (top.join(own, "product_id").join(own.select(F.col("product_id").alias("other_product_id"), F.col("n").alias("_m")), "other_product_id")
            .crossJoin(F.broadcast(total)).withColumn("share", F.col("together") / F.col("n")))
    return rows.select("product_id", "rank", "other_product_id", "together", "share",
                       (F.col("share") / (F.col("_m") / F.col("_all"))).alias("lift"))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT sale_id, product_id FROM invoice_lines WHERE sale_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY 1),
t AS (SELECT a.product_id, c.product_id AS other_product_id, COUNT(*) AS together
      FROM b a JOIN b c ON a.sale_id = c.sale_id AND a.product_id <> c.product_id GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY together DESC, other_product_id) AS rank FROM t)
SELECT r.product_id, CAST(r.rank AS INTEGER) AS rank, r.other_product_id, r.together, r.together / n.n::DOUBLE AS share,
       (r.together / n.n::DOUBLE) / (m.n::DOUBLE / (SELECT COUNT(DISTINCT sale_id) FROM b)) AS lift
FROM r JOIN n ON n.product_id = r.product_id JOIN n m ON m.product_id = r.other_product_id WHERE r.rank <= 5
"""
