"""Sales and dashboard reports.

Every measure is aggregated before it is joined (lines per sale, products and
customers per company), so no join multiplies rows the way a single joined
query over all tables would. Joins to the small dimension tables (companies,
outlets, categories) are left to Spark's size-based broadcast choice, which
AQE revisits with runtime sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.columns import as_total, date_literal, is_low_stock, ts_literal
from tillpoint.schema import TOTAL
from tillpoint.session import materialize as write_once

DEFAULT_AS_OF = "2024-12-31 12:00:00"
WINDOW_DAYS = 30


def line_sums(invoice_lines: DataFrame) -> DataFrame:
    """Per sale id: number of lines and the sum of (line_total - line_discount).

    Lines with a null line_discount still count as lines but drop out of the
    sum. Aggregated map-side before the shuffle on sale_id.
    """
    return invoice_lines.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("line_total") - F.col("line_discount")).alias("line_net"),
    )


def with_net_total(invoices: DataFrame, invoice_lines: DataFrame, id_col: str = "id",
                   subset: bool = True) -> DataFrame:
    """Add line_count, gross_total and net_total to invoice rows (left join to line sums).

    With ``subset`` (the invoices are a selection, such as a time window or
    a top k) lines are first reduced to those sales by a semi join, so only
    their lines are aggregated; Spark broadcasts the id set when it is
    small and shuffles otherwise.
    """
    if subset:
        ids = invoices.select(F.col(id_col).alias("sale_id"))
        invoice_lines = invoice_lines.join(ids, "sale_id", "left_semi")
    sums = line_sums(invoice_lines).withColumnRenamed("sale_id", "_sale_id")
    joined = invoices.join(sums, invoices[id_col] == sums["_sale_id"], "left").drop("_sale_id")
    gross = F.coalesce(F.col("line_net"), F.lit(0)).cast(TOTAL)
    return (joined
            .withColumn("line_count", F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint"))
            .withColumn("gross_total", gross)
            .withColumn("net_total", (gross - F.coalesce(F.col("discount"), F.lit(0))).cast(TOTAL))
            .drop("line_net"))


def sale_totals(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Gross and net total of every invoice from its stored lines and header discount."""
    return (with_net_total(invoices.select("id", "discount"), invoice_lines, subset=False)
            .select(F.col("id").alias("sale_id"), "line_count", "gross_total", "net_total"))


SALE_TOTALS_SQL = """
SELECT i.id AS sale_id,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS line_count,
       CAST(COALESCE(l.s, 0) AS DECIMAL(38,2)) AS gross_total,
       CAST(COALESCE(l.s, 0) - COALESCE(i.discount, 0) AS DECIMAL(38,2)) AS net_total
FROM invoices i
LEFT JOIN (SELECT sale_id, COUNT(*) AS n, SUM(line_total - line_discount) AS s
           FROM invoice_lines GROUP BY sale_id) l ON l.sale_id = i.id
"""


def _as_of(as_of: str | dt.datetime | None):
    return ts_literal(as_of or DEFAULT_AS_OF)


def _company_counts(products: DataFrame, customers: DataFrame, company_id: int | None):
    if company_id is not None:
        products = products.where(F.col("company_id") == company_id)
        customers = customers.where(F.col("company_id") == company_id)
    prod = products.groupBy("company_id").agg(
        F.count_if(F.col("active")).alias("total_products"),
        F.count_if(F.col("active") & is_low_stock()).alias("low_stock_products"),
    )
    cust = customers.groupBy("company_id").agg(F.count_if(F.col("active")).alias("total_customers"))
    return prod, cust


def _window_sales(invoices: DataFrame, invoice_lines: DataFrame, outlets: DataFrame, cutoff,
                  company_id: int | None) -> DataFrame:
    """Sales count and net revenue per company of invoices sold at or after ``cutoff``."""
    recent = invoices.where(F.col("sold_at") >= cutoff).select("id", "outlet_id", "discount")
    outs = outlets.select(F.col("id").alias("outlet_id"), "company_id")
    if company_id is not None:
        outs = outs.where(F.col("company_id") == company_id)
    recent = recent.join(outs, "outlet_id")
    return (with_net_total(recent, invoice_lines)
            .groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("total_sales"), F.sum("net_total").alias("sales_revenue")))


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def company_kpis(companies: DataFrame, products: DataFrame, customers: DataFrame, outlets: DataFrame,
                 invoices: DataFrame, invoice_lines: DataFrame, as_of=None, company_id: int | None = None,
                 literal: bool = False) -> DataFrame:
    """Dashboard measures per company, active or not.

    Active products and customers, active products low on stock, and the count
    and net revenue of sales through the company's outlets since as_of minus
    30 days (no upper bound, any status). ``literal`` reproduces the
    dashboard route's revenue, inflated by max(products, 1) x max(customers, 1)
    because the route sums revenue over a join with both tables; the product
    is computed directly, never by building that join.
    """
    cutoff = _as_of(as_of) - F.expr(f"INTERVAL {WINDOW_DAYS} DAYS")
    prod, cust = _company_counts(products, customers, company_id)
    sales = _window_sales(invoices, invoice_lines, outlets, cutoff, company_id)
    base = companies.select(F.col("id").alias("company_id"))
    if company_id is not None:
        base = base.where(F.col("company_id") == company_id)
    joined = base.join(prod, "company_id", "left").join(cust, "company_id", "left").join(sales, "company_id", "left")
    revenue = F.coalesce(F.col("sales_revenue"), F.lit(0))
    if literal:
        revenue = revenue * F.greatest(_zero("total_products"), F.lit(1)) * F.greatest(_zero("total_customers"), F.lit(1))
    return joined.select(
        "company_id", _zero("total_products"), _zero("total_customers"), _zero("low_stock_products"),
        _zero("total_sales"), revenue.cast(TOTAL).alias("sales_revenue"),
    )


COMPANY_KPIS_SQL = """
WITH p AS (SELECT company_id, COUNT(*) FILTER (WHERE active) AS np,
                  COUNT(*) FILTER (WHERE active AND stock_qty <= min_qty) AS nl
           FROM products GROUP BY company_id),
     c AS (SELECT company_id, COUNT(*) FILTER (WHERE active) AS nc FROM customers GROUP BY company_id),
     t AS (SELECT sale_id, SUM(line_total - line_discount) AS s FROM invoice_lines GROUP BY sale_id),
     s AS (SELECT o.company_id, COUNT(*) AS ns, SUM(COALESCE(t.s, 0) - COALESCE(i.discount, 0)) AS rev
           FROM invoices i JOIN outlets o ON o.id = i.outlet_id LEFT JOIN t ON t.sale_id = i.id
           WHERE i.sold_at >= TIMESTAMP '2024-12-31 12:00:00' - INTERVAL 30 DAY
           GROUP BY o.company_id)
SELECT co.id AS company_id,
       CAST(COALESCE(p.np, 0) AS BIGINT) AS total_products,
       CAST(COALESCE(c.nc, 0) AS BIGINT) AS total_customers,
       CAST(COALESCE(p.nl, 0) AS BIGINT) AS low_stock_products,
       CAST(COALESCE(s.ns, 0) AS BIGINT) AS total_sales,
       CAST(COALESCE(s.rev, 0) {multiplier} AS DECIMAL(38,2)) AS sales_revenue
FROM companies co LEFT JOIN p ON p.company_id = co.id LEFT JOIN c ON c.company_id = co.id
LEFT JOIN s ON s.company_id = co.id
"""
COMPANY_KPIS_LITERAL_SQL = COMPANY_KPIS_SQL.replace(
    "{multiplier}", "* GREATEST(COALESCE(p.np, 0), 1) * GREATEST(COALESCE(c.nc, 0), 1)")
COMPANY_KPIS_SQL = COMPANY_KPIS_SQL.replace("{multiplier}", "")


def active_company_kpis(companies: DataFrame, products: DataFrame, customers: DataFrame, outlets: DataFrame,
                        invoices: DataFrame, invoice_lines: DataFrame, as_of=None, literal: bool = False) -> DataFrame:
    """The dashboard report view: active companies, window from midnight 30 days back.

    ``literal`` reproduces the view as written: every company reports the
    count of all companies' sales in the window, and their summed net revenue
    times max(products, 1) x max(customers, 1). That global figure is a
    one-row aggregate cross-joined to the companies.
    """
    cutoff = F.date_sub(F.to_date(_as_of(as_of)), WINDOW_DAYS).cast("timestamp_ntz")
    active = companies.where(F.col("active")).select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    prod, cust = _company_counts(products, customers, None)
    base = active.join(prod, "company_id", "left").join(cust, "company_id", "left")
    if literal:
        recent = invoices.where(F.col("sold_at") >= cutoff).select("id", "discount")
        glob = with_net_total(recent, invoice_lines).agg(
            F.count(F.lit(1)).alias("total_sales"), F.sum("net_total").alias("sales_revenue"))
        joined = base.crossJoin(glob)
        revenue = (F.coalesce(F.col("sales_revenue"), F.lit(0))
                   * F.greatest(_zero("total_products"), F.lit(1)) * F.greatest(_zero("total_customers"), F.lit(1)))
    else:
        sales = _window_sales(invoices, invoice_lines, outlets, cutoff, None)
        joined = base.join(sales, "company_id", "left")
        revenue = F.coalesce(F.col("sales_revenue"), F.lit(0))
    return joined.select(
        "company_id", "company_name", _zero("total_products"), _zero("total_customers"), _zero("total_sales"),
        _zero("low_stock_products"), revenue.cast(TOTAL).alias("sales_revenue"),
    )


ACTIVE_COMPANY_KPIS_SQL = """
WITH p AS (SELECT company_id, COUNT(*) FILTER (WHERE active) AS np,
                  COUNT(*) FILTER (WHERE active AND stock_qty <= min_qty) AS nl
           FROM products GROUP BY company_id),
     c AS (SELECT company_id, COUNT(*) FILTER (WHERE active) AS nc FROM customers GROUP BY company_id),
     t AS (SELECT sale_id, SUM(line_total - line_discount) AS s FROM invoice_lines GROUP BY sale_id),
     s AS (SELECT o.company_id, COUNT(*) AS ns, SUM(COALESCE(t.s, 0) - COALESCE(i.discount, 0)) AS rev
           FROM invoices i JOIN outlets o ON o.id = i.outlet_id LEFT JOIN t ON t.sale_id = i.id
           WHERE i.sold_at >= CAST(DATE '2024-12-31' - INTERVAL 30 DAY AS TIMESTAMP)
           GROUP BY o.company_id)
SELECT co.id AS company_id, co.name AS company_name,
       CAST(COALESCE(p.np, 0) AS BIGINT) AS total_products,
       CAST(COALESCE(c.nc, 0) AS BIGINT) AS total_customers,
       CAST(COALESCE(s.ns, 0) AS BIGINT) AS total_sales,
       CAST(COALESCE(p.nl, 0) AS BIGINT) AS low_stock_products,
       CAST(COALESCE(s.rev, 0) AS DECIMAL(38,2)) AS sales_revenue
FROM companies co LEFT JOIN p ON p.company_id = co.id LEFT JOIN c ON c.company_id = co.id
LEFT JOIN s ON s.company_id = co.id
WHERE co.active
"""

ACTIVE_COMPANY_KPIS_LITERAL_SQL = """
WITH p AS (SELECT company_id, COUNT(*) FILTER (WHERE active) AS np,
                  COUNT(*) FILTER (WHERE active AND stock_qty <= min_qty) AS nl
           FROM products GROUP BY company_id),
     c AS (SELECT company_id, COUNT(*) FILTER (WHERE active) AS nc FROM customers GROUP BY company_id),
     t AS (SELECT sale_id, SUM(line_total - line_discount) AS s FROM invoice_lines GROUP BY sale_id),
     g AS (SELECT COUNT(*) AS ns, SUM(COALESCE(t.s, 0) - COALESCE(i.discount, 0)) AS rev
           FROM invoices i LEFT JOIN t ON t.sale_id = i.id
           WHERE i.sold_at >= CAST(DATE '2024-12-31' - INTERVAL 30 DAY AS TIMESTAMP))
SELECT co.id AS company_id, co.name AS company_name,
       CAST(COALESCE(p.np, 0) AS BIGINT) AS total_products,
       CAST(COALESCE(c.nc, 0) AS BIGINT) AS total_customers,
       CAST(g.ns AS BIGINT) AS total_sales,
       CAST(COALESCE(p.nl, 0) AS BIGINT) AS low_stock_products,
       CAST(COALESCE(g.rev, 0) * GREATEST(COALESCE(p.np, 0), 1) * GREATEST(COALESCE(c.nc, 0), 1)
            AS DECIMAL(38,2)) AS sales_revenue
FROM companies co LEFT JOIN p ON p.company_id = co.id LEFT JOIN c ON c.company_id = co.id, g
WHERE co.active
"""


def lowest_stock(products: DataFrame, k: int = 5, company_id: int | None = None) -> DataFrame:
    """Per company, the k active low-stock products with the least stock (ties by id).

    ``row_number() <= k`` lets Spark keep only k rows per company on each map
    task before the shuffle, so a company holding a third of all products
    sends no more than k rows per task.
    """
    cand = products.where(F.col("active") & F.col("company_id").isNotNull() & is_low_stock())
    if company_id is not None:
        cand = cand.where(F.col("company_id") == company_id)
    w = Window.partitionBy("company_id").orderBy(F.col("stock_qty").asc(), F.col("id").asc())
    return (cand.select("company_id", "id", "name", "stock_qty", "min_qty")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("company_id", F.col("rank").cast("int"), "id", "name", "stock_qty", "min_qty"))


LOWEST_STOCK_SQL = """
SELECT company_id, CAST(rnk AS INTEGER) AS rank, id, name, stock_qty, min_qty FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY company_id ORDER BY stock_qty, id) AS rnk
  FROM products WHERE active AND company_id IS NOT NULL AND stock_qty <= min_qty)
WHERE rnk <= 5
"""


def recent_sales(invoices: DataFrame, invoice_lines: DataFrame, outlets: DataFrame, customers: DataFrame,
                 k: int = 5, company_id: int | None = None, materialize: bool = True) -> DataFrame:
    """Per company, the k newest sales (any age or status) with net total and customer name.

    Candidates need a known outlet and customer. The top k is taken before
    the net totals are computed, so only k x companies sales meet the lines.
    """
    outs = outlets.select(F.col("id").alias("outlet_id"), "company_id")
    if company_id is not None:
        outs = outs.where(F.col("company_id") == company_id)
    # Customer ids that no customer row holds are normally few. Once they are written their
    # size is known, and the invoices need not be shuffled by a hot customer to drop them.
    cust_ids = customers.select(F.col("id").alias("customer_id"))
    unknown = (invoices.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
               .join(cust_ids, "customer_id", "left_anti"))
    if materialize:
        unknown = write_once(unknown, "unknown-customers")
    cand = (invoices.select("id", "invoice_no", "customer_id", "outlet_id", "sold_at", "discount")
            .where(F.col("customer_id").isNotNull())
            .join(outs, "outlet_id")
            .join(unknown, "customer_id", "left_anti"))
    w = Window.partitionBy("company_id").orderBy(F.col("sold_at").desc(), F.col("id").desc())
    top = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    if materialize:
        # The top k (k rows per company) is read twice below; writing it once
        # keeps the full scan of the invoices to a single pass.
        top = write_once(top, "recent-sales")
    names = customers.select(F.col("id").alias("customer_id"), F.col("full_name").alias("customer_name"))
    top = with_net_total(top, invoice_lines).join(names, "customer_id")
    return top.select("company_id", F.col("rank").cast("int"), F.col("id").alias("sale_id"), "invoice_no",
                      "net_total", "sold_at", "customer_name")


RECENT_SALES_SQL = """
WITH t AS (SELECT sale_id, SUM(line_total - line_discount) AS s FROM invoice_lines GROUP BY sale_id),
r AS (SELECT i.*, o.company_id, c.full_name AS customer_name,
             ROW_NUMBER() OVER (PARTITION BY o.company_id ORDER BY i.sold_at DESC, i.id DESC) AS rnk
      FROM invoices i JOIN outlets o ON o.id = i.outlet_id JOIN customers c ON c.id = i.customer_id)
SELECT r.company_id, CAST(r.rnk AS INTEGER) AS rank, r.id AS sale_id, r.invoice_no,
       CAST(COALESCE(t.s, 0) - COALESCE(r.discount, 0) AS DECIMAL(38,2)) AS net_total,
       r.sold_at, r.customer_name
FROM r LEFT JOIN t ON t.sale_id = r.id WHERE r.rnk <= 5
"""


def dashboard(companies: DataFrame, products: DataFrame, customers: DataFrame, outlets: DataFrame,
              invoices: DataFrame, invoice_lines: DataFrame, as_of=None, company_id: int | None = None,
              k: int = 5) -> DataFrame:
    """One nested record per company: the KPIs, its k lowest-stock products and its k newest sales.

    The lists are gathered per company from at most k rows each, so no group
    grows with the data; a company with none gets an empty list.
    """
    kpis = company_kpis(companies, products, customers, outlets, invoices, invoice_lines, as_of, company_id)
    low = (lowest_stock(products, k, company_id).groupBy("company_id")
           .agg(F.sort_array(F.collect_list(F.struct("rank", "id", "name", "stock_qty", "min_qty"))).alias("_low")))
    recent = (recent_sales(invoices, invoice_lines, outlets, customers, k, company_id).groupBy("company_id")
              .agg(F.sort_array(F.collect_list(
                  F.struct("rank", "invoice_no", "net_total", "sold_at", "customer_name"))).alias("_recent")))
    low_t = "array<struct<id:bigint,name:string,stock_qty:int,min_qty:int>>"
    rec_t = "array<struct<invoice_no:string,net_total:decimal(38,2),sold_at:timestamp_ntz,customer_name:string>>"
    low_list = F.transform(F.col("_low"), lambda x: F.struct(
        x["id"].alias("id"), x["name"].alias("name"), x["stock_qty"].alias("stock_qty"), x["min_qty"].alias("min_qty")))
    rec_list = F.transform(F.col("_recent"), lambda x: F.struct(
        x["invoice_no"].alias("invoice_no"), x["net_total"].alias("net_total"), x["sold_at"].alias("sold_at"),
        x["customer_name"].alias("customer_name")))
    return (kpis.join(low, "company_id", "left").join(recent, "company_id", "left")
            .select("company_id", "total_products", "total_customers", "total_sales", "sales_revenue",
                    "low_stock_products",
                    F.coalesce(low_list, F.array().cast(low_t)).alias("low_stock"),
                    F.coalesce(rec_list, F.array().cast(rec_t)).alias("recent")))


def _day_bounds(start, end):
    """[start midnight, day after end midnight) as zoneless timestamps, so Parquet can prune by range."""
    lo = date_literal(start).cast("timestamp_ntz")
    hi = F.date_add(date_literal(end), 1).cast("timestamp_ntz")
    return lo, hi


def sales_period_report(invoices: DataFrame, invoice_lines: DataFrame, customers: DataFrame, staff: DataFrame,
                        outlets: DataFrame, start="2024-01-01", end="2024-03-31",
                        company_id: int | None = None) -> DataFrame:
    """Sales whose calendar date lies in [start, end], with at least one line and known
    customer, seller and outlet; newest first. Counts lines, not units."""
    lo, hi = _day_bounds(start, end)
    inv = invoices.where((F.col("sold_at") >= lo) & (F.col("sold_at") < hi))
    outs = outlets.select(F.col("id").alias("outlet_id"), F.col("name").alias("outlet_name"), "company_id")
    if company_id is not None:
        outs = outs.where(F.col("company_id") == company_id)
    inv = inv.join(outs, "outlet_id")
    in_period = invoice_lines.join(inv.select(F.col("id").alias("sale_id")), "sale_id", "left_semi")
    sums = line_sums(in_period).withColumnRenamed("sale_id", "id")
    inv = inv.join(sums, "id")
    cust = customers.select(F.col("id").alias("customer_id"), F.col("full_name").alias("customer_name"))
    sell = staff.select(F.col("id").alias("user_id"), F.col("full_name").alias("seller_name"))
    inv = inv.join(cust, "customer_id").join(sell, "user_id")
    net = F.coalesce(F.col("line_net"), F.lit(0)) - F.coalesce(F.col("discount"), F.lit(0))
    return (inv.select(F.col("id").alias("sale_id"), "invoice_no", "sold_at", "customer_name", "seller_name",
                       "outlet_name", as_total(net).alias("net_total"), "payment_method", "status",
                       F.col("line_count").cast("bigint"), "company_id")
            .orderBy(F.col("sold_at").desc(), F.col("sale_id").desc()))


SALES_PERIOD_REPORT_SQL = """
WITH t AS (SELECT sale_id, COUNT(*) AS n, SUM(line_total - line_discount) AS s FROM invoice_lines GROUP BY sale_id)
SELECT i.id AS sale_id, i.invoice_no, i.sold_at, c.full_name AS customer_name, u.full_name AS seller_name,
       o.name AS outlet_name, CAST(COALESCE(t.s, 0) - COALESCE(i.discount, 0) AS DECIMAL(38,2)) AS net_total,
       i.payment_method, i.status, CAST(t.n AS BIGINT) AS line_count, o.company_id
FROM invoices i JOIN t ON t.sale_id = i.id JOIN customers c ON c.id = i.customer_id
JOIN staff u ON u.id = i.user_id JOIN outlets o ON o.id = i.outlet_id
WHERE CAST(i.sold_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""


def sales_of_day(invoices: DataFrame, invoice_lines: DataFrame, customers: DataFrame, staff: DataFrame,
                 outlets: DataFrame, companies: DataFrame, as_of=None) -> DataFrame:
    """All sales on the calendar date of as_of with known customer, seller, outlet and company; newest first."""
    day = F.to_date(_as_of(as_of))
    lo, hi = day.cast("timestamp_ntz"), F.date_add(day, 1).cast("timestamp_ntz")
    inv = invoices.where((F.col("sold_at") >= lo) & (F.col("sold_at") < hi))
    outs = outlets.select(F.col("id").alias("outlet_id"), F.col("name").alias("outlet_name"), "company_id")
    comps = companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    cust = customers.select(F.col("id").alias("customer_id"), F.col("full_name").alias("customer_name"))
    sell = staff.select(F.col("id").alias("user_id"), F.col("full_name").alias("seller_name"))
    inv = inv.join(outs, "outlet_id").join(comps, "company_id").join(cust, "customer_id").join(sell, "user_id")
    inv = with_net_total(inv, invoice_lines)
    return (inv.select("id", "invoice_no", "customer_name", "seller_name", "outlet_name", "sold_at", "net_total",
                       "payment_method", "status", "company_name")
            .orderBy(F.col("sold_at").desc(), F.col("id").desc()))


SALES_OF_DAY_SQL = """
WITH t AS (SELECT sale_id, SUM(line_total - line_discount) AS s FROM invoice_lines GROUP BY sale_id)
SELECT i.id, i.invoice_no, c.full_name AS customer_name, u.full_name AS seller_name, o.name AS outlet_name,
       i.sold_at, CAST(COALESCE(t.s, 0) - COALESCE(i.discount, 0) AS DECIMAL(38,2)) AS net_total,
       i.payment_method, i.status, co.name AS company_name
FROM invoices i JOIN customers c ON c.id = i.customer_id JOIN staff u ON u.id = i.user_id
JOIN outlets o ON o.id = i.outlet_id JOIN companies co ON co.id = o.company_id
LEFT JOIN t ON t.sale_id = i.id
WHERE CAST(i.sold_at AS DATE) = DATE '2024-12-31'
"""
