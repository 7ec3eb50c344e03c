"""The reports as SQL objects: temporary views and SQL functions for users' own queries.

After ``register_sql`` a session can run, for example::

    SELECT * FROM low_stock_overview WHERE company_name = 'Rosa Comércio';
    SELECT id, format_cpf(cpf), age_years(CAST(created_at AS DATE), DATE'2024-12-31') FROM customers;
    SELECT * FROM sales_period_report(DATE'2024-01-01', DATE'2024-03-31', NULL);
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import catalog, reports

REPORT_VIEWS = ["company_dashboard", "low_stock_overview", "sales_of_day", "product_report"]

FORMAT_CPF_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION format_cpf(cpf STRING) RETURNS STRING
RETURN CASE WHEN octet_length(cpf) = 11
            THEN concat(substring(cpf, 1, 3), '.', substring(cpf, 4, 3), '.', substring(cpf, 7, 3), '-',
                        substring(cpf, 10, 2))
            ELSE cpf END
"""

AGE_YEARS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION age_years(start_date DATE, as_of DATE) RETURNS INT
RETURN CAST(CASE WHEN start_date <= as_of
  THEN year(as_of) - year(start_date)
       - CASE WHEN month(as_of) < month(start_date)
                OR (month(as_of) = month(start_date) AND day(as_of) < day(start_date)) THEN 1 ELSE 0 END
  ELSE -(year(start_date) - year(as_of)
         - CASE WHEN month(start_date) < month(as_of)
                  OR (month(start_date) = month(as_of) AND day(start_date) < day(as_of)) THEN 1 ELSE 0 END)
  END AS INT)
"""

PERIOD_REPORT_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION sales_period_report(start_date DATE, end_date DATE, company BIGINT)
RETURNS TABLE (sale_id BIGINT, invoice_no STRING, sold_at TIMESTAMP_NTZ, customer_name STRING,
               seller_name STRING, outlet_name STRING, net_total DECIMAL(38,2), payment_method STRING,
               status STRING, line_count BIGINT, company_id BIGINT)
RETURN
  SELECT i.id, i.invoice_no, i.sold_at, c.full_name, u.full_name, o.name,
         CAST(coalesce(t.s, 0) - coalesce(i.discount, 0) AS DECIMAL(38,2)), i.payment_method, i.status,
         t.n, o.company_id
  FROM invoices i
  JOIN (SELECT sale_id, count(*) AS n, sum(line_total - line_discount) AS s FROM invoice_lines GROUP BY sale_id) t
    ON t.sale_id = i.id
  JOIN customers c ON c.id = i.customer_id
  JOIN staff u ON u.id = i.user_id
  JOIN outlets o ON o.id = i.outlet_id
  WHERE i.sold_at >= CAST(start_date AS TIMESTAMP_NTZ)
    AND i.sold_at < CAST(date_add(end_date, 1) AS TIMESTAMP_NTZ)
    AND (company IS NULL OR o.company_id = company)
"""


def register_sql(spark: SparkSession, tables: dict[str, DataFrame], as_of: str | None = None) -> list[str]:
    """Register the tables, the four report views and the SQL functions in the session; return the view names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    views = {
        "company_dashboard": reports.active_company_kpis(
            tables["companies"], tables["products"], tables["customers"], tables["outlets"], tables["invoices"],
            tables["invoice_lines"], as_of),
        "low_stock_overview": catalog.low_stock_overview(tables["products"], tables["companies"],
                                                         tables["categories"]),
        "sales_of_day": reports.sales_of_day(tables["invoices"], tables["invoice_lines"], tables["customers"],
                                             tables["staff"], tables["outlets"], tables["companies"], as_of),
        "product_report": catalog.product_report(tables["products"], tables["categories"], tables["companies"]),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for ddl in (FORMAT_CPF_FUNCTION, AGE_YEARS_FUNCTION, PERIOD_REPORT_FUNCTION):
        spark.sql(ddl)
    return list(tables) + list(views)
