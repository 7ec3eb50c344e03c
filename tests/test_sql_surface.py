"""The SQL views and functions give the same answers as the DataFrame API."""

from tillpoint.operators import catalog, reports
from tillpoint.plans.jobs import _SQL_TABLES, _load
from tillpoint.plans.sql import register_sql


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_views_and_functions(spark, sf_dir):
    t = _load(spark, sf_dir, *_SQL_TABLES)
    register_sql(spark, t)
    _same(spark.table("low_stock_overview"), catalog.low_stock_overview(t["products"], t["companies"],
                                                                        t["categories"]))
    _same(spark.table("company_dashboard"), reports.active_company_kpis(
        t["companies"], t["products"], t["customers"], t["outlets"], t["invoices"], t["invoice_lines"]))
    _same(spark.sql("SELECT * FROM sales_period_report(DATE'2024-01-01', DATE'2024-03-31', 2)"),
          reports.sales_period_report(t["invoices"], t["invoice_lines"], t["customers"], t["staff"], t["outlets"],
                                      company_id=2))
    from tillpoint.operators.column_jobs import age_years, format_cpf
    _same(spark.sql("SELECT id, cpf, format_cpf(cpf) FROM customers"), format_cpf(t["customers"]))
    _same(spark.sql("SELECT id, CAST(created_at AS DATE), age_years(CAST(created_at AS DATE), DATE'2024-12-31') "
                    "FROM customers"), age_years(t["customers"]))
