"""Physical plans of the batch jobs: no Python evaluation, no cartesian products, top-k limited early."""

import contextlib
import io

import pytest

from tillpoint.plans import jobs

BATCH = ["company_kpis", "active_company_kpis", "sale_totals", "sales_period_report", "sales_of_day",
         "lowest_stock", "low_stock", "product_report", "list_products", "closing_stock", "apply_sales_to_stock",
         "check_columns", "check_foreign_keys", "check_unique", "blocked_deletes", "ingest_sale_requests",
         "resolve_logins", "tenant_scope", "format_cpf", "age_years", "digest_column", "stock_level"]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH)
def test_batch_plan_stays_in_the_jvm(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} uses {node}"


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    from tillpoint.operators import reports
    t = jobs._load(spark, small_dir, "invoices", "invoice_lines", "outlets", "customers", "products")
    for df in (reports.lowest_stock(t["products"]),
               reports.recent_sales(t["invoices"], t["invoice_lines"], t["outlets"], t["customers"],
                                    materialize=False)):
        plan = plan_of(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, small_dir):
    plan = plan_of(jobs.company_kpis(spark, small_dir))
    assert "PushedFilters: [IsNotNull(sold_at), GreaterThanOrEqual(sold_at," in plan
    assert "ReadSchema: struct<id:bigint,outlet_id:bigint,sold_at:timestamp_ntz,discount:decimal(10,2)>" in plan


def test_fact_rows_are_not_shuffled_by_a_hot_reference(spark, sf_dir):
    """With a broadcast limit far below the size of the parents, as in large data, only distinct ids are shuffled."""
    from tillpoint.operators import integrity, reports
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        t = jobs._load(spark, sf_dir, "invoices", "customers", "invoice_lines", "products", "outlets")
        plan = plan_of(integrity.check_foreign_keys({n: t[n] for n in ("invoices", "customers", "invoice_lines", "products")}))
        assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
