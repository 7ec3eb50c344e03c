import json

import pytest

from tests.oracle import assert_same, duck
from tillpoint.operators import catalog, column_jobs
from tillpoint.plans import jobs
from tillpoint.sources.tables import SchemaMismatch, load_table

CASES = [
    ("list_categories", catalog.LIST_CATEGORIES_SQL),
    ("list_companies", catalog.LIST_COMPANIES_SQL),
    ("list_customers", catalog.LIST_CUSTOMERS_SQL),
    ("list_staff", catalog.LIST_STAFF_SQL),
    ("lookup_admins", catalog.LOOKUP_ADMINS_SQL),
    ("list_outlets", catalog.LIST_OUTLETS_SQL),
    ("list_products", catalog.LIST_PRODUCTS_SQL),
    ("low_stock", catalog.LOW_STOCK_SQL),
    ("low_stock_overview", catalog.LOW_STOCK_OVERVIEW_SQL),
    ("product_report", catalog.PRODUCT_REPORT_SQL),
    ("tenant_scope", catalog.TENANT_SCOPE_SQL),
    ("stock_level", column_jobs.STOCK_LEVEL_SQL),
    ("format_cpf", column_jobs.FORMAT_CPF_SQL),
    ("age_years", column_jobs.AGE_YEARS_SQL),
    ("digest_column", column_jobs.DIGEST_COLUMN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_dir), sf_dir, sql)


def test_name_order_ignores_case_and_accents(spark):
    # made-up categories for this test
    df = spark.createDataFrame(
        [(1, "Zinco", None, True, None), (2, "água", None, True, None), (3, "Banana", None, True, None),
         (4, "banana", None, True, None), (5, "Oculto", None, False, None)],
        "id long, name string, description string, active boolean, created_at timestamp_ntz")
    assert [r.id for r in catalog.list_categories(df).collect()] == [2, 3, 4, 1]


def test_column_functions_edge_cases(spark):
    from pyspark.sql import functions as F
    from tillpoint.functions.columns import age_years, format_cpf, stock_level
    # made-up taxpayer numbers and dates for this test
    rows = spark.createDataFrame(
        [("12345678901", "2000-02-29", "2001-02-28", 50, 50), ("123", "2000-02-29", "2001-03-01", 20, 10),
         (None, "2001-03-01", "2000-02-29", 0, None), ("123.456.789-01", "2024-12-31", "2024-12-31", 21, 10)],
        "cpf string, s string, e string, q int, m int")
    got = rows.select(format_cpf("cpf").alias("f"), age_years(F.col("s"), F.col("e")).alias("a"),
                      stock_level("q", "m").alias("l")).collect()
    assert [r.f for r in got] == ["123.456.789-01", "123", None, "123.456.789-01"]
    assert [r.a for r in got] == [0, 1, -1, 0]
    assert [r.l for r in got] == ["Baixo", "Médio", "Alto", "Alto"]


def test_export_json_round_trip(spark, sf_dir):
    out = {r.id: json.loads(r.json) for r in jobs.export_json(spark, sf_dir).collect()}
    con = duck(sf_dir)
    n = con.execute("SELECT count(*) FROM products").fetchone()[0]
    assert len(out) == n
    sample = next(iter(out.values()))
    assert set(sample) == {"id", "code", "name", "description", "kind", "category_name", "stock_qty", "min_qty",
                           "cost_price", "sale_price", "unit", "company_name", "active", "created_at",
                           "stock_level"}
    row = con.execute("SELECT id, cost_price, active, strftime(created_at, '%Y-%m-%d %H:%M:%S') FROM products "
                      "WHERE cost_price IS NOT NULL LIMIT 1").fetchone()
    assert out[row[0]]["cost_price"] == f"{row[1]:.2f}"
    assert out[row[0]]["active"] == int(row[2])
    assert out[row[0]]["created_at"] == row[3]
    assert any(v["description"] is None for v in out.values())


def test_load_tables_report(spark, sf_dir):
    rows = {r.table_name: r for r in jobs.load_tables_report(spark, sf_dir).collect()}
    con = duck(sf_dir)
    for name, r in rows.items():
        n, d = con.execute(f"SELECT count(*), count(DISTINCT {'seq' if name == 'api_requests' else 'id'}) "
                           f"FROM {name}").fetchone()
        assert (r.row_count, r.distinct_first) == (n, d)
    assert len(rows) == 12


def test_load_refuses_wrong_types(spark, tmp_path):
    path = str(tmp_path / "categories.parquet")
    spark.createDataFrame([(1, "x")], "id int, name string").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="categories.parquet"):
        load_table(spark, "categories", path)


def test_load_refuses_missing_columns(spark, tmp_path):
    path = str(tmp_path / "companies.parquet")
    spark.createDataFrame([(1, "x", "extra")], "id long, name string, note string").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="companies.parquet: missing column cnpj"):
        load_table(spark, "companies", path)


def test_cpf_length_counts_bytes(spark):
    from tillpoint.functions.columns import format_cpf
    # made-up values: 10 characters in 11 bytes, and 11 characters in 12 bytes
    df = spark.createDataFrame([("123456789é",), ("1234567890é",)], "cpf string")
    assert [r.f for r in df.select(format_cpf("cpf").alias("f")).collect()] == ["123.456.789-é", "1234567890é"]
