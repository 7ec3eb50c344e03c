"""A small hand-worked back office: one company, three products, three sales, one purchase.

All rows are made up for this test. Expected values were worked out by hand
from the rules, with as_of = 2024-03-31 12:00:00.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillpoint.functions.columns import pad_number
from tillpoint.operators import  numbering, reports
from tillpoint.schema import TABLES

AS_OF = "2024-03-31 12:00:00"
T0 = dt.datetime(2024, 1, 1)


def table(spark, name, rows):
    spec = TABLES[name]
    data = [tuple(r.get(c) for c in spec.column_names) for r in rows]
    return spark.createDataFrame(data, spec.schema)


@pytest.fixture(scope="module")
def shop(spark):
    d = Decimal
    t = {
        "companies": table(spark, "companies", [
            {"id": 1, "name": "Loja Um", "active": True}, {"id": 2, "name": "Loja Dois", "active": True}]),
        "categories": table(spark, "categories", [{"id": i, "name": f"Cat {i}", "active": True} for i in (1, 2, 4)]),
        "outlets": table(spark, "outlets", [{"id": 1, "name": "PDV 1", "company_id": 1, "admin_id": 1, "active": True}]),
        "customers": table(spark, "customers", [
            {"id": 1, "full_name": "Cliente A", "company_id": 1, "active": True},
            {"id": 2, "full_name": "Cliente B", "company_id": 1, "active": True}]),
        "staff": table(spark, "staff", [{"id": 1, "full_name": "Vendedor", "email": "v@x", "password_hash": "h",
                                         "access_level": "Básico", "company_id": 1, "active": True}]),
        "products": table(spark, "products", [
            {"id": 1, "code": "0001", "name": "P1", "category_id": 1, "kind": "Outros", "stock_qty": 50, "min_qty": 10,
             "company_id": 1, "active": True, "sale_price": d("12.99")},
            {"id": 2, "code": "0002", "name": "P2", "category_id": 4, "kind": "Outros", "stock_qty": 100, "min_qty": 10,
             "company_id": 1, "active": True, "sale_price": d("22.90")},
            {"id": 3, "code": "0003", "name": "P3", "category_id": 2, "kind": "Outros", "stock_qty": 200, "min_qty": 10,
             "company_id": 1, "active": True, "sale_price": d("4.99")}]),
        "invoices": table(spark, "invoices", [
            {"id": 1, "invoice_no": "000001", "customer_id": 1, "user_id": 1, "outlet_id": 1,
             "sold_at": dt.datetime(2024, 3, 1, 9), "discount": d("5.00"), "status": "Pendente"},
            {"id": 2, "invoice_no": "000002", "customer_id": 2, "user_id": 1, "outlet_id": 1,
             "sold_at": dt.datetime(2024, 3, 31, 10), "discount": d("0.00"), "status": "Pendente"},
            {"id": 3, "invoice_no": "000003", "customer_id": 1, "user_id": 1, "outlet_id": 1,
             "sold_at": dt.datetime(2024, 3, 31, 11), "discount": d("2.00"), "status": "Cancelada"}]),
        "invoice_lines": table(spark, "invoice_lines", [
            {"id": 1, "sale_id": 1, "product_id": 1, "qty": 30, "unit_price": d("12.99"), "line_total": d("389.70"),
             "line_discount": d("0"), "created_at": dt.datetime(2024, 3, 1, 9)},
            {"id": 2, "sale_id": 1, "product_id": 2, "qty": 2, "unit_price": d("22.90"), "line_total": d("45.80"),
             "line_discount": d("0"), "created_at": dt.datetime(2024, 3, 1, 9)},
            {"id": 3, "sale_id": 2, "product_id": 1, "qty": 10, "unit_price": d("12.99"), "line_total": d("129.90"),
             "line_discount": d("0"), "created_at": dt.datetime(2024, 3, 31, 10)},
            {"id": 4, "sale_id": 2, "product_id": 3, "qty": 180, "unit_price": d("4.99"), "line_total": d("898.20"),
             "line_discount": d("0"), "created_at": dt.datetime(2024, 3, 31, 10)}]),
        "purchase_orders": table(spark, "purchase_orders", [
            {"id": 1, "order_no": "P1", "supplier_id": 1, "user_id": 1, "ordered_at": dt.datetime(2024, 3, 10, 9),
             "total": d("0")}]),
        "purchase_lines": table(spark, "purchase_lines", [
            {"id": 1, "purchase_id": 1, "product_id": 2, "qty": 10, "unit_price": d("15.00"),
             "line_total": d("150.00"), "created_at": dt.datetime(2024, 3, 10, 9)}]),
    }
    return t


def kpi_args(t):
    return t["companies"], t["products"], t["customers"], t["outlets"], t["invoices"], t["invoice_lines"]


def test_sale_totals(shop):
    got = {r.sale_id: (r.gross_total, r.net_total) for r in reports.sale_totals(shop["invoices"],
                                                                              shop["invoice_lines"]).collect()}
    assert got == {1: (Decimal("435.50"), Decimal("430.50")), 2: (Decimal("1028.10"), Decimal("1028.10")),
                   3: (Decimal("0.00"), Decimal("-2.00"))}


def test_company_kpis_and_literal(shop):
    plain = {r.company_id: r for r in reports.company_kpis(*kpi_args(shop), as_of=AS_OF).collect()}
    assert (plain[1].total_products, plain[1].total_customers, plain[1].low_stock_products) == (3, 2, 0)
    assert (plain[1].total_sales, plain[1].sales_revenue) == (2, Decimal("1026.10"))
    assert (plain[2].total_products, plain[2].total_sales, plain[2].sales_revenue) == (0, 0, Decimal("0.00"))
    lit = {r.company_id: r.sales_revenue for r in reports.company_kpis(*kpi_args(shop), as_of=AS_OF,
                                                                       literal=True).collect()}
    assert lit[1] == Decimal("6156.60")


def test_active_company_kpis_and_literal(shop):
    view = {r.company_id: r for r in reports.active_company_kpis(*kpi_args(shop), as_of=AS_OF).collect()}
    assert (view[1].total_sales, view[1].sales_revenue) == (3, Decimal("1456.60"))
    lit = {r.company_id: r for r in reports.active_company_kpis(*kpi_args(shop), as_of=AS_OF, literal=True).collect()}
    assert lit[1].sales_revenue == Decimal("8739.60")
    # every company reports all companies' sales in the view as written
    assert (lit[2].total_sales, lit[2].sales_revenue) == (3, Decimal("1456.60"))


def test_day_period_and_recent(shop):
    t = shop
    day = [r.id for r in reports.sales_of_day(t["invoices"], t["invoice_lines"], t["customers"], t["staff"],
                                              t["outlets"], t["companies"], AS_OF).collect()]
    assert day == [3, 2]
    period = [(r.sale_id, r.line_count) for r in reports.sales_period_report(
        t["invoices"], t["invoice_lines"], t["customers"], t["staff"], t["outlets"], "2024-03-01",
        "2024-03-31").collect()]
    assert period == [(2, 2), (1, 2)]
    recent = [r.sale_id for r in reports.recent_sales(t["invoices"], t["invoice_lines"], t["outlets"],
                                                      t["customers"]).orderBy("rank").collect()]
    assert recent == [3, 2, 1]


def test_next_codes_and_numbers(spark, shop):
    batch = spark.createDataFrame([(10, 1), (11, 2)], "seq long, company_id long")
    codes = {r.seq: r.code for r in numbering.assign_product_codes(batch, shop["products"]).collect()}
    assert codes == {10: "0004", 11: "0001"}
    nos = [r.invoice_no for r in numbering.assign_invoice_numbers(batch.select("seq"), shop["invoices"]).collect()]
    assert sorted(nos) == ["000004", "000005"]
    assert spark.range(1).select(pad_number(F.lit(9999) + 1, 4).alias("c")).first().c == "10000"


def test_sale_totals_edge_cases(spark):
    d = Decimal
    inv = table(spark, "invoices", [{"id": 1, "discount": d("5.00")}, {"id": 2, "discount": None},
                                    {"id": 3, "discount": d("1.00")}])
    lines = table(spark, "invoice_lines", [
        {"id": 1, "sale_id": 1, "line_total": d("100.00"), "line_discount": d("10.00")},
        {"id": 2, "sale_id": 1, "line_total": d("50.00"), "line_discount": d("0.00")},
        {"id": 3, "sale_id": 2, "line_total": d("20.00"), "line_discount": None},
        {"id": 4, "sale_id": 2, "line_total": d("30.00"), "line_discount": d("0.00")},
        {"id": 5, "sale_id": 9, "line_total": d("99.00"), "line_discount": d("0.00")}])
    got = {r.sale_id: (r.line_count, r.gross_total, r.net_total) for r in reports.sale_totals(inv, lines).collect()}
    assert got == {1: (2, d("140.00"), d("135.00")), 2: (2, d("30.00"), d("30.00")), 3: (0, d("0.00"), d("-1.00"))}


@pytest.mark.parametrize("prefix_only,expected", [(False, {1: "0013", 2: "12346", 3: "0001"}),
                                                  (True, {1: "0013", 2: "1235", 3: "0001"})])
def test_product_codes_from_codes_with_letters(spark, prefix_only, expected):
    # made-up product codes for this test
    products = table(spark, "products", [
        {"id": 1, "company_id": 1, "code": "12AB"}, {"id": 2, "company_id": 1, "code": "PROMO-123"},
        {"id": 3, "company_id": 2, "code": "12345"}, {"id": 4, "company_id": 2, "code": " 7"},
        {"id": 5, "company_id": None, "code": "9999"}])
    batch = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "seq long, company_id long")
    got = {r.seq: r.code for r in numbering.assign_product_codes(batch, products, prefix_only=prefix_only).collect()}
    assert got == expected
