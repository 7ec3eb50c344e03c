"""Listings of master data and the product and low-stock reports.

Names sort case- and accent-blind (água before Banana before Zinco), then by
id, so every order is total. Joins to categories and companies only add a
name: they are left joins to tables that stay small as the data grows, so
Spark broadcasts them by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.columns import folded, is_low_stock, stock_level

_PRODUCT_COLUMNS = ["id", "code", "name", "description", "category_id", "kind", "stock_qty", "min_qty",
                    "cost_price", "sale_price", "unit", "company_id", "active", "created_at", "updated_at"]


def scope(df: DataFrame, company_id: int | None = None, active_only: bool = True,
          companies: DataFrame | None = None) -> DataFrame:
    """Keep live rows of one tenant, of a set of tenants (``companies`` with an ``id`` column), or of all.

    Rows with a null company or null active flag never qualify.
    """
    out = df.where(F.col("company_id").isNotNull())
    if active_only:
        out = out.where(F.col("active"))
    if company_id is not None:
        out = out.where(F.col("company_id") == company_id)
    if companies is not None:
        out = out.join(companies.select(F.col("id").alias("company_id")), "company_id", "left_semi")
    return out


def _by_name(df: DataFrame, name_col: str = "name", *first: str) -> DataFrame:
    return df.orderBy(*first, folded(name_col), F.col("id"))


def list_categories(categories: DataFrame) -> DataFrame:
    """Active categories, all columns, by name."""
    return _by_name(categories.where(F.col("active")))


def list_companies(companies: DataFrame) -> DataFrame:
    """Active companies, all columns, by name."""
    return _by_name(companies.where(F.col("active")))


def list_customers(customers: DataFrame, company_id: int | None = None) -> DataFrame:
    """A tenant's (or every tenant's) active customers, all columns, by company and full name."""
    return _by_name(scope(customers, company_id), "full_name", "company_id")


def list_staff(staff: DataFrame, company_id: int | None = None) -> DataFrame:
    """A tenant's active staff by full name, without the password hash."""
    cols = ["id", "full_name", "email", "access_level", "active", "company_id"]
    return _by_name(scope(staff, company_id).select(*cols), "full_name", "company_id")


def lookup_admins(admins: DataFrame, ids: DataFrame) -> DataFrame:
    """Id, name, email and flag of the active administrators whose id is in ``ids`` (column ``id``)."""
    return (admins.where(F.col("active"))
            .join(ids.select("id").where(F.col("id").isNotNull()), "id", "left_semi")
            .select("id", "full_name", "email", "active"))


def list_outlets(outlets: DataFrame, companies: DataFrame) -> DataFrame:
    """Active outlets of every tenant with their company's name, by name."""
    comps = companies.select(F.col("id").alias("_cid"), F.col("name").alias("company_name"))
    out = outlets.where(F.col("active")).join(comps, F.col("company_id") == F.col("_cid"), "left")
    return _by_name(out.select("id", "name", "address", "company_name"))


def _with_names(products: DataFrame, categories: DataFrame | None, companies: DataFrame | None) -> DataFrame:
    out = products
    if categories is not None:
        cats = categories.select(F.col("id").alias("_cat"), F.col("name").alias("category_name"))
        out = out.join(cats, F.col("category_id") == F.col("_cat"), "left").drop("_cat")
    if companies is not None:
        comps = companies.select(F.col("id").alias("_co"), F.col("name").alias("company_name"))
        out = out.join(comps, F.col("company_id") == F.col("_co"), "left").drop("_co")
    return out


def list_products(products: DataFrame, categories: DataFrame, companies: DataFrame,
                  company_id: int | None = None) -> DataFrame:
    """Active products with category and company names (inactive categories still match), by name."""
    live = products.where(F.col("active"))
    if company_id is not None:
        live = live.where(F.col("company_id") == company_id)
    out = _with_names(live, categories, companies)
    return _by_name(out.select(*_PRODUCT_COLUMNS, "category_name", "company_name"))


def low_stock(products: DataFrame, categories: DataFrame, company_id: int | None = None) -> DataFrame:
    """Active products at or below their minimum, with category name; lowest stock first."""
    live = products.where(F.col("active") & is_low_stock())
    if company_id is not None:
        live = live.where(F.col("company_id") == company_id)
    return (_with_names(live, categories, None).select(*_PRODUCT_COLUMNS, "category_name")
            .orderBy("stock_qty", "id"))


def low_stock_overview(products: DataFrame, companies: DataFrame, categories: DataFrame) -> DataFrame:
    """The low-stock report view across all tenants, inactive companies included."""
    live = products.where(F.col("active") & is_low_stock())
    return (_with_names(live, categories, companies)
            .select("id", "code", "name", "kind", "stock_qty", "min_qty", "company_name", "category_name")
            .orderBy("stock_qty", "id"))


def product_report(products: DataFrame, categories: DataFrame, companies: DataFrame) -> DataFrame:
    """Every product, inactive too, with category and company names and a stock level; by name."""
    out = _with_names(products, categories, companies).withColumn("stock_level", stock_level())
    return _by_name(out.select("id", "code", "name", "description", "kind", "category_name", "stock_qty", "min_qty",
                               "cost_price", "sale_price", "unit", "company_name", "active", "created_at",
                               "stock_level"))


def tenant_scope(products: DataFrame, customers: DataFrame, staff: DataFrame, companies: DataFrame) -> DataFrame:
    """Live rows of the given tenants from the tenant-owned tables: (table_name, id, company_id)."""
    parts = [scope(df, companies=companies).select(F.lit(name).alias("table_name"), "id", "company_id")
             for name, df in (("products", products), ("customers", customers), ("staff", staff))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


LIST_CATEGORIES_SQL = "SELECT * FROM categories WHERE active"
LIST_COMPANIES_SQL = "SELECT * FROM companies WHERE active"
LIST_CUSTOMERS_SQL = "SELECT * FROM customers WHERE active AND company_id IS NOT NULL"
LIST_STAFF_SQL = """SELECT id, full_name, email, access_level, active, company_id FROM staff
WHERE active AND company_id IS NOT NULL"""
LOOKUP_ADMINS_SQL = """SELECT id, full_name, email, active FROM admins
WHERE active AND id IN (SELECT admin_id FROM outlets WHERE admin_id IS NOT NULL)"""
LIST_OUTLETS_SQL = """SELECT o.id, o.name, o.address, c.name AS company_name
FROM outlets o LEFT JOIN companies c ON c.id = o.company_id WHERE o.active"""
LIST_PRODUCTS_SQL = """SELECT p.*, g.name AS category_name, c.name AS company_name
FROM products p LEFT JOIN categories g ON g.id = p.category_id LEFT JOIN companies c ON c.id = p.company_id
WHERE p.active"""
LOW_STOCK_SQL = """SELECT p.*, g.name AS category_name
FROM products p LEFT JOIN categories g ON g.id = p.category_id WHERE p.active AND p.stock_qty <= p.min_qty"""
LOW_STOCK_OVERVIEW_SQL = """SELECT p.id, p.code, p.name, p.kind, p.stock_qty, p.min_qty, c.name AS company_name,
       g.name AS category_name
FROM products p LEFT JOIN companies c ON c.id = p.company_id LEFT JOIN categories g ON g.id = p.category_id
WHERE p.active AND p.stock_qty <= p.min_qty"""
PRODUCT_REPORT_SQL = """SELECT p.id, p.code, p.name, p.description, p.kind, g.name AS category_name, p.stock_qty,
       p.min_qty, p.cost_price, p.sale_price, p.unit, c.name AS company_name, p.active, p.created_at,
       CASE WHEN p.stock_qty <= p.min_qty THEN 'Baixo' WHEN p.stock_qty <= 2 * p.min_qty THEN 'Médio'
            ELSE 'Alto' END AS stock_level
FROM products p LEFT JOIN categories g ON g.id = p.category_id LEFT JOIN companies c ON c.id = p.company_id"""
TENANT_SCOPE_SQL = """
SELECT 'products' AS table_name, id, company_id FROM products
WHERE active AND company_id IN (SELECT id FROM companies WHERE active)
UNION ALL SELECT 'customers', id, company_id FROM customers
WHERE active AND company_id IN (SELECT id FROM companies WHERE active)
UNION ALL SELECT 'staff', id, company_id FROM staff
WHERE active AND company_id IN (SELECT id FROM companies WHERE active)"""
