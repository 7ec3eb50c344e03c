"""Scalar functions applied over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.columns import age_years as _age_years
from tillpoint.functions.columns import date_literal, digest
from tillpoint.functions.columns import format_cpf as _format_cpf
from tillpoint.functions.columns import stock_level as _stock_level


def stock_level(products: DataFrame) -> DataFrame:
    """Every product's stock rated Baixo, Médio or Alto against its minimum."""
    return products.select("id", "stock_qty", "min_qty", _stock_level().alias("stock_level"))


def format_cpf(customers: DataFrame) -> DataFrame:
    """Customers' taxpayer numbers punctuated when exactly 11 bytes long, else unchanged."""
    return customers.select("id", "cpf", _format_cpf("cpf").alias("cpf_formatted"))


def age_years(customers: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """Completed years each customer has been registered, from the date of created_at to as_of."""
    start = F.to_date("created_at")
    return customers.select("id", start.alias("start_date"), _age_years(start, date_literal(as_of)).alias("years"))


def digest_column(staff: DataFrame) -> DataFrame:
    """SHA-256 fingerprint of each staff email exactly as stored."""
    return staff.select("id", digest("email").alias("email_digest"))


STOCK_LEVEL_SQL = """SELECT id, stock_qty, min_qty,
  CASE WHEN stock_qty <= min_qty THEN 'Baixo' WHEN stock_qty <= 2 * min_qty THEN 'Médio' ELSE 'Alto' END
  AS stock_level FROM products"""
FORMAT_CPF_SQL = """SELECT id, cpf,
  CASE WHEN strlen(cpf) = 11 THEN substr(cpf, 1, 3) || '.' || substr(cpf, 4, 3) || '.' || substr(cpf, 7, 3)
       || '-' || substr(cpf, 10, 2) ELSE cpf END AS cpf_formatted FROM customers"""
AGE_YEARS_SQL = """WITH s AS (SELECT id, CAST(created_at AS DATE) AS d, DATE '2024-12-31' AS e FROM customers)
SELECT id, d AS start_date, CAST(CASE WHEN d <= e THEN
    year(e) - year(d) - CASE WHEN month(e) < month(d) OR (month(e) = month(d) AND day(e) < day(d)) THEN 1 ELSE 0 END
  ELSE -(year(d) - year(e) - CASE WHEN month(d) < month(e) OR (month(d) = month(e) AND day(d) < day(e)) THEN 1
         ELSE 0 END) END AS INTEGER) AS years FROM s"""
DIGEST_COLUMN_SQL = "SELECT id, sha256(email) AS email_digest FROM staff"
