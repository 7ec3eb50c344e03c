"""The web API's request log as data: deduplicated, classified, bodies parsed.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps the difference between an absent key and a JSON null and never fails a
job on malformed text. Values are read as text and converted by explicit
rules, so a number, a numeric string and a string with a decimal comma are
told apart the same way everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.columns import id_from_text, int_from_text, money_from_text

# Routes of the web API: method and path, with {id} for a numeric last segment.
ROUTES = [
    "POST /api/auth/register", "POST /api/auth/login",
    "GET /api/categories", "POST /api/categories", "PUT /api/categories/{id}", "DELETE /api/categories/{id}",
    "GET /api/companies", "POST /api/companies", "PUT /api/companies/{id}", "DELETE /api/companies/{id}",
    "GET /api/pos", "POST /api/pos", "PUT /api/pos/{id}", "DELETE /api/pos/{id}",
    "GET /api/products", "POST /api/products", "PUT /api/products/{id}", "DELETE /api/products/{id}",
    "GET /api/products/low-stock",
    "GET /api/clients", "POST /api/clients", "PUT /api/clients/{id}", "DELETE /api/clients/{id}",
    "GET /api/users", "POST /api/users", "PUT /api/users/{id}", "DELETE /api/users/{id}",
    "GET /api/admins", "PUT /api/admins/{id}", "DELETE /api/admins/{id}",
    "GET /api/dashboard", "POST /api/sales",
]

# Path segment of each resource and the table it changes.
RESOURCE_TABLES = {
    "products": "products", "clients": "customers", "users": "staff", "categories": "categories",
    "pos": "outlets", "companies": "companies", "admins": "admins",
}

WRITE_METHODS = ["POST", "PUT", "DELETE"]


def route_of(method: str | Column = "method", path: str | Column = "path") -> Column:
    m = F.col(method) if isinstance(method, str) else method
    p = F.col(path) if isinstance(path, str) else path
    r = F.concat(m, F.lit(" "), F.regexp_replace(p, r"/[0-9]+$", "/{id}"))
    return F.when(r.isin(ROUTES), r).otherwise(F.lit("other"))


def target_id(path: str | Column = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    digits = F.regexp_extract(p, r"/([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def distinct_requests(api_requests: DataFrame) -> DataFrame:
    """One row per seq: repeated deliveries of a request are identical copies."""
    return api_requests.dropDuplicates(["seq"])


def body_variant(body: str | Column = "body") -> Column:
    """The parsed body, null unless the whole text is one JSON value.

    The parser itself stops after the first value. Text that follows it shows
    when the body is read as the only element of a list and as a field's value.
    """
    b = F.col(body) if isinstance(body, str) else body
    alone = (F.try_parse_json(F.concat(F.lit("["), b, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"b":'), b, F.lit("}"))).isNotNull())
    return F.when(alone, F.try_parse_json(b))


def is_object(v: Column) -> Column:
    """True when the parsed body is a JSON object (false for arrays, scalars and malformed text)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def with_route(requests: DataFrame) -> DataFrame:
    return requests.withColumn("route", route_of()).withColumn("target_id", target_id())


def parsed_requests(api_requests: DataFrame) -> DataFrame:
    """Distinct requests with ``route``, ``target_id`` and ``_parsed``, to be written once and read by ``requests_for``.

    ``_parsed`` is a list that holds only the parsed body. A body written by itself
    may be stored as columns of one type each, and 2.0 could come back as 2.
    """
    return with_route(distinct_requests(api_requests)).withColumn("_parsed", F.array(body_variant()))


def requests_for(api_requests: DataFrame, *routes: str) -> DataFrame:
    """Distinct requests of the given routes with ``route``, ``target_id``, ``v`` (parsed body) and ``body_ok``.

    Takes the log as it is or as ``parsed_requests`` leaves it.
    """
    if "_parsed" in api_requests.columns:
        out = api_requests.where(F.col("route").isin(list(routes))).withColumn("v", F.col("_parsed")[0]).drop("_parsed")
        return out.withColumn("body_ok", is_object(F.col("v")))
    # Copies of a request are identical rows, so filtering on the route before
    # removing copies gives the same rows and de-duplicates far fewer bodies.
    out = with_route(api_requests).where(F.col("route").isin(list(routes)))
    out = distinct_requests(out)
    return out.withColumn("v", body_variant()).withColumn("body_ok", is_object(F.col("v")))


# Field access on a parsed body -------------------------------------------------------------

def present(v: Column, key: str) -> Column:
    """The key exists in the object (its value may be JSON null)."""
    return F.variant_get(v, f"$.{key}", "variant").isNotNull()


def text(v: Column, key: str) -> Column:
    """The value as text (numbers in their JSON spelling); absent keys and JSON null give null."""
    return F.try_variant_get(v, f"$.{key}", "string")


def blank(v: Column, key: str) -> Column:
    """Absent, null or the empty string."""
    t = text(v, key)
    return t.isNull() | (t == "")


def money(v: Column, key: str) -> Column:
    return money_from_text(text(v, key))


def money_unreadable(v: Column, key: str) -> Column:
    """A value is present and not null but is not a plain decimal."""
    return text(v, key).isNotNull() & money(v, key).isNull()


def integer(v: Column, key: str) -> Column:
    """A JSON integer or a string of digits; a number with a fraction or an exponent, even 2.0, is null."""
    kind = F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))
    return F.when(kind.isin("BIGINT", "STRING"), int_from_text(text(v, key)))


def identifier(v: Column, key: str) -> Column:
    return id_from_text(text(v, key))


def items(v: Column, key: str = "itens") -> Column:
    """The list under ``key`` as array<variant>; null when absent or not a list."""
    return F.try_variant_get(v, f"$.{key}", "array<variant>")


def parse_requests(api_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classify the raw request log: one row per distinct seq, plus a quarantine of bad bodies.

    Returns ``(classified, quarantine)``. ``classified`` has route, target id,
    whether the body is null or a JSON object, whether the request writes,
    and its 1-based arrival rank among distinct requests. ``quarantine``
    keeps the raw text of bodies that do not parse as an object.
    """
    from tillpoint.operators.numbering import number_rows

    reqs = with_route(distinct_requests(api_requests))
    reqs = reqs.withColumn("body_ok", F.col("body").isNull() | is_object(body_variant()))
    ranked = number_rows(reqs, ["seq"], rank_col="arrival_rank")
    classified = ranked.select(
        "seq", "received_at", "route", "target_id", "user_id", "company_id", "body_ok",
        F.col("method").isin(WRITE_METHODS).alias("is_write"), "arrival_rank")
    quarantine = reqs.where(~F.col("body_ok")).select("seq", "received_at", "method", "path", "body")
    return classified, quarantine


_ROUTE_VALUES = ", ".join(f"'{r}'" for r in ROUTES)
PARSE_REQUESTS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) * FROM api_requests ORDER BY seq),
r AS (SELECT *, method || ' ' || regexp_replace(path, '/[0-9]+$', '/{{id}}') AS rt FROM d)
SELECT seq, received_at, CASE WHEN rt IN ({_ROUTE_VALUES}) THEN rt ELSE 'other' END AS route,
       TRY_CAST(NULLIF(regexp_extract(path, '/([0-9]+)$', 1), '') AS BIGINT) AS target_id, user_id, company_id,
       body IS NULL OR COALESCE(TRY(json_type(body::JSON)) = 'OBJECT', false) AS body_ok,
       method IN ('POST', 'PUT', 'DELETE') AS is_write,
       ROW_NUMBER() OVER (ORDER BY seq) AS arrival_rank
FROM r
"""
