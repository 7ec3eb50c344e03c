"""Data-integrity rules as data-quality jobs.

The rules come from the table specification: required columns, allowed
values, maximum lengths, unique keys and foreign keys with their delete
behaviour. Each check returns one row per violation and never stops a job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.columns import folded
from tillpoint.schema import STORED_TABLES, TABLES
from tillpoint.session import materialize


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# Column rules ------------------------------------------------------------------------------

def check_columns_of(table: str, df: DataFrame) -> DataFrame:
    """Violations of one table's column rules in a single pass: (table_name, row_id, column_name, rule)."""
    spec = TABLES[table]
    checks = []

    def v(cond, column, rule):
        checks.append(F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))))

    for c in spec.required:
        v(F.col(c).isNull(), c, "required")
    for c, allowed in spec.enums.items():
        v(F.col(c).isNotNull() & ~F.col(c).isin(allowed), c, "enum")
    for c, n in spec.lengths.items():
        v(F.char_length(F.col(c)) > n, c, "length")
    return (df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                      F.explode(F.array_compact(F.array(*checks))).alias("_v"))
            .select("table_name", "row_id", "_v.column_name", "_v.rule"))


def check_columns(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_columns_of(n, tables[n]) for n in STORED_TABLES if n in tables])


def _sql_list(values):
    return ", ".join("'" + x.replace("'", "''") + "'" for x in values)


def _check_columns_sql() -> str:
    parts = []
    for n in STORED_TABLES:
        spec = TABLES[n]
        for c in spec.required:
            parts.append(f"SELECT '{n}' AS table_name, id AS row_id, '{c}' AS column_name, 'required' AS rule "
                         f"FROM {n} WHERE {c} IS NULL")
        for c, allowed in spec.enums.items():
            parts.append(f"SELECT '{n}', id, '{c}', 'enum' FROM {n} WHERE {c} NOT IN ({_sql_list(allowed)})")
        for c, k in spec.lengths.items():
            parts.append(f"SELECT '{n}', id, '{c}', 'length' FROM {n} WHERE length({c}) > {k}")
    return "\nUNION ALL ".join(parts)


CHECK_COLUMNS_SQL = _check_columns_sql()


# Unique keys -------------------------------------------------------------------------------

def check_unique_key(table: str, df: DataFrame, columns: tuple[str, ...], is_folded: bool) -> DataFrame:
    """Rows repeating a key value; the smallest id keeps it. Nulls never conflict.

    Only duplicated values are joined back, so the join's small side is the
    set of repeated keys, not the table.
    """
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    kcols = [(folded(c) if is_folded else F.col(c)).alias(f"_k{i}") for i, c in enumerate(columns)]
    keyed = keyed.select("id", *kcols)
    knames = [f"_k{i}" for i in range(len(columns))]
    dups = (keyed.groupBy(*knames).agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).drop("_n"))
    return (keyed.join(dups, knames).where(F.col("id") != F.col("kept_id"))
            .select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                    F.lit(",".join(columns)).alias("key_name"), "kept_id"))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name in STORED_TABLES:
        if name not in tables:
            continue
        for key in TABLES[name].unique:
            parts.append(check_unique_key(name, tables[name], key.columns, key.folded))
    return _union(parts)


def _check_unique_sql() -> str:
    parts = []
    for n in STORED_TABLES:
        for key in TABLES[n].unique:
            cols = key.columns
            k = [f"lower(strip_accents({c}))" if key.folded else c for c in cols]
            notnull = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            parts.append(
                f"SELECT '{n}' AS table_name, id AS row_id, '{','.join(cols)}' AS key_name, kept_id FROM "
                f"(SELECT id, MIN(id) OVER (PARTITION BY {', '.join(k)}) AS kept_id FROM {n} WHERE {notnull}) "
                f"WHERE id <> kept_id")
    return "\nUNION ALL ".join(parts)


CHECK_UNIQUE_SQL = _check_unique_sql()


# Foreign keys ------------------------------------------------------------------------------

def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null references without a parent row, over every declared foreign key.

    An inactive parent is a valid parent. Per key, the distinct referenced
    values are found first (aggregated map-side), the ones without a parent
    are isolated by an anti join and written, all keys in one job. Their true
    size then decides how the violating rows are picked out: normally they are
    few and broadcast, and child rows are not shuffled by a hot reference such
    as a best-selling product.
    """
    keys, missing = [], []
    for name in STORED_TABLES:
        if name not in tables:
            continue
        for fk in TABLES[name].foreign:
            if fk.parent not in tables:
                continue
            referenced = tables[name].select(F.col(fk.column).alias("missing_id")).where("missing_id is not null").distinct()
            lost = referenced.join(tables[fk.parent].select(F.col("id").alias("missing_id")), "missing_id", "left_anti")
            keys.append((name, fk.column))
            missing.append(lost.select(F.lit(len(keys)).alias("key"), "missing_id"))
    written = materialize(_union(missing), "missing-parents")
    parts = []
    for i, (name, column) in enumerate(keys, 1):
        child = tables[name].select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                                    F.lit(column).alias("column_name"), F.col(column).alias("missing_id"))
        parts.append(child.join(written.where(F.col("key") == i).select("missing_id"), "missing_id", "left_semi")
                     .select("table_name", "row_id", "column_name", "missing_id"))
    return _union(parts)


def _check_fk_sql() -> str:
    parts = []
    for n in STORED_TABLES:
        for fk in TABLES[n].foreign:
            parts.append(f"SELECT '{n}' AS table_name, id AS row_id, '{fk.column}' AS column_name, "
                         f"{fk.column} AS missing_id FROM {n} WHERE {fk.column} IS NOT NULL "
                         f"AND {fk.column} NOT IN (SELECT id FROM {fk.parent})")
    return "\nUNION ALL ".join(parts)


CHECK_FOREIGN_KEYS_SQL = _check_fk_sql()


# Hard deletes ------------------------------------------------------------------------------

# Tables whose rows can be soft-deleted and later purged.
PURGEABLE = ["companies", "categories", "admins", "outlets", "staff", "customers", "products"]
# Children removed with their parent: parent table -> [(child table, reference column)].
CASCADES = {"companies": [("outlets", "company_id"), ("products", "company_id"), ("customers", "company_id")],
            "admins": [("outlets", "admin_id")]}
# References cleared when their parent is purged: (table, column, parent table).
SET_NULL = [("admins", "company_id", "companies"), ("staff", "company_id", "companies"),
            ("staff", "admin_id", "admins"), ("products", "category_id", "categories")]
# Children that forbid deleting the row they point at: parent -> [(child table, column)].
RESTRICTS = {"customers": [("invoices", "customer_id")],
             "staff": [("invoices", "user_id"), ("purchase_orders", "user_id")],
             "outlets": [("invoices", "outlet_id")],
             "products": [("invoice_lines", "product_id"), ("purchase_lines", "product_id")]}


def _referenced(tables: dict[str, DataFrame], parent: str) -> DataFrame:
    """Distinct ids of ``parent`` that some restricting child points at (aggregated before joining)."""
    refs = [tables[child].select(F.col(col).alias("id")).where(F.col("id").isNotNull())
            for child, col in RESTRICTS.get(parent, [])]
    return _union(refs).distinct()


def blocked_deletes(tables: dict[str, DataFrame]) -> DataFrame:
    """For every row with active false: is a hard delete blocked by restricting children,
    directly or through the rows its deletion would cascade to?"""
    blockers: dict[str, DataFrame] = {}
    for parent in RESTRICTS:
        blockers[parent] = _referenced(tables, parent)
    via = {}
    for parent, edges in CASCADES.items():
        parts = [tables[child].join(blockers[child], "id", "left_semi").select(F.col(col).alias("id"))
                 for child, col in edges]
        via[parent] = _union(parts).where(F.col("id").isNotNull()).distinct()
    parts = []
    for name in PURGEABLE:
        cand = tables[name].where(F.col("active") == F.lit(False)).select("id")
        block = blockers.get(name, via.get(name))
        if block is None:
            flagged = cand.withColumn("blocked", F.lit(False))
        else:
            b = block.select(F.col("id").alias("_b")).distinct()
            flagged = (cand.join(b, F.col("id") == F.col("_b"), "left")
                       .select("id", F.col("_b").isNotNull().alias("blocked")))
        parts.append(flagged.select(F.lit(name).alias("table_name"), "id", "blocked"))
    return _union(parts)


def purge_rows(tables: dict[str, DataFrame], blocked: DataFrame | None = None) -> DataFrame:
    """Effects of hard-deleting the unblocked soft-deleted rows.

    'deleted' for each purged row and each row removed by cascade; 'nulled'
    for each surviving row whose reference to a purged row is cleared.
    """
    if blocked is None:
        blocked = blocked_deletes(tables)
    purged = blocked.where(~F.col("blocked")).select("table_name", "id")

    def ids(table):
        return purged.where(F.col("table_name") == table).select("id")

    deleted = [purged.select("table_name", "id")]
    for parent, edges in CASCADES.items():
        for child, col in edges:
            gone = ids(parent).select(F.col("id").alias(col))
            deleted.append(tables[child].join(gone, col, "left_semi").select(F.lit(child).alias("table_name"), "id"))
    deleted_all = _union(deleted).distinct()
    out = [deleted_all.select("table_name", "id", F.lit("deleted").alias("action"),
                              F.lit(None).cast("string").alias("column_name"))]
    for table, col, parent in SET_NULL:
        gone = ids(parent).select(F.col("id").alias(col))
        hit = tables[table].join(gone, col, "left_semi").select("id")
        survivors = hit.join(deleted_all.where(F.col("table_name") == table).select("id"), "id", "left_anti")
        out.append(survivors.select(F.lit(table).alias("table_name"), "id", F.lit("nulled").alias("action"),
                                    F.lit(col).alias("column_name")))
    return _union(out).distinct()


def apply_purge(tables: dict[str, DataFrame], effects: DataFrame) -> dict[str, DataFrame]:
    """Next state of every table after a purge: deleted rows removed, set-null references cleared."""
    nxt = dict(tables)
    for name in set(PURGEABLE):
        gone = effects.where((F.col("table_name") == name) & (F.col("action") == "deleted")).select("id")
        nxt[name] = tables[name].join(gone, "id", "left_anti")
    for table, col, _ in SET_NULL:
        hit = (effects.where((F.col("table_name") == table) & (F.col("column_name") == col))
               .select(F.col("id").alias("_hit")))
        df = nxt[table]
        nxt[table] = (df.join(hit, df["id"] == hit["_hit"], "left")
                      .withColumn(col, F.when(F.col("_hit").isNull(), F.col(col)))
                      .drop("_hit").select(*tables[table].columns))
    return nxt


BLOCKED_DELETES_SQL = """
WITH ri AS (SELECT customer_id AS id FROM invoices),
rs AS (SELECT user_id AS id FROM invoices UNION SELECT user_id FROM purchase_orders),
ro AS (SELECT outlet_id AS id FROM invoices),
rp AS (SELECT product_id AS id FROM invoice_lines UNION SELECT product_id FROM purchase_lines),
bc AS (SELECT company_id AS id FROM outlets WHERE id IN (SELECT id FROM ro)
       UNION SELECT company_id FROM products WHERE id IN (SELECT id FROM rp)
       UNION SELECT company_id FROM customers WHERE id IN (SELECT id FROM ri)),
ba AS (SELECT admin_id AS id FROM outlets WHERE id IN (SELECT id FROM ro))
SELECT 'companies' AS table_name, id, id IN (SELECT id FROM bc WHERE id IS NOT NULL) AS blocked
FROM companies WHERE active = false
UNION ALL SELECT 'categories', id, false FROM categories WHERE active = false
UNION ALL SELECT 'admins', id, id IN (SELECT id FROM ba WHERE id IS NOT NULL) FROM admins WHERE active = false
UNION ALL SELECT 'outlets', id, id IN (SELECT id FROM ro WHERE id IS NOT NULL) FROM outlets WHERE active = false
UNION ALL SELECT 'staff', id, id IN (SELECT id FROM rs WHERE id IS NOT NULL) FROM staff WHERE active = false
UNION ALL SELECT 'customers', id, id IN (SELECT id FROM ri WHERE id IS NOT NULL) FROM customers WHERE active = false
UNION ALL SELECT 'products', id, id IN (SELECT id FROM rp WHERE id IS NOT NULL) FROM products WHERE active = false
"""

PURGE_ROWS_SQL = f"""
WITH b AS ({BLOCKED_DELETES_SQL}),
p AS (SELECT table_name, id FROM b WHERE NOT blocked),
d AS (SELECT table_name, id FROM p
      UNION SELECT 'outlets', id FROM outlets
            WHERE company_id IN (SELECT id FROM p WHERE table_name = 'companies')
               OR admin_id IN (SELECT id FROM p WHERE table_name = 'admins')
      UNION SELECT 'products', id FROM products WHERE company_id IN (SELECT id FROM p WHERE table_name = 'companies')
      UNION SELECT 'customers', id FROM customers
            WHERE company_id IN (SELECT id FROM p WHERE table_name = 'companies'))
SELECT table_name, id, 'deleted' AS action, CAST(NULL AS VARCHAR) AS column_name FROM d
UNION SELECT 'admins', id, 'nulled', 'company_id' FROM admins
      WHERE company_id IN (SELECT id FROM p WHERE table_name = 'companies')
        AND id NOT IN (SELECT id FROM d WHERE table_name = 'admins')
UNION SELECT 'staff', id, 'nulled', 'company_id' FROM staff
      WHERE company_id IN (SELECT id FROM p WHERE table_name = 'companies')
        AND id NOT IN (SELECT id FROM d WHERE table_name = 'staff')
UNION SELECT 'staff', id, 'nulled', 'admin_id' FROM staff
      WHERE admin_id IN (SELECT id FROM p WHERE table_name = 'admins')
        AND id NOT IN (SELECT id FROM d WHERE table_name = 'staff')
UNION SELECT 'products', id, 'nulled', 'category_id' FROM products
      WHERE category_id IN (SELECT id FROM p WHERE table_name = 'categories')
        AND id NOT IN (SELECT id FROM d WHERE table_name = 'products')
"""
