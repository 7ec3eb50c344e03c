"""Ready-to-run jobs: each reads the tables it needs from a folder and returns its result.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``{table}.parquet`` per table, and uses the documented default parameters.
Jobs whose work includes persisting a result write it under a fresh folder
below ``spark.checkpoint.dir`` and return the data read back from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import accounts, audit, catalog, changes, column_jobs, integrity, numbering, planning, reports, sales, stock
from tillpoint.operators import products as products_ops
from tillpoint.plans import replay
from tillpoint.plans.sql import register_sql
from tillpoint.schema import STORED_TABLES
from tillpoint.session import materialize, new_work_dir
from tillpoint.sources import export
from tillpoint.sources import requests as rq
from tillpoint.sources.publish import publish
from tillpoint.sources.tables import load_report, load_table, load_tables, table_path, write_table
from tillpoint.sources.versions import load_version, save_version
from tillpoint.streaming import daily as daily_streaming
from tillpoint.streaming import ledger as ledger_streaming
from tillpoint.streaming import posting as posting_streaming
from tillpoint.streaming import sessions as sessions_streaming
from tillpoint.streaming.sources import run_to_end, stream_table


def _load(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return load_tables(spark, tables_dir, names)


_KPI_TABLES = ("companies", "products", "customers", "outlets", "invoices", "invoice_lines")


def sale_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "invoices", "invoice_lines")
    return reports.sale_totals(t["invoices"], t["invoice_lines"])


def company_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_kpis(*_load(spark, tables_dir, *_KPI_TABLES).values())


def company_kpis_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_kpis(*_load(spark, tables_dir, *_KPI_TABLES).values(), literal=True)


def active_company_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_company_kpis(*_load(spark, tables_dir, *_KPI_TABLES).values())


def active_company_kpis_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_company_kpis(*_load(spark, tables_dir, *_KPI_TABLES).values(), literal=True)


def lowest_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lowest_stock(_load(spark, tables_dir, "products")["products"])


def recent_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "invoices", "invoice_lines", "outlets", "customers")
    return reports.recent_sales(t["invoices"], t["invoice_lines"], t["outlets"], t["customers"])


def dashboard(spark: SparkSession, tables_dir: str, as_of: str | None = None,
              company_id: int | None = None) -> DataFrame:
    """The nested dashboard of every company (or one), also written as JSON lines with nulls kept."""
    board = reports.dashboard(*_load(spark, tables_dir, *_KPI_TABLES).values(), as_of=as_of, company_id=company_id)
    board = materialize(board, "dashboard-rows")
    export.write_nested_json(board, new_work_dir(spark, "dashboard"))
    return board


def sales_period_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "invoices", "invoice_lines", "customers", "staff", "outlets")
    return reports.sales_period_report(t["invoices"], t["invoice_lines"], t["customers"], t["staff"], t["outlets"])


def sales_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "invoices", "invoice_lines", "customers", "staff", "outlets", "companies")
    return reports.sales_of_day(t["invoices"], t["invoice_lines"], t["customers"], t["staff"], t["outlets"],
                                t["companies"])


def list_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.list_categories(_load(spark, tables_dir, "categories")["categories"])


def list_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.list_companies(_load(spark, tables_dir, "companies")["companies"])


def list_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.list_customers(_load(spark, tables_dir, "customers")["customers"])


def list_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.list_staff(_load(spark, tables_dir, "staff")["staff"])


def lookup_admins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Administrators named as the responsible admin of some outlet."""
    t = _load(spark, tables_dir, "admins", "outlets")
    return catalog.lookup_admins(t["admins"], t["outlets"].select(F.col("admin_id").alias("id")))


def list_outlets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "outlets", "companies")
    return catalog.list_outlets(t["outlets"], t["companies"])


def list_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "products", "categories", "companies")
    return catalog.list_products(t["products"], t["categories"], t["companies"])


def low_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "products", "categories")
    return catalog.low_stock(t["products"], t["categories"])


def low_stock_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "products", "companies", "categories")
    return catalog.low_stock_overview(t["products"], t["companies"], t["categories"])


def product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "products", "categories", "companies")
    return catalog.product_report(t["products"], t["categories"], t["companies"])


def tenant_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live rows of the active companies."""
    t = _load(spark, tables_dir, "products", "customers", "staff", "companies")
    active = t["companies"].where(F.col("active"))
    return catalog.tenant_scope(t["products"], t["customers"], t["staff"], active)


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product report written as API-style JSON lines and read back."""
    out = new_work_dir(spark, "export_json")
    return export.export_json(product_report(spark, tables_dir), out)


def stock_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_jobs.stock_level(_load(spark, tables_dir, "products")["products"])


def format_cpf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_jobs.format_cpf(_load(spark, tables_dir, "customers")["customers"])


def age_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_jobs.age_years(_load(spark, tables_dir, "customers")["customers"])


def digest_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_jobs.digest_column(_load(spark, tables_dir, "staff")["staff"])


def load_tables_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all twelve tables with schema verification and report what was read."""
    return load_report(load_tables(spark, tables_dir))


# Stock -------------------------------------------------------------------------------------

def apply_sales_to_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "products", "invoice_lines")
    return stock.apply_sales_to_stock(t["products"], t["invoice_lines"])


def apply_purchases_to_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "products", "purchase_lines")
    return stock.apply_purchases_to_stock(t["products"], t["purchase_lines"])


def closing_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "products", "invoice_lines", "purchase_lines")
    return stock.closing_stock(t["products"], t["invoice_lines"], t["purchase_lines"])


_LEDGER_TABLES = ("products", "invoices", "invoice_lines", "purchase_orders", "purchase_lines")


def stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the movement history and write it as a table, clustered by product."""
    ledger = stock.stock_ledger(*_load(spark, tables_dir, *_LEDGER_TABLES).values())
    out = new_work_dir(spark, "stock_ledger")
    write_table(ledger, out, sort_within=["product_id", "movement_no"])
    return spark.read.parquet(out)


# Numbering ---------------------------------------------------------------------------------

def _sale_request_seqs(api_requests: DataFrame, parsed_only: bool = False) -> DataFrame:
    reqs = rq.requests_for(api_requests, "POST /api/sales")
    if parsed_only:
        reqs = reqs.where(F.col("body_ok"))
    return reqs.select("seq")


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New invoice ids for the sale requests of the log, in arrival order."""
    t = _load(spark, tables_dir, "api_requests", "invoices")
    return numbering.assign_ids(_sale_request_seqs(t["api_requests"]), t["invoices"]).select("seq", "new_id")


def assign_invoice_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next invoice numbers for the sale requests whose body parses."""
    t = _load(spark, tables_dir, "api_requests", "invoices")
    batch = _sale_request_seqs(t["api_requests"], parsed_only=True)
    return numbering.assign_invoice_numbers(batch, t["invoices"]).select("seq", "invoice_no")


def assign_product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next product codes for the product creation requests that name a company."""
    t = _load(spark, tables_dir, "api_requests", "products")
    batch = (rq.requests_for(t["api_requests"], "POST /api/products")
             .where(F.col("company_id").isNotNull()).select("seq", "company_id"))
    return numbering.assign_product_codes(batch, t["products"]).select("seq", "company_id", "code")


# Requests, sales and products --------------------------------------------------------------

def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify the request log; requests whose body does not parse are written to a quarantine table."""
    classified, quarantine = rq.parse_requests(_load(spark, tables_dir, "api_requests")["api_requests"])
    out = new_work_dir(spark, "parse_requests")
    publish({"requests": classified, "quarantine": quarantine}, out)
    return spark.read.parquet(f"{out}/requests")


def ingest_sale_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.ingest_sale_requests(_load(spark, tables_dir, "api_requests")["api_requests"])


_POSTING_TABLES = ("api_requests", "invoices", "invoice_lines", "products", "customers", "staff", "outlets")


def post_sales(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Post the whole sale log: write invoices, lines, products, movements and quarantine; return outcomes.

    A run that stopped is repeated with the same ``target_dir``: what is already
    committed there is not posted again. Without it every run writes a folder of its own.
    """
    posting = sales.post_sales(*_load(spark, tables_dir, *_POSTING_TABLES).values())
    out = target_dir or new_work_dir(spark, "post_sales")
    publish(posting._asdict(), out)
    return spark.read.parquet(f"{out}/outcomes").orderBy("seq")


def create_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "api_requests", "products", "categories")
    created = products_ops.create_products(t["api_requests"], t["products"], t["categories"])
    out = new_work_dir(spark, "create_products")
    publish({"created": created, "new_products": products_ops.new_product_rows(created)}, out)
    return spark.read.parquet(f"{out}/created").drop("description", "received_at").orderBy("seq")


def opening_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products created with prefix-numbered codes, each with its opening stock movement."""
    t = _load(spark, tables_dir, "api_requests", "products", "categories")
    created = products_ops.create_products(t["api_requests"], t["products"], t["categories"], prefix_only=True)
    out = new_work_dir(spark, "opening_movements")
    publish({"new_products": products_ops.new_product_rows(created),
             "movements": products_ops.opening_movements(created)}, out)
    return spark.read.parquet(f"{out}/movements")


# Planning ----------------------------------------------------------------------------------

def monthly_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.monthly_margin(*_load(spark, tables_dir, "invoices", "invoice_lines", "outlets", "products").values())


def month_end_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.month_end_stock(*_load(spark, tables_dir, "products", "invoice_lines", "purchase_lines").values())


def stock_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.stock_cover(*_load(spark, tables_dir, "products", "invoices", "invoice_lines").values())


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.bought_together(_load(spark, tables_dir, "invoice_lines")["invoice_lines"])


# Integrity ---------------------------------------------------------------------------------

def _stored(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return _load(spark, tables_dir, *STORED_TABLES)


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column-rule violations of every stored table, written to a quality table."""
    out = new_work_dir(spark, "check_columns")
    write_table(integrity.check_columns(_stored(spark, tables_dir)), out)
    return spark.read.parquet(out)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique-key violations, written to a quality table."""
    out = new_work_dir(spark, "check_unique")
    write_table(integrity.check_unique(_stored(spark, tables_dir)), out)
    return spark.read.parquet(out)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_foreign_keys(_stored(spark, tables_dir))


def blocked_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.blocked_deletes(_stored(spark, tables_dir))


def purge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purge effects; the changed tables are written to a new location beside the effects."""
    tables = _stored(spark, tables_dir)
    effects = integrity.purge_rows(tables)
    out = new_work_dir(spark, "purge_rows")
    write_table(effects, f"{out}/effects")
    effects = spark.read.parquet(f"{out}/effects")
    nxt = integrity.apply_purge(tables, effects)
    publish({name: nxt[name] for name in integrity.PURGEABLE}, f"{out}/tables")
    return effects


# Master-data changes -----------------------------------------------------------------------

def _update_job(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    spec = changes.UPDATES[table]
    parents = [p for (t, _), p in changes.UPDATE_PARENTS.items() if t == table]
    t = _load(spark, tables_dir, "api_requests", table, *parents)
    nxt = changes.apply_updates(spec, t[table], t["api_requests"], {p: t[p] for p in parents})
    out = new_work_dir(spark, f"update_{table}")
    write_table(nxt, out)
    return spark.read.parquet(out)


def update_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _update_job(spark, tables_dir, "products")


def update_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _update_job(spark, tables_dir, "customers")


def update_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _update_job(spark, tables_dir, "staff")


def update_admins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _update_job(spark, tables_dir, "admins")


def update_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _update_job(spark, tables_dir, "categories")


def update_outlets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _update_job(spark, tables_dir, "outlets")


def update_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _update_job(spark, tables_dir, "companies")


_DELETABLE = ("products", "customers", "staff", "categories", "outlets", "companies", "admins")


def soft_delete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the DELETE requests deactivate; each changed table is written with those rows inactive."""
    t = _load(spark, tables_dir, "api_requests", *_DELETABLE)
    out = new_work_dir(spark, "soft_delete_rows")
    write_table(changes.soft_delete_rows(t, t["api_requests"]), f"{out}/deleted")
    deleted = spark.read.parquet(f"{out}/deleted")
    publish({name: changes.apply_soft_deletes(name, t[name], deleted) for name in _DELETABLE}, f"{out}/tables")
    return deleted


_INSERT_COLUMNS = {
    "customers": ["seq", "accepted", "reject_reason", "customer_id", "full_name", "cpf", "cnpj", "customer_type",
                  "email", "phone", "city", "state", "postcode", "company_id"],
    "categories": ["seq", "accepted", "reject_reason", "category_id", "name", "description"],
    "outlets": ["seq", "accepted", "reject_reason", "outlet_id", "name", "company_id", "admin_id", "address"],
    "companies": ["seq", "accepted", "reject_reason", "company_id", "name", "cnpj", "address", "phone", "email"],
}


def _insert_job(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    spec = changes.INSERTS[table]
    parents = sorted(set(spec.references.values()))
    t = _load(spark, tables_dir, "api_requests", table, *parents)
    outcomes = changes.insert_rows(spec, t[table], t["api_requests"], {p: t[p] for p in parents})
    out = new_work_dir(spark, f"insert_{table}")
    outcomes = materialize(outcomes, f"insert-{table}")
    publish({"outcomes": outcomes, "table": t[table].unionByName(changes.new_rows(table, outcomes, spec.id_column))}, out)
    return spark.read.parquet(f"{out}/outcomes").select(*_INSERT_COLUMNS[table]).orderBy("seq")


def insert_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _insert_job(spark, tables_dir, "customers")


def insert_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _insert_job(spark, tables_dir, "categories")


def insert_outlets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _insert_job(spark, tables_dir, "outlets")


def insert_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _insert_job(spark, tables_dir, "companies")


# Accounts ----------------------------------------------------------------------------------

def resolve_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "api_requests", "staff", "admins")
    resolved = accounts.resolve_logins(accounts.login_requests(t["api_requests"]), t["staff"], t["admins"])
    return resolved.select("seq", "email", "account_id", "role", "full_name", "access_level", "company_id",
                           "company_override")


def session_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of the logins resolved to staff users, appended to a sessions table."""
    t = _load(spark, tables_dir, "api_requests", "staff", "admins")
    resolved = accounts.resolve_logins(accounts.login_requests(t["api_requests"]), t["staff"], t["admins"])
    out = new_work_dir(spark, "sessions")
    write_table(accounts.session_records(resolved), out, mode="append")
    return spark.read.parquet(out)


def register_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen sign-ups; accepted accounts are appended to staff with only a password digest."""
    t = _load(spark, tables_dir, "api_requests", "staff")
    screened = accounts.register_staff(t["api_requests"], t["staff"])
    out = new_work_dir(spark, "register_staff")
    screened = materialize(screened, "sign-ups")
    publish({"outcomes": screened, "table": t["staff"].unionByName(changes.new_rows("staff", screened, "user_id"))}, out)
    return spark.read.parquet(f"{out}/outcomes").select(
        "seq", "accepted", "reject_reason", "user_id", "full_name", "email", "access_level", "company_id").orderBy("seq")


# Streaming ---------------------------------------------------------------------------------

def _stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return stream_table(spark, table, table_path(tables_dir, table))


def stream_stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream sale and purchase lines through the per-product balance state; return the appended movements."""
    t = _load(spark, tables_dir, "products", "invoices", "purchase_orders")
    out = new_work_dir(spark, "stream_stock_ledger")
    q = ledger_streaming.start_ledger(_stream(spark, tables_dir, "invoice_lines"),
                                      _stream(spark, tables_dir, "purchase_lines"),
                                      t["products"], t["invoices"], t["purchase_orders"],
                                      f"{out}/ledger", f"{out}/checkpoint")
    run_to_end(q)
    return ledger_streaming.streamed_movements(spark, f"{out}/ledger")


def stream_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "staff", "admins")
    out = new_work_dir(spark, "stream_sessions")
    q = sessions_streaming.start_sessions(_stream(spark, tables_dir, "api_requests"), t["staff"], t["admins"],
                                          f"{out}/sessions", f"{out}/checkpoint")
    run_to_end(q)
    return spark.read.parquet(f"{out}/sessions")


def stream_company_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "outlets")
    out = new_work_dir(spark, "stream_company_daily_sales")
    q = daily_streaming.start_daily_sales(_stream(spark, tables_dir, "invoices"),
                                          _stream(spark, tables_dir, "invoice_lines"), t["outlets"],
                                          f"{out}/changes", f"{out}/checkpoint")
    run_to_end(q)
    return daily_streaming.daily_sales(spark.read.parquet(f"{out}/changes"))


def stream_post_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "invoices", "invoice_lines", "products", "customers", "staff", "outlets")
    out = new_work_dir(spark, "stream_post_sales")
    q = posting_streaming.start_posting(_stream(spark, tables_dir, "api_requests"), t, f"{out}/posted",
                                        f"{out}/checkpoint")
    run_to_end(q)
    return posting_streaming.posted(spark, f"{out}/posted")


# SQL surface -------------------------------------------------------------------------------

_SQL_TABLES = ("companies", "products", "categories", "customers", "staff", "outlets", "invoices", "invoice_lines")


def sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the views and functions, then run the period report through its SQL table function."""
    register_sql(spark, _load(spark, tables_dir, *_SQL_TABLES))
    return spark.sql("SELECT * FROM sales_period_report(DATE'2024-01-01', DATE'2024-03-31', NULL)")


_REPLAY_TABLES = ("companies", "categories", "admins", "outlets", "staff", "customers", "products", "invoices",
                  "invoice_lines")


def _replayed(spark: SparkSession, tables_dir: str, *logs: str) -> tuple[dict[str, DataFrame], replay.Replay]:
    """The tables before some stretches of the request log, and what the log does to them."""
    t = _load(spark, tables_dir, *logs, *_REPLAY_TABLES)
    before = {n: t[n] for n in _REPLAY_TABLES}
    return before, replay.replay_requests(before, reduce(DataFrame.unionByName, [t[log] for log in logs]))


def replay_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the log in arrival order, save every next table as a new version, and summarise the change per table."""
    before, done = _replayed(spark, tables_dir, "api_requests")
    out = new_work_dir(spark, "replay_request_log")
    save_version(done.tables | {"refused_requests": done.refused}, out)
    after = load_version(spark, out)
    return replay.replay_summary(before, {n: after[n] for n in done.tables})


def replay_request_log_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each request of both stretches of the log did; every next table is saved as a new version."""
    _, done = _replayed(spark, tables_dir, "api_requests", "contested_requests")
    save_version(done.tables | {"refused_requests": done.refused}, new_work_dir(spark, "replay_request_log_strict"))
    return done.requests


def next_master_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master tables as both stretches of the log leave them, saved whole as a new version to continue from."""
    _, done = _replayed(spark, tables_dir, "api_requests", "contested_requests")
    out = new_work_dir(spark, "next_master_data")
    save_version({n: done.tables[n] for n in replay.MASTER_TABLES}, out)
    return replay.master_rows(load_version(spark, out))


def change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of master data that the log changed, written to an audit table."""
    t = _load(spark, tables_dir, "api_requests", *replay.MASTER_TABLES)
    out = new_work_dir(spark, "change_log")
    write_table(audit.change_log({n: t[n] for n in replay.MASTER_TABLES}, t["api_requests"]), out, sort_within=["table_name", "row_id"])
    return load_table(spark, "change_log", out)
