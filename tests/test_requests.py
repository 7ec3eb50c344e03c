"""Request-log jobs against row-at-a-time reference implementations, and on the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_root
from tillpoint.operators import changes, claims
from tillpoint.plans import jobs
from tillpoint.plans.jobs import _load
from tillpoint.session import materialize
from tillpoint.sources import requests as rq


def test_insert_customers_matches_sequential(spark, sf_dir):
    got = {r.seq: (r.accepted, r.reject_reason, r.customer_id) for r in jobs.insert_customers(spark, sf_dir).collect()}
    assert got == brute.insert_customers(sf_dir)


def test_register_staff_matches_sequential(spark, sf_dir):
    got = {r.seq: (r.accepted, r.reject_reason, r.user_id) for r in jobs.register_staff(spark, sf_dir).collect()}
    assert got == brute.register_staff(sf_dir)


def test_update_customers_matches_sequential(spark, sf_dir):
    want = brute.update_customers(sf_dir)
    got = {r.id: r.asDict() for r in jobs.update_customers(spark, sf_dir).collect()}
    assert got.keys() == want.keys()
    for k, row in want.items():
        assert got[k] == row, k


def test_update_staff_matches_sequential(spark, sf_dir):
    want = brute.update_staff(sf_dir)
    got = {r.id: r.asDict() for r in jobs.update_staff(spark, sf_dir).collect()}
    for k, row in want.items():
        assert got[k] == row, k


def test_resolve_logins_matches_sequential(spark, sf_dir):
    got = {r.seq: (r.email, r.account_id, r.role, r.company_id, r.company_override)
           for r in jobs.resolve_logins(spark, sf_dir).collect()}
    assert got == brute.resolve_logins(sf_dir)


def test_unique_conflicts_follow_arrival_order(spark):
    # made-up customers and update requests for this test
    cur = spark.createDataFrame(
        [(1, "Ana", "111", None, 7, True), (2, "Bia", "222", None, 7, True)],
        "id long, full_name string, cpf string, cnpj string, company_id long, active boolean")
    from tillpoint.schema import TABLES
    cols = TABLES["customers"].column_names
    cur = cur.select(*[F.col(c) if c in cur.columns else F.lit(None).cast(dict(TABLES["customers"].columns)[c]).alias(c)
                       for c in cols])
    body = '{{"nome_completo": "{n}", "cpf": "{c}"}}'
    reqs = spark.createDataFrame([
        (1, "2025-01-01 00:00:01", "PUT", "/api/clients/2", 7, body.format(n="Bia", c="333")),
        (2, "2025-01-01 00:00:02", "PUT", "/api/clients/1", 7, body.format(n="Ana", c="222")),
        (3, "2025-01-01 00:00:03", "PUT", "/api/clients/2", 7, body.format(n="Bia", c="111")),
    ], "seq long, received_at string, method string, path string, company_id long, body string")
    reqs = reqs.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    out = {r.id: r.cpf for r in changes.apply_updates(changes.UPDATES["customers"], cur, reqs).collect()}
    # 2 frees 222, so 1 may take it; 1 has left 111, so 2 may take that
    assert out == {1: "222", 2: "111"}


def test_a_written_log_needs_no_parsing(spark):
    # made-up product requests for this test
    reqs = spark.createDataFrame([(i, "PUT", f"/api/products/{i}", 7, body) for i, body in enumerate(
        ['{"q": 2}', '{"q": 2.0}', '{"q": "2"}', '{"q": 2.50}', '{"q": 2', "[2]", None])],
        "seq long, method string, path string, company_id long, body string")
    written = materialize(rq.parsed_requests(reqs).coalesce(1), "test-log")
    read = [rq.requests_for(log, "PUT /api/products/{id}").select(
        "seq", "target_id", "body_ok", rq.integer(F.col("v"), "q"), rq.text(F.col("v"), "q")) for log in (reqs, written)]
    assert sorted(read[0].collect()) == sorted(read[1].collect())
    assert ["parseJson" in df._jdf.queryExecution().optimizedPlan().toString() for df in read] == [True, False]


def test_a_round_of_claims_works_out_its_rows_once(spark, monkeypatch):
    windows = []
    monkeypatch.setattr(claims, "materialize", lambda df, purpose: windows.append(
        df._jdf.queryExecution().executedPlan().toString().count("Window [")) or materialize(df, purpose))
    current = spark.createDataFrame([(1, "a"), (2, "b")], "id long, cnpj string")
    inserts = spark.createDataFrame([(1, "a", True), (2, "c", True)], "seq long, cnpj string, able boolean")
    updates = spark.createDataFrame([(3, 1, "d")], "seq long, id long, cnpj string")
    settled = claims.settle_claims(current, (("cnpj", False),), inserts, updates).orderBy("seq").collect()
    assert [(r.seq, r.id, r.accepted) for r in settled] == [(1, None, False), (2, 3, True), (3, 1, True)]
    assert 0 < max(windows) <= 6


ODD = ["post_sales", "create_products", "insert_customers", "insert_companies", "register_staff",
       "update_products", "update_customers", "update_staff", "update_outlets", "soft_delete_rows",
       "resolve_logins", "parse_requests", "ingest_sale_requests", "company_kpis", "dashboard",
       "stock_ledger", "check_unique", "check_foreign_keys", "purge_rows"]


@pytest.mark.parametrize("name", ODD)
def test_runs_on_odd_tables(spark, name):
    odd = os.path.join(data_root(), "odd")
    getattr(jobs, name)(spark, odd).count()


@pytest.mark.parametrize("table", ["products", "outlets", "companies", "admins", "categories"])
def test_other_updates_match_sequential(spark, sf_dir, table):
    want = getattr(brute, f"update_{table}")(sf_dir)
    got = {r.id: r.asDict() for r in getattr(jobs, f"update_{table}")(spark, sf_dir).collect()}
    assert got.keys() == want.keys()
    for k, row in want.items():
        assert got[k] == row, k


def test_soft_deletes_match_sequential(spark, sf_dir):
    got = {(r.table_name, r.id): (r.was_active, r.deleted_at) for r in jobs.soft_delete_rows(spark, sf_dir).collect()}
    assert got == brute.soft_deletes(sf_dir)


@pytest.mark.parametrize("table,route,missing,refs,unique", [
    ("categories", "/api/categories", lambda b: not brute.text(b, "nome"), (), None),
    ("companies", "/api/companies", lambda b: not brute.text(b, "nome"), (), "cnpj"),
    ("outlets", "/api/pos", lambda b: any(brute.text(b, k) is None for k in ("nome", "empresa_id", "administrador_id")),
     (("empresa_id", "companies"), ("administrador_id", "admins")), None),
])
def test_inserts_match_sequential(spark, sf_dir, table, route, missing, refs, unique):
    id_col = {"categories": "category_id", "companies": "company_id", "outlets": "outlet_id"}[table]
    got = {r.seq: (r.accepted, r.reject_reason, r[id_col]) for r in getattr(jobs, f"insert_{table}")(spark, sf_dir)
           .collect()}
    assert got == brute.inserts(sf_dir, table, route, missing, refs, unique)


def test_ingest_sale_requests_matches_sequential(spark, sf_dir):
    got = {(r.seq, r.line_no): (r.customer_id, r.user_id, r.outlet_id, r.discount, r.payment_method, r.notes,
                                r.product_id, r.qty, r.unit_price, r.line_total)
           for r in jobs.ingest_sale_requests(spark, sf_dir).collect()}
    assert got == brute.ingest_sales(sf_dir)


def test_numbering_is_gap_free_and_in_arrival_order(spark, sf_dir):
    ids = [r.new_id for r in jobs.assign_ids(spark, sf_dir).orderBy("seq").collect()]
    assert ids == list(range(ids[0], ids[0] + len(ids)))
    nos = [int(r.invoice_no) for r in jobs.assign_invoice_numbers(spark, sf_dir).orderBy("seq").collect()]
    assert nos == list(range(nos[0], nos[0] + len(nos)))
    codes = jobs.assign_product_codes(spark, sf_dir).orderBy("seq").collect()
    by_company = {}
    for r in codes:
        by_company.setdefault(r.company_id, []).append(int(r.code))
    for seq in by_company.values():
        assert seq == list(range(seq[0], seq[0] + len(seq)))


def test_session_records_follow_resolved_user_logins(spark, sf_dir):
    import datetime as dt
    sessions = jobs.session_records(spark, sf_dir).collect()
    users = {r.seq: r.account_id for r in jobs.resolve_logins(spark, sf_dir).collect() if r.role == "user"}
    assert {r.seq: r.user_id for r in sessions} == users
    assert all(r.expires_at - r.login_at == dt.timedelta(hours=8) for r in sessions)
    assert all(r.user_agent is not None and r.active for r in sessions)
    assert len({r.token for r in sessions}) == len(sessions)


def test_opening_movements_start_each_created_product(spark, sf_dir):
    moves = {r.product_id: r for r in jobs.opening_movements(spark, sf_dir).collect()}
    want = {v[2]: v for v in brute.create_products(sf_dir, 4).values() if v[0]}
    assert moves.keys() == want.keys()
    for pid, m in moves.items():
        assert m.code == want[pid][3]
        assert (m.movement_type, m.qty_before, m.qty_after, m.reason, m.user_id) == (
            "Entrada", 0, m.qty, "Cadastro inicial do produto", 1)
        assert m.ref_id is None and m.ref_type is None
