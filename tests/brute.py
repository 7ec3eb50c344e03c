"""Row-at-a-time reference implementations of the request-log jobs, used only to check the Spark jobs.

They walk the request log in seq order exactly as the rules are stated, with
plain Python over small tables read by pyarrow.
"""

from __future__ import annotations

import json
import re
import unicodedata
from decimal import Decimal

import pyarrow.parquet as pq

KINDS = ["Material de limpeza", "Descartável", "Alimento", "Material escolar", "Outros"]
CUSTOMER_TYPES = ["Pessoa Física", "Pessoa Jurídica"]
LEVELS = ["Básico", "Intermediário", "Avançado"]
PAYMENTS = ["Dinheiro", "Cartão", "PIX", "Boleto", "Outros"]
ABSENT = object()


def rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def requests(tables_dir, method, pattern):
    seen, out = set(), []
    for r in sorted(rows(tables_dir, "api_requests"), key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        if r["method"] == method and re.fullmatch(pattern, r["path"]):
            out.append(r)
    return out


def parse(body):
    if body is None:
        return None
    try:
        v = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def get(d, k):
    return d.get(k, ABSENT) if d is not None else ABSENT


def text(d, k):
    v = get(d, k)
    if v is ABSENT or v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def money(v):
    if v is None or v is ABSENT:
        return None
    s = str(v)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    return Decimal(s).quantize(Decimal("0.01"))


def integer(v, bits=32):
    if v is None or v is ABSENT:
        return None
    s = str(v)
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    n = int(s)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def fold(s):
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).casefold()


def leading(code, prefix=None):
    if code is None:
        return 0
    if prefix:
        code = code[:prefix]
    m = re.match(r" *([0-9]+)", code)
    return int(m.group(1)) if m else 0


def pad(n, width):
    s = str(n)
    return s if len(s) >= width else s.rjust(width, "0")


def post_sales(d):
    ids = {t: {r["id"] for r in rows(d, t)} for t in ("customers", "staff", "outlets", "products")}
    invoices = rows(d, "invoices")
    top_id = max(r["id"] for r in invoices)
    top_no = max(leading(r["invoice_no"]) for r in invoices)
    out = {}
    for r in requests(d, "POST", "/api/sales"):
        b = parse(r["body"])
        reason = None
        if b is None:
            reason = "bad_json"
        else:
            items = get(b, "itens")
            miss = any(get(b, k) is ABSENT for k in
                       ["cliente_id", "usuario_id", "pdv_id", "desconto", "observacoes", "forma_pagamento", "itens"])
            miss = miss or any(get(b, k) is None for k in ["cliente_id", "usuario_id", "pdv_id"])
            miss = miss or not isinstance(items, list)
            if not miss:
                for it in items:
                    if not isinstance(it, dict) or any(it.get(k) is None for k in
                                                       ["produto_id", "quantidade", "preco_unitario"]):
                        miss = True
            if miss:
                reason = "missing_field"
            else:
                refs = [(integer(b["cliente_id"], 64), "customers"), (integer(b["usuario_id"], 64), "staff"),
                        (integer(b["pdv_id"], 64), "outlets")]
                refs += [(integer(it["produto_id"], 64), "products") for it in items]
                if any(v not in ids[t] for v, t in refs):
                    reason = "unknown_reference"
                else:
                    bad = b["desconto"] is not None and money(b["desconto"]) is None
                    fp = text(b, "forma_pagamento")
                    bad = bad or (fp is not None and fp not in PAYMENTS)
                    bad = bad or any(integer(it["quantidade"]) is None or money(it["preco_unitario"]) is None
                                     for it in items)
                    if bad:
                        reason = "bad_value"
        if reason:
            out[r["seq"]] = (False, reason, None, None, None, None, None)
            continue
        top_id += 1
        top_no += 1
        gross = sum((integer(it["quantidade"]) * money(it["preco_unitario"]) for it in items), Decimal("0.00"))
        net = gross - (money(b["desconto"]) or Decimal("0"))
        out[r["seq"]] = (True, None, top_id, pad(top_no, 6), len(items), gross, net)
    return out


def create_products(d, prefix=None):
    cats = {r["id"] for r in rows(d, "categories")}
    products = rows(d, "products")
    top = max(r["id"] for r in products)
    code_top = {}
    for p in products:
        if p["company_id"] is not None:
            code_top[p["company_id"]] = max(code_top.get(p["company_id"], 0), leading(p["code"], prefix))
    out = {}
    for r in requests(d, "POST", "/api/products"):
        b = parse(r["body"])
        c = r["company_id"]
        if b is None:
            reason = "bad_json"
        elif c is None:
            reason = "no_company"
        elif not text(b, "nome") or text(b, "tipo") is None or text(b, "quantidade_estoque") is None:
            reason = "missing_field"
        else:
            bad = text(b, "tipo") not in KINDS
            bad = bad or any(text(b, k) is not None and money(text(b, k)) is None
                             for k in ("preco_custo", "preco_venda"))
            cat = text(b, "categoria_id")
            bad = bad or (cat is not None and integer(cat, 64) not in cats)
            bad = bad or integer(text(b, "quantidade_estoque")) is None
            bad = bad or (text(b, "quantidade_minima") is not None and integer(text(b, "quantidade_minima")) is None)
            reason = "bad_value" if bad else None
        if reason:
            out[r["seq"]] = (False, reason, None, None)
            continue
        top += 1
        code_top[c] = code_top.get(c, 0) + 1
        out[r["seq"]] = (True, None, top, pad(code_top[c], 4))
    return out


def insert_customers(d):
    existing = rows(d, "customers")
    cpfs = {r["cpf"] for r in existing if r["cpf"] is not None}
    cnpjs = {r["cnpj"] for r in existing if r["cnpj"] is not None}
    top = max(r["id"] for r in existing)
    out = {}
    for r in requests(d, "POST", "/api/clients"):
        b = parse(r["body"])
        if b is None:
            reason = "bad_json"
        elif not text(b, "nome_completo"):
            reason = "missing_field"
        elif ((text(b, "tipo_cliente") is not None and text(b, "tipo_cliente") not in CUSTOMER_TYPES)
              or len(text(b, "estado") or "") > 2 or len(text(b, "cpf") or "") > 14
              or len(text(b, "cnpj") or "") > 18):
            reason = "bad_value"
        elif (text(b, "cpf") is not None and text(b, "cpf") in cpfs) or \
                (text(b, "cnpj") is not None and text(b, "cnpj") in cnpjs):
            reason = "duplicate_key"
        else:
            reason = None
        if reason:
            out[r["seq"]] = (False, reason, None)
            continue
        top += 1
        if text(b, "cpf") is not None:
            cpfs.add(text(b, "cpf"))
        if text(b, "cnpj") is not None:
            cnpjs.add(text(b, "cnpj"))
        out[r["seq"]] = (True, None, top)
    return out


def register_staff(d):
    staff = rows(d, "staff")
    emails = {fold(r["email"]) for r in staff if r["email"] is not None}
    top = max(r["id"] for r in staff)
    reqs = requests(d, "POST", "/api/auth/register") + requests(d, "POST", "/api/users")
    out = {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        b = parse(r["body"])
        if b is None:
            reason = "bad_json"
        elif not text(b, "nome_completo") or not text(b, "email") or not text(b, "senha"):
            reason = "missing_field"
        elif text(b, "nivel_acesso") is not None and text(b, "nivel_acesso") not in LEVELS:
            reason = "bad_value"
        elif fold(text(b, "email")) in emails:
            reason = "email_taken"
        else:
            reason = None
        if reason:
            out[r["seq"]] = (False, reason, None)
            continue
        top += 1
        emails.add(fold(text(b, "email")))
        out[r["seq"]] = (True, None, top)
    return out


def update_customers(d):
    """Next (cpf, cnpj, full_name, updated_at) of every customer after the PUT requests."""
    state = {r["id"]: dict(r) for r in rows(d, "customers")}
    cols = ["full_name", "cpf", "cnpj", "customer_type", "email", "phone", "address", "city", "state", "postcode"]
    keys = ["nome_completo", "cpf", "cnpj", "tipo_cliente", "email", "telefone", "endereco", "cidade", "estado", "cep"]
    for r in requests(d, "PUT", r"/api/clients/[0-9]+"):
        row = state.get(int(r["path"].rsplit("/", 1)[1]))
        b = parse(r["body"])
        if row is None or b is None or row["company_id"] is None or row["company_id"] != r["company_id"]:
            continue
        if text(b, "nome_completo") is None:
            continue
        if text(b, "tipo_cliente") is not None and text(b, "tipo_cliente") not in CUSTOMER_TYPES:
            continue
        new = {c: text(b, k) for c, k in zip(cols, keys)}
        clash = any(new[k] is not None and any(o["id"] != row["id"] and o[k] == new[k] for o in state.values())
                    for k in ("cpf", "cnpj"))
        if clash:
            continue
        if any(row[c] != new[c] for c in cols):
            row["updated_at"] = r["received_at"]
        row.update(new)
    return state


def update_staff(d):
    state = {r["id"]: dict(r) for r in rows(d, "staff")}
    for r in requests(d, "PUT", r"/api/users/[0-9]+"):
        row = state.get(int(r["path"].rsplit("/", 1)[1]))
        b = parse(r["body"])
        if row is None or b is None or row["company_id"] is None or row["company_id"] != r["company_id"]:
            continue
        new = {"full_name": text(b, "nome_completo"), "email": text(b, "email"),
               "access_level": text(b, "nivel_acesso")}
        if any(v is None for v in new.values()) or new["access_level"] not in LEVELS:
            continue
        if any(o["id"] != row["id"] and fold(o["email"]) == fold(new["email"]) for o in state.values()):
            continue
        if any(row[c] != new[c] for c in new):
            row["updated_at"] = r["received_at"]
        row.update(new)
    return state


def resolve_logins(d):
    staff = sorted((r for r in rows(d, "staff") if r["active"]), key=lambda r: r["id"])
    admins = sorted((r for r in rows(d, "admins") if r["active"]), key=lambda r: r["id"])
    out = {}
    for r in requests(d, "POST", "/api/auth/login"):
        b = parse(r["body"])
        email = text(b, "email") if b is not None and text(b, "email") and text(b, "password") else None
        acct = role = None
        if email is not None:
            acct = next((s for s in staff if fold(s["email"]) == fold(email)), None)
            role = "user" if acct else None
            if acct is None:
                acct = next((a for a in admins if fold(a["email"]) == fold(email)), None)
                role = "admin" if acct else None
        body_company = integer(text(b, "company_id"), 64) if b is not None else None
        override = acct is not None and body_company is not None and body_company != 0
        company = body_company if override else (acct["company_id"] if acct else None)
        out[r["seq"]] = (email, acct["id"] if acct else None, role, company, override)
    return out


def _apply_updates(d, table, segment, mapping, company_check, valid, unique=(), empty_null=()):
    """Generic sequential update: mapping is [(column, body key, parser)]."""
    state = {r["id"]: dict(r) for r in rows(d, table)}
    for r in requests(d, "PUT", rf"/api/{segment}/[0-9]+"):
        row = state.get(int(r["path"].rsplit("/", 1)[1]))
        b = parse(r["body"])
        if row is None or b is None:
            continue
        if company_check and (row["company_id"] is None or row["company_id"] != r["company_id"]):
            continue
        if not valid(b):
            continue
        new = {}
        for col, key, conv in mapping:
            v = text(b, key)
            if key in empty_null and v == "":
                v = None
            new[col] = conv(v) if v is not None else None
        clash = False
        for col, folded in unique:
            if new[col] is None:
                continue
            f = fold if folded else (lambda x: x)
            if any(o["id"] != row["id"] and o[col] is not None and f(o[col]) == f(new[col]) for o in state.values()):
                clash = True
        if clash:
            continue
        if "updated_at" in row and any(row[c] != new[c] for c in new):
            row["updated_at"] = r["received_at"]
        row.update(new)
    return state


def _same(x):
    return x


def update_products(d):
    cats = {r["id"] for r in rows(d, "categories")}

    def valid(b):
        if text(b, "nome") is None or text(b, "tipo") not in KINDS:
            return False
        if any(text(b, k) is not None and money(text(b, k)) is None for k in ("preco_custo", "preco_venda")):
            return False
        return text(b, "categoria_id") is None or integer(text(b, "categoria_id"), 64) in cats
    mapping = [("name", "nome", _same), ("description", "descricao", _same),
               ("category_id", "categoria_id", lambda v: integer(v, 64)), ("kind", "tipo", _same),
               ("min_qty", "quantidade_minima", integer), ("cost_price", "preco_custo", money),
               ("sale_price", "preco_venda", money), ("unit", "unidade_medida", _same)]
    return _apply_updates(d, "products", "products", mapping, True, valid)


def update_outlets(d):
    companies = {r["id"] for r in rows(d, "companies")}

    def valid(b):
        return (text(b, "nome") is not None and text(b, "empresa_id") is not None
                and integer(text(b, "empresa_id"), 64) in companies)
    mapping = [("name", "nome", _same), ("company_id", "empresa_id", lambda v: integer(v, 64)),
               ("address", "endereco", _same)]
    return _apply_updates(d, "outlets", "pos", mapping, False, valid)


def update_companies(d):
    mapping = [("name", "nome", _same), ("cnpj", "cnpj", _same), ("address", "endereco", _same),
               ("phone", "telefone", _same), ("email", "email", _same)]
    return _apply_updates(d, "companies", "companies", mapping, False, lambda b: text(b, "nome") is not None,
                          unique=[("cnpj", False)])


def update_admins(d):
    mapping = [("full_name", "nome_completo", _same), ("email", "email", _same)]
    return _apply_updates(d, "admins", "admins", mapping, False,
                          lambda b: text(b, "nome_completo") is not None and text(b, "email") is not None,
                          unique=[("email", True)])


def update_categories(d):
    mapping = [("name", "nome", _same), ("description", "descricao", _same)]
    return _apply_updates(d, "categories", "categories", mapping, False, lambda b: text(b, "nome") is not None,
                          empty_null=("descricao",))


def soft_deletes(d):
    segments = {"products": "products", "clients": "customers", "users": "staff", "categories": "categories",
                "pos": "outlets", "companies": "companies", "admins": "admins"}
    tables = {t: {r["id"]: r for r in rows(d, t)} for t in segments.values()}
    out = {}
    for r in requests(d, "DELETE", r"/api/[a-z]+/[0-9]+"):
        seg, ident = r["path"].split("/")[2], int(r["path"].split("/")[3])
        if seg not in segments:
            continue
        table = segments[seg]
        row = tables[table].get(ident)
        if row is None:
            continue
        if table in ("products", "customers", "staff") and (row["company_id"] is None
                                                           or row["company_id"] != r["company_id"]):
            continue
        out.setdefault((table, ident), (row["active"], r["received_at"]))
    return out


def inserts(d, table, route, missing, references=(), unique=None):
    existing = rows(d, table)
    top = max(r["id"] for r in existing)
    parents = {k: {r["id"] for r in rows(d, t)} for k, t in references}
    held = {r[unique] for r in existing if unique and r[unique] is not None}
    out = {}
    for r in requests(d, "POST", route):
        b = parse(r["body"])
        if b is None:
            reason = "bad_json"
        elif missing(b):
            reason = "missing_field"
        elif any(integer(text(b, k), 64) not in ids for k, ids in parents.items()):
            reason = "unknown_reference"
        elif unique and text(b, unique) is not None and text(b, unique) in held:
            reason = "duplicate_key"
        else:
            reason = None
        if reason:
            out[r["seq"]] = (False, reason, None)
            continue
        top += 1
        if unique and text(b, unique) is not None:
            held.add(text(b, unique))
        out[r["seq"]] = (True, None, top)
    return out


def ingest_sales(d):
    out = {}
    for r in requests(d, "POST", "/api/sales"):
        b = parse(r["body"])
        if b is None:
            continue
        head = (integer(text(b, "cliente_id"), 64), integer(text(b, "usuario_id"), 64),
                integer(text(b, "pdv_id"), 64), money(text(b, "desconto")), text(b, "forma_pagamento"),
                text(b, "observacoes"))
        items = get(b, "itens")
        if not isinstance(items, list) or not items:
            out[(r["seq"], None)] = head + (None, None, None, None)
            continue
        for i, it in enumerate(items, 1):
            it = it if isinstance(it, dict) else {}
            q, p = integer(text(it, "quantidade")), money(text(it, "preco_unitario"))
            out[(r["seq"], i)] = head + (integer(text(it, "produto_id"), 64), q, p,
                                         None if q is None or p is None else q * p)
    return out
