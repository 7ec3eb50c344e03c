"""The request log handled one request after another, in plain Python, to check the batch replay."""

from __future__ import annotations

import re

from tests.brute import CUSTOMER_TYPES, KINDS, LEVELS, PAYMENTS, fold, get, integer, leading, money, pad, parse, rows, text

TABLES = {"products": "products", "clients": "customers", "users": "staff", "categories": "categories",
          "pos": "outlets", "companies": "companies", "admins": "admins"}
OWNED = {"products", "customers", "staff"}
UNIQUE = {"customers": ["cpf", "cnpj"], "companies": ["cnpj"], "staff": ["email"], "admins": ["email"]}
# Per table: column, body key and how the value is read.
T, I, N, M = "text", "id", "int", "money"
FIELDS = {
    "products": [("name", "nome", T), ("description", "descricao", T), ("category_id", "categoria_id", I), ("kind", "tipo", T),
                 ("min_qty", "quantidade_minima", N), ("cost_price", "preco_custo", M), ("sale_price", "preco_venda", M),
                 ("unit", "unidade_medida", T)],
    "customers": [("full_name", "nome_completo", T), ("cpf", "cpf", T), ("cnpj", "cnpj", T), ("customer_type", "tipo_cliente", T),
                  ("email", "email", T), ("phone", "telefone", T), ("address", "endereco", T), ("city", "cidade", T),
                  ("state", "estado", T), ("postcode", "cep", T)],
    "staff": [("full_name", "nome_completo", T), ("email", "email", T), ("access_level", "nivel_acesso", T)],
    "admins": [("full_name", "nome_completo", T), ("email", "email", T)],
    "categories": [("name", "nome", T), ("description", "descricao", "filled")],
    "outlets": [("name", "nome", T), ("company_id", "empresa_id", I), ("address", "endereco", T)],
    "companies": [("name", "nome", T), ("cnpj", "cnpj", T), ("address", "endereco", T), ("phone", "telefone", T), ("email", "email", T)],
}


def value(body, key, kind):
    v = text(body, key)
    return {"text": lambda: v, "filled": lambda: v or None, "id": lambda: integer(v, 64), "int": lambda: integer(v),
            "money": lambda: money(v)}[kind]()


class Shop:
    def __init__(self, tables):
        self.t = {n: {r["id"]: dict(r) for r in tables[n]} for n in TABLES.values()}
        self.top = {n: max(ids, default=0) for n, ids in self.t.items()}
        self.sale = max((r["id"] for r in tables["invoices"]), default=0)
        self.sales, self.sessions, self.changes = [], [], []

    def taken(self, table, new, own=None):
        f = fold if "email" in UNIQUE.get(table, []) else lambda x: x
        return any(new[c] is not None and any(i != own and r[c] is not None and f(r[c]) == f(new[c])
                                              for i, r in self.t[table].items()) for c in UNIQUE.get(table, []))

    def add(self, table, r, new):
        self.top[table] += 1
        at = r["received_at"]
        self.t[table][self.top[table]] = {"id": self.top[table], **new, "active": True, "created_at": at, "updated_at": at}
        return self.top[table], True, None

    def insert(self, table, r, b):
        if b is None:
            return None, False, "bad_json"
        new = {c: value(b, k, kind) for c, k, kind in FIELDS[table]}
        late = None
        if table == "products":
            if r["company_id"] is None:
                return None, False, "no_company"
            if not new["name"] or new["kind"] is None or text(b, "quantidade_estoque") is None:
                return None, False, "missing_field"
            new["stock_qty"] = integer(text(b, "quantidade_estoque"))
            unread = any(text(b, k) is not None and new[c] is None for c, k, kind in FIELDS[table] if kind != T)
            if new["kind"] not in KINDS or unread or new["stock_qty"] is None or (
                    new["category_id"] is not None and new["category_id"] not in self.t["categories"]):
                return None, False, "bad_value"
            codes = [leading(p["code"]) for p in self.t["products"].values() if p["company_id"] == r["company_id"]]
            new |= {"company_id": r["company_id"], "code": pad(max(codes, default=0) + 1, 4)}
        elif table == "customers":
            if not new["full_name"]:
                return None, False, "missing_field"
            if (new["customer_type"] not in [None, *CUSTOMER_TYPES] or len(new["state"] or "") > 2
                    or len(new["cpf"] or "") > 14 or len(new["cnpj"] or "") > 18):
                return None, False, "bad_value"
            new["company_id"] = r["company_id"]
        elif table == "staff":
            if not (new["full_name"] and new["email"] and text(b, "senha")):
                return None, False, "missing_field"
            if new["access_level"] not in [None, *LEVELS]:
                return None, False, "bad_value"
            new["access_level"] = new["access_level"] or "Básico"
            own = r["path"] == "/api/users"
            new |= {"company_id": r["company_id"] if own else value(b, "empresa_id", I), "admin_id": value(b, "administrador_id", I)}
            if text(b, "administrador_id") is not None and new["admin_id"] not in self.t["admins"]:
                late = "unknown_reference"
        elif table == "outlets":
            new["admin_id"] = value(b, "administrador_id", I)
            if any(text(b, k) is None for k in ("nome", "empresa_id", "administrador_id")):
                return None, False, "missing_field"
            if new["company_id"] not in self.t["companies"] or new["admin_id"] not in self.t["admins"]:
                return None, False, "unknown_reference"
        elif not new["name"]:
            return None, False, "missing_field"
        if self.taken(table, new):
            return None, False, "email_taken" if table == "staff" else "duplicate_key"
        return (None, False, late) if late else self.add(table, r, new)

    def update(self, table, r, b, ident):
        row = self.t[table].get(ident)
        if row is None or b is None or (table in OWNED and (row["company_id"] is None or row["company_id"] != r["company_id"])):
            return False
        new = {c: value(b, k, kind) for c, k, kind in FIELDS[table]}
        needed = {"staff": ["full_name", "email", "access_level"], "admins": ["full_name", "email"],
                  "customers": ["full_name"], "outlets": ["name"]}.get(table, ["name"])
        if any(new[c] is None for c in needed):
            return False
        if table == "products" and (new["kind"] not in KINDS
                                    or any(text(b, k) is not None and new[c] is None for c, k, kind in FIELDS[table] if kind == M)
                                    or (text(b, "categoria_id") is not None and new["category_id"] not in self.t["categories"])):
            return False
        if (table == "staff" and new["access_level"] not in LEVELS) or (
                table == "customers" and new["customer_type"] not in [None, *CUSTOMER_TYPES]) or (
                table == "outlets" and new["company_id"] not in self.t["companies"]) or self.taken(table, new, ident):
            return False
        changed = {c: (row[c], new[c]) for c in new if row[c] != new[c]}
        self.note(table, r, ident, changed)
        row.update(new)
        return bool(changed)

    def note(self, table, r, ident, changed):
        if changed:
            self.t[table][ident]["updated_at"] = r["received_at"]
        self.changes += [(r["seq"], c, table, ident, old, new) for c, (old, new) in changed.items()]

    def delete(self, table, r, ident):
        row = self.t[table].get(ident)
        if row is None or (table in OWNED and (row["company_id"] is None or row["company_id"] != r["company_id"])):
            return False
        changed = row["active"] is not False
        self.note(table, r, ident, {"active": (row["active"], False)} if changed else {})
        row["active"] = False
        return changed

    def sell(self, r, b):
        if b is None:
            return None, False, "bad_json"
        items = get(b, "itens")
        keys = ["cliente_id", "usuario_id", "pdv_id"]
        if not all(k in b for k in [*keys, "desconto", "observacoes", "forma_pagamento", "itens"]) or any(
                b[k] is None for k in keys) or not isinstance(items, list) or any(
                not isinstance(i, dict) or any(i.get(k) is None for k in ("produto_id", "quantidade", "preco_unitario"))
                for i in items):
            return None, False, "missing_field"
        if any(integer(b[k], 64) not in self.t[t] for k, t in zip(keys, ("customers", "staff", "outlets"), strict=True)) or any(
                integer(i["produto_id"], 64) not in self.t["products"] for i in items):
            return None, False, "unknown_reference"
        if (b["desconto"] is not None and money(b["desconto"]) is None) or text(b, "forma_pagamento") not in [None, *PAYMENTS] or any(
                integer(i["quantidade"]) is None or money(i["preco_unitario"]) is None for i in items):
            return None, False, "bad_value"
        for i in items:
            product, qty = self.t["products"][integer(i["produto_id"], 64)], integer(i["quantidade"])
            product["stock_qty"] -= qty
            if qty:
                product["updated_at"] = r["received_at"]
        self.sale += 1
        self.sales.append(self.sale)
        return self.sale, True, None

    def login(self, b):
        email = text(b, "email") if b is not None and text(b, "email") and text(b, "password") else None
        found = [i for i, s in self.t["staff"].items() if email and s["active"] and s["email"] and fold(s["email"]) == fold(email)]
        return (min(found), True, None) if found else (None, False, None)


def replay(tables, log):
    """What every writing request did, and the shop as the log leaves it."""
    shop, did, seen = Shop(tables), {}, set()
    for r in sorted(log, key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        match = re.fullmatch(r"/api/([a-z]+)(/[a-z]+|/[0-9]+)?", r["path"])
        segment, rest = match.groups() if match else (None, None)
        b = parse(r["body"])
        table = TABLES.get(segment)
        if r["method"] == "POST" and r["path"] == "/api/sales":
            did[r["seq"]] = ("invoices", *shop.sell(r, b))
        elif r["method"] == "POST" and r["path"] == "/api/auth/login":
            did[r["seq"]] = ("sessions", *shop.login(b))
        elif r["method"] == "POST" and r["path"] == "/api/auth/register":
            did[r["seq"]] = ("staff", *shop.insert("staff", r, b))
        elif r["method"] == "POST" and table and rest is None and table != "admins":
            did[r["seq"]] = (table, *shop.insert(table, r, b))
        elif table and rest and rest[1:].isdigit() and r["method"] in ("PUT", "DELETE"):
            ident = int(rest[1:])
            changed = shop.update(table, r, b, ident) if r["method"] == "PUT" else shop.delete(table, r, ident)
            did[r["seq"]] = (table, ident, changed, None)
    return did, shop


def read(folder, *logs):
    tables = {n: rows(folder, n) for n in [*TABLES.values(), "invoices"]}
    return tables, [r for log in logs for r in rows(folder, log)]
