"""Master-data changes replayed from the request log: updates, soft deletes and inserts.

Each function takes the current table and the request log and returns the
next state (or per-request outcomes), as joins over whole batches.

Unique keys are the hard part: a request is refused when its new value
equals the value another row holds *at that moment*. ``claims`` settles that.

Tables may carry ``_since``, the seq of the request that created a row. Such a
row can only be changed or referred to by later requests.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.claims import BEFORE_ALL, settle_claims
from tillpoint.operators.numbering import number_rows
from tillpoint.operators.scans import last_before
from tillpoint.schema import ACCESS_LEVELS, CUSTOMER_TYPES, PRODUCT_KINDS, TABLES
from tillpoint.sources import requests as rq


@dataclass(frozen=True)
class Field:
    column: str
    key: str
    kind: str = "text"  # text, text_or_null (empty string gives null), id, int, money

    def value(self, v: Column) -> Column:
        if self.kind == "id":
            return rq.identifier(v, self.key)
        if self.kind == "int":
            return rq.integer(v, self.key)
        if self.kind == "money":
            return rq.money(v, self.key)
        t = rq.text(v, self.key)
        if self.kind == "text_or_null":
            return F.when(t != "", t)
        return t


@dataclass(frozen=True)
class UpdateSpec:
    table: str
    segment: str
    fields: tuple[Field, ...]
    company_check: bool = False
    required: tuple[str, ...] = ()          # body keys that must be present and not null
    invalid: Callable[[Column], Column] | None = None   # further static refusals on the body
    unique: tuple[tuple[str, bool], ...] = ()   # (column, compare folded)
    has_updated_at: bool = True

    @property
    def route(self) -> str:
        return f"PUT /api/{self.segment}/{{id}}"

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]


def _bad_money(*keys):
    def check(v):
        return reduce(lambda a, b: a | b, [rq.money_unreadable(v, k) for k in keys])
    return check


UPDATES: dict[str, UpdateSpec] = {
    "products": UpdateSpec(
        "products", "products",
        (Field("name", "nome"), Field("description", "descricao"), Field("category_id", "categoria_id", "id"),
         Field("kind", "tipo"), Field("min_qty", "quantidade_minima", "int"),
         Field("cost_price", "preco_custo", "money"), Field("sale_price", "preco_venda", "money"),
         Field("unit", "unidade_medida")),
        company_check=True, required=("nome",),
        invalid=lambda v: (~F.coalesce(rq.text(v, "tipo").isin(PRODUCT_KINDS), F.lit(False))
                           | _bad_money("preco_custo", "preco_venda")(v))),
    "customers": UpdateSpec(
        "customers", "clients",
        (Field("full_name", "nome_completo"), Field("cpf", "cpf"), Field("cnpj", "cnpj"),
         Field("customer_type", "tipo_cliente"), Field("email", "email"), Field("phone", "telefone"),
         Field("address", "endereco"), Field("city", "cidade"), Field("state", "estado"), Field("postcode", "cep")),
        company_check=True, required=("nome_completo",),
        invalid=lambda v: rq.text(v, "tipo_cliente").isNotNull() & ~rq.text(v, "tipo_cliente").isin(CUSTOMER_TYPES),
        unique=(("cpf", False), ("cnpj", False))),
    "staff": UpdateSpec(
        "staff", "users",
        (Field("full_name", "nome_completo"), Field("email", "email"), Field("access_level", "nivel_acesso")),
        company_check=True, required=("nome_completo", "email", "nivel_acesso"),
        invalid=lambda v: ~F.coalesce(rq.text(v, "nivel_acesso").isin(ACCESS_LEVELS), F.lit(False)),
        unique=(("email", True),)),
    "admins": UpdateSpec(
        "admins", "admins", (Field("full_name", "nome_completo"), Field("email", "email")),
        required=("nome_completo", "email"), unique=(("email", True),)),
    "categories": UpdateSpec(
        "categories", "categories",
        (Field("name", "nome"), Field("description", "descricao", "text_or_null")),
        required=("nome",), has_updated_at=False),
    "outlets": UpdateSpec(
        "outlets", "pos", (Field("name", "nome"), Field("company_id", "empresa_id", "id"), Field("address", "endereco")),
        required=("nome", "empresa_id")),
    "companies": UpdateSpec(
        "companies", "companies",
        (Field("name", "nome"), Field("cnpj", "cnpj"), Field("address", "endereco"), Field("phone", "telefone"),
         Field("email", "email")),
        required=("nome",), unique=(("cnpj", False),)),
}

# References an update may name, checked against the parent table: (table, column) -> parent.
UPDATE_PARENTS = {("products", "category_id"): "categories", ("outlets", "company_id"): "companies"}


def known_at(requests: DataFrame, column: str, parent: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: whether ``column`` names a row of ``parent`` that stands when the request arrives."""
    since = F.col("_since") if "_since" in parent.columns else F.lit(BEFORE_ALL)
    known = parent.select(F.col("id").alias("_parent"), since.alias("_parent_since"))
    return (requests.join(known, F.col(column) == F.col("_parent"), "left")
            .withColumn(flag, F.coalesce(F.col("_parent_since") < F.col("seq"), F.lit(False)))
            .drop("_parent", "_parent_since"))


def screen_updates(spec: UpdateSpec, api_requests: DataFrame, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Update requests whose body is fit to be written, whatever row they name: seq, received_at, id, _claim, new values."""
    reqs = rq.requests_for(api_requests, spec.route)
    v = F.col("v")
    ok = F.col("body_ok")
    for k in spec.required:
        ok = ok & rq.text(v, k).isNotNull()
    if spec.invalid is not None:
        ok = ok & ~F.coalesce(spec.invalid(v), F.lit(False))
    texts = [rq.text(v, f.key).alias(f"_t_{f.column}") for f in spec.fields]
    cands = reqs.where(ok).select("seq", "received_at", F.col("target_id").alias("id"),
                                  F.col("company_id").alias("_claim"), *[f.value(v).alias(f.column) for f in spec.fields],
                                  *texts)
    for (table, column), parent in UPDATE_PARENTS.items():
        if table == spec.table:
            cands = (known_at(cands, column, (parents or {})[parent], "_known")
                     .where(F.col(f"_t_{column}").isNull() | F.col("_known")).drop("_known"))
    return cands.drop(*[f"_t_{f.column}" for f in spec.fields])


def accepted_updates(spec: UpdateSpec, current: DataFrame, api_requests: DataFrame,
                     parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Update requests that are written: (seq, received_at, id, new values)."""
    cands = screen_updates(spec, api_requests, parents)
    if spec.unique:
        claims = cands.select("*", F.col("_claim").alias("company_id")) if spec.company_check else cands
        settled = settle_claims(current, spec.unique, updates=claims, company_check=spec.company_check)
        return cands.drop("_claim").join(settled.where("accepted").select("seq"), "seq", "left_semi")
    since = F.col("_since") if "_since" in current.columns else F.lit(BEFORE_ALL)
    owner = [F.col("company_id").alias("_owner")] if spec.company_check else []
    cands = cands.join(current.select("id", since.alias("_row_since"), *owner), "id").where("seq > _row_since")
    if spec.company_check:
        cands = cands.where(F.col("_owner") == F.col("_claim")).drop("_owner")
    return cands.drop("_claim", "_row_since")


def with_old_values(columns: list[str], current: DataFrame, applied: DataFrame) -> DataFrame:
    """Accepted updates with ``_old``, the values just before and the seq that wrote them, and ``_changed``: any differs."""
    values = F.struct("seq", *columns)
    stood = current.join(applied.select("id"), "id", "left_semi").select(
        "id", *columns, F.lit(BEFORE_ALL).alias("seq"), F.lit(None).cast("timestamp_ntz").alias("received_at"))
    rows = last_before(stood.unionByName(applied.select("id", *columns, "seq", "received_at")), ["id"], "seq", values, "_old")
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_old.{c}")) for c in columns])
    return rows.where(F.col("seq") > BEFORE_ALL).withColumn("_changed", differs)


def write_updates(spec: UpdateSpec, current: DataFrame, history: DataFrame) -> DataFrame:
    """The table after the updates of ``with_old_values``, applied in seq order."""
    last = history.groupBy("id").agg(
        F.max_by(F.struct(*spec.columns), "seq").alias("_new"),
        F.max_by("received_at", F.when(F.col("_changed"), F.col("seq"))).alias("_touched"))
    out = current.join(last, "id", "left")
    sel = []
    for c in current.columns:
        if c in spec.columns:
            sel.append(F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at" and spec.has_updated_at:
            sel.append(F.coalesce(F.col("_touched"), F.col("updated_at")).alias("updated_at"))
        else:
            sel.append(F.col(c))
    return out.select(*sel)


def apply_updates(spec: UpdateSpec, current: DataFrame, api_requests: DataFrame,
                  parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Next state of ``current`` after its PUT requests, applied in seq order.

    A valid request overwrites every editable column (an absent key writes
    null). ``updated_at`` becomes the arrival time of the last request that
    changed at least one value. Unknown ids and, where the table is
    company-owned, requests of another company change nothing.
    """
    applied = accepted_updates(spec, current, api_requests, parents)
    return write_updates(spec, current, with_old_values(spec.columns, current, applied))


# Soft deletes ------------------------------------------------------------------------------

COMPANY_OWNED = {"products", "customers", "staff"}


def soft_delete_rows(tables: dict[str, DataFrame], api_requests: DataFrame) -> DataFrame:
    """Rows whose active flag the DELETE requests clear: (table_name, id, was_active, deleted_at)."""
    dels = rq.requests_for(api_requests, *[f"DELETE /api/{s}/{{id}}" for s in rq.RESOURCE_TABLES])
    dels = dels.withColumn("_segment", F.regexp_extract("path", r"^/api/([a-z]+)/", 1))
    parts = []
    for segment, table in rq.RESOURCE_TABLES.items():
        mine = dels.where(F.col("_segment") == segment).select("seq", "received_at", F.col("target_id").alias("id"),
                                                               F.col("company_id").alias("_claim"))
        since = ["_since"] if "_since" in tables[table].columns else []
        rows = tables[table].select("id", "active", *(["company_id"] if table in COMPANY_OWNED else []), *since)
        hit = mine.join(rows, "id")
        if since:
            hit = hit.where(F.col("seq") > F.col("_since"))
        if table in COMPANY_OWNED:
            hit = hit.where(F.col("company_id") == F.col("_claim"))
        parts.append(hit.groupBy("id").agg(F.first("active").alias("was_active"),
                                           F.min_by("received_at", "seq").alias("deleted_at"))
                     .select(F.lit(table).alias("table_name"), "id", "was_active", "deleted_at"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def first_deletes(table: str, rows: DataFrame, api_requests: DataFrame) -> DataFrame:
    """The request that clears each row's active flag: id, seq, received_at and was_active. Later ones change nothing."""
    segment = next(s for s, t in rq.RESOURCE_TABLES.items() if t == table)
    asked = rq.requests_for(api_requests, f"DELETE /api/{segment}/{{id}}").select(
        "seq", "received_at", F.col("target_id").alias("id"), F.col("company_id").alias("_claim"))
    since = F.col("_since") if "_since" in rows.columns else F.lit(BEFORE_ALL)
    owner = [F.col("company_id").alias("_owner")] if table in COMPANY_OWNED else []
    hit = asked.join(rows.select("id", F.col("active").alias("was_active"), since.alias("_row_since"), *owner), "id")
    hit = hit.where("seq > _row_since and was_active is distinct from false")
    if owner:
        hit = hit.where("_owner = _claim")
    return hit.groupBy("id").agg(F.min("seq").alias("seq"), F.min_by("received_at", "seq").alias("received_at"),
                                 F.first("was_active").alias("was_active"))


def apply_soft_deletes(table: str, current: DataFrame, deletes: DataFrame) -> DataFrame:
    """The table with active false for deleted rows; updated_at moves only where active changed."""
    d = deletes.where(F.col("table_name") == table).select(F.col("id").alias("_d"), "deleted_at")
    out = current.join(d, current["id"] == d["_d"], "left")
    moved = F.col("_d").isNotNull() & F.coalesce(F.col("active"), F.lit(True))
    sel = []
    for c in current.columns:
        if c == "active":
            sel.append(F.when(F.col("_d").isNotNull(), F.lit(False)).otherwise(F.col("active")).alias("active"))
        elif c == "updated_at":
            sel.append(F.when(moved, F.col("deleted_at")).otherwise(F.col("updated_at")).alias("updated_at"))
        else:
            sel.append(F.col(c))
    return out.select(*sel)


# Inserts -----------------------------------------------------------------------------------

@dataclass(frozen=True)
class InsertSpec:
    table: str
    route: str
    fields: tuple[Field, ...]
    missing: Callable[[Column], Column]
    bad_value: Callable[[Column], Column] | None = None
    references: dict[str, str] = field(default_factory=dict)  # column -> parent table
    unique: tuple[tuple[str, bool], ...] = ()
    id_column: str = "new_id"
    company_from_claim: bool = False


INSERTS: dict[str, InsertSpec] = {
    "customers": InsertSpec(
        "customers", "POST /api/clients",
        (Field("full_name", "nome_completo"), Field("cpf", "cpf"), Field("cnpj", "cnpj"),
         Field("customer_type", "tipo_cliente"), Field("email", "email"), Field("phone", "telefone"),
         Field("address", "endereco"), Field("city", "cidade"), Field("state", "estado"), Field("postcode", "cep")),
        missing=lambda v: rq.blank(v, "nome_completo"),
        bad_value=lambda v: ((rq.text(v, "tipo_cliente").isNotNull()
                              & ~rq.text(v, "tipo_cliente").isin(CUSTOMER_TYPES))
                             | (F.char_length(rq.text(v, "estado")) > 2) | (F.char_length(rq.text(v, "cpf")) > 14)
                             | (F.char_length(rq.text(v, "cnpj")) > 18)),
        unique=(("cpf", False), ("cnpj", False)), id_column="customer_id", company_from_claim=True),
    "categories": InsertSpec(
        "categories", "POST /api/categories",
        (Field("name", "nome"), Field("description", "descricao", "text_or_null")),
        missing=lambda v: rq.blank(v, "nome"), id_column="category_id"),
    "outlets": InsertSpec(
        "outlets", "POST /api/pos",
        (Field("name", "nome"), Field("company_id", "empresa_id", "id"), Field("admin_id", "administrador_id", "id"),
         Field("address", "endereco")),
        missing=lambda v: (rq.text(v, "nome").isNull() | rq.text(v, "empresa_id").isNull()
                           | rq.text(v, "administrador_id").isNull()),
        references={"company_id": "companies", "admin_id": "admins"}, id_column="outlet_id"),
    "companies": InsertSpec(
        "companies", "POST /api/companies",
        (Field("name", "nome"), Field("cnpj", "cnpj"), Field("address", "endereco"), Field("phone", "telefone"),
         Field("email", "email")),
        missing=lambda v: rq.blank(v, "nome"), unique=(("cnpj", False),), id_column="company_id"),
}


def screen_inserts(spec: InsertSpec, api_requests: DataFrame, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Insert requests with their values and the first reason to refuse each, unique keys aside."""
    reqs = rq.requests_for(api_requests, spec.route)
    v = F.col("v")
    base = reqs.select("seq", "received_at", "body_ok", F.col("company_id").alias("_claim"),
                       *[F.when(F.col("body_ok"), f.value(v)).alias(f.column) for f in spec.fields],
                       F.when(F.col("body_ok"), spec.missing(v)).alias("_missing"),
                       F.when(F.col("body_ok"), spec.bad_value(v) if spec.bad_value else F.lit(False)).alias("_bad"))
    unknown = F.lit(False)
    for i, (c, parent) in enumerate(spec.references.items()):
        base = known_at(base, c, (parents or {})[parent], f"_known{i}")
        unknown = unknown | ~F.col(f"_known{i}")
    reason = (F.when(~F.col("body_ok"), F.lit("bad_json"))
              .when(F.col("_missing"), F.lit("missing_field"))
              .when(F.coalesce(F.col("_bad"), F.lit(False)), F.lit("bad_value"))
              .when(unknown, F.lit("unknown_reference")))
    base = base.withColumn("reject_reason", reason)
    return base.withColumn("company_id", F.col("_claim")) if spec.company_from_claim else base


def number_accepted(screened: DataFrame, current: DataFrame, keys: tuple[tuple[str, bool], ...], reason: str,
                    id_column: str) -> DataFrame:
    """Screened inserts with ``accepted`` and new ids; ``reason`` is given to those that claim a value in use."""
    if keys:
        able = screened.withColumn("able", F.col("reject_reason").isNull())
        settled = settle_claims(current, keys, inserts=able).select("seq", "accepted", "taken", F.col("id").alias(id_column))
        return screened.join(settled, "seq").withColumn(
            "reject_reason", F.coalesce("reject_reason", F.when(F.col("taken"), F.lit(reason)))).drop("taken")
    top = current.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("_top"))
    ids = (number_rows(screened.where(F.col("reject_reason").isNull()).select("seq"), ["seq"]).crossJoin(top)
           .select("seq", (F.col("_top") + F.col("rank")).alias(id_column)))
    return screened.join(ids, "seq", "left").withColumn("accepted", F.col("reject_reason").isNull())


def insert_rows(spec: InsertSpec, current: DataFrame, api_requests: DataFrame,
                parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per request, in seq order: accepted with a new id, or the first reason to refuse it.

    Reasons: bad_json, missing_field, bad_value, unknown_reference,
    duplicate_key (a unique value held by an existing row or claimed by an
    earlier accepted request). Ids continue after the table's highest id over
    accepted requests.
    """
    out = number_accepted(screen_inserts(spec, api_requests, parents), current, spec.unique, "duplicate_key", spec.id_column)
    return out.select("seq", "accepted", "reject_reason", spec.id_column,
                      *[f.column for f in spec.fields],
                      *(["company_id"] if spec.company_from_claim else []), "received_at").orderBy("seq")


def new_rows(table: str, outcomes: DataFrame, id_column: str) -> DataFrame:
    """Accepted inserts as rows of ``table``: active, created (and updated) at arrival; absent columns null."""
    acc = outcomes.where(F.col("accepted"))
    cols = []
    for name, dtype in TABLES[table].columns:
        if name == "id":
            cols.append(F.col(id_column).alias("id"))
        elif name == "active":
            cols.append(F.lit(True).alias("active"))
        elif name in ("created_at", "updated_at"):
            cols.append(F.col("received_at").alias(name))
        elif name in acc.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return acc.select(*cols)
