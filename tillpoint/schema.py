"""Declarative specification of the back-office tables.

One place states each table's columns and types, required columns, allowed
values, maximum lengths, unique keys and foreign keys. Loading, checking and
changing tables all read from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
DATE = T.DateType()
MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(38, 2)

# Allowed values of the enumerated columns, exactly as the application stores them.
ACCESS_LEVELS = ["Básico", "Intermediário", "Avançado"]
PRODUCT_KINDS = ["Material de limpeza", "Descartável", "Alimento", "Material escolar", "Outros"]
CUSTOMER_TYPES = ["Pessoa Física", "Pessoa Jurídica"]
SALE_STATUSES = ["Pendente", "Concluída", "Cancelada"]
PAYMENT_METHODS = ["Dinheiro", "Cartão", "PIX", "Boleto", "Outros"]
PURCHASE_STATUSES = ["Pedido", "Entregue", "Cancelado"]
MOVEMENT_TYPES = ["Entrada", "Saída", "Ajuste", "Transferência"]
MOVEMENT_SOURCES = ["Venda", "Compra", "Ajuste", "Transferência"]

# Fixed texts of stock movements.
MOVE_OUT = "Saída"
MOVE_IN = "Entrada"
REASON_SALE = "Venda de produto"
REASON_PURCHASE = "Compra de produto"
REASON_OPENING = "Cadastro inicial do produto"
REF_SALE = "Venda"
REF_PURCHASE = "Compra"
NEW_SALE_STATUS = "Pendente"
DEFAULT_ACCESS_LEVEL = "Básico"

# Collation for names and emails: case- and accent-blind, white space kept.
FOLDED = "UNICODE_CI_AI"


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    on_delete: str  # "cascade", "restrict" or "set_null"


@dataclass(frozen=True)
class UniqueKey:
    columns: tuple[str, ...]
    folded: bool = False  # compare ignoring case and accents

    @property
    def name(self) -> str:
        return ",".join(self.columns)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...] = ()
    enums: dict[str, list[str]] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)
    unique: tuple[UniqueKey, ...] = ()
    foreign: tuple[ForeignKey, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]


def _c(spec: str) -> tuple[tuple[str, T.DataType], ...]:
    kinds = {"id": ID, "int": INT, "str": STR, "bool": BOOL, "ts": TS, "date": DATE, "money": MONEY}
    out = []
    for item in spec.split():
        name, kind = item.split(":")
        out.append((name, kinds[kind]))
    return tuple(out)


TABLES: dict[str, TableSpec] = {
    "companies": TableSpec(
        "companies",
        _c("id:id name:str cnpj:str address:str phone:str email:str active:bool created_at:ts updated_at:ts"),
        required=("name",),
        lengths={"name": 255, "cnpj": 18, "phone": 20, "email": 100},
        unique=(UniqueKey(("cnpj",)),),
    ),
    "categories": TableSpec(
        "categories",
        _c("id:id name:str description:str active:bool created_at:ts"),
        required=("name",),
        lengths={"name": 100},
    ),
    "admins": TableSpec(
        "admins",
        _c("id:id full_name:str email:str password_hash:str company_id:id phone:str active:bool "
           "created_at:ts updated_at:ts"),
        required=("full_name", "email", "password_hash"),
        lengths={"full_name": 255, "email": 100, "phone": 20},
        unique=(UniqueKey(("email",), folded=True),),
        foreign=(ForeignKey("company_id", "companies", "set_null"),),
    ),
    "outlets": TableSpec(
        "outlets",
        _c("id:id name:str company_id:id admin_id:id address:str phone:str active:bool created_at:ts updated_at:ts"),
        required=("name", "company_id", "admin_id"),
        lengths={"name": 255, "phone": 20},
        foreign=(ForeignKey("company_id", "companies", "cascade"), ForeignKey("admin_id", "admins", "cascade")),
    ),
    "staff": TableSpec(
        "staff",
        _c("id:id full_name:str email:str password_hash:str access_level:str company_id:id admin_id:id "
           "phone:str active:bool created_at:ts updated_at:ts"),
        required=("full_name", "email", "password_hash", "access_level"),
        enums={"access_level": ACCESS_LEVELS},
        lengths={"full_name": 255, "email": 100, "phone": 20},
        unique=(UniqueKey(("email",), folded=True),),
        foreign=(ForeignKey("company_id", "companies", "set_null"), ForeignKey("admin_id", "admins", "set_null")),
    ),
    "customers": TableSpec(
        "customers",
        _c("id:id full_name:str cpf:str cnpj:str customer_type:str email:str phone:str address:str city:str "
           "state:str postcode:str company_id:id active:bool created_at:ts updated_at:ts"),
        required=("full_name",),
        enums={"customer_type": CUSTOMER_TYPES},
        lengths={"full_name": 255, "cpf": 14, "cnpj": 18, "email": 100, "phone": 20, "city": 100,
                 "state": 2, "postcode": 10},
        unique=(UniqueKey(("cpf",)), UniqueKey(("cnpj",))),
        foreign=(ForeignKey("company_id", "companies", "cascade"),),
    ),
    "products": TableSpec(
        "products",
        _c("id:id code:str name:str description:str category_id:id kind:str stock_qty:int min_qty:int "
           "cost_price:money sale_price:money unit:str company_id:id active:bool created_at:ts updated_at:ts"),
        required=("code", "name", "kind", "stock_qty"),
        enums={"kind": PRODUCT_KINDS},
        lengths={"code": 20, "name": 255, "unit": 10},
        unique=(UniqueKey(("company_id", "code")),),
        foreign=(ForeignKey("category_id", "categories", "set_null"), ForeignKey("company_id", "companies", "cascade")),
    ),
    "invoices": TableSpec(
        "invoices",
        _c("id:id invoice_no:str customer_id:id user_id:id outlet_id:id sold_at:ts discount:money status:str "
           "payment_method:str notes:str created_at:ts updated_at:ts"),
        required=("invoice_no", "customer_id", "user_id", "outlet_id"),
        enums={"status": SALE_STATUSES, "payment_method": PAYMENT_METHODS},
        lengths={"invoice_no": 20},
        unique=(UniqueKey(("invoice_no",)),),
        foreign=(ForeignKey("customer_id", "customers", "restrict"), ForeignKey("user_id", "staff", "restrict"),
                 ForeignKey("outlet_id", "outlets", "restrict")),
    ),
    "invoice_lines": TableSpec(
        "invoice_lines",
        _c("id:id sale_id:id product_id:id qty:int unit_price:money line_total:money line_discount:money created_at:ts"),
        required=("sale_id", "product_id", "qty", "unit_price", "line_total"),
        foreign=(ForeignKey("sale_id", "invoices", "cascade"), ForeignKey("product_id", "products", "restrict")),
    ),
    "purchase_orders": TableSpec(
        "purchase_orders",
        _c("id:id order_no:str supplier_id:id user_id:id ordered_at:ts delivery_date:date total:money status:str "
           "notes:str created_at:ts updated_at:ts"),
        required=("order_no", "supplier_id", "user_id", "total"),
        enums={"status": PURCHASE_STATUSES},
        lengths={"order_no": 20},
        unique=(UniqueKey(("order_no",)),),
        foreign=(ForeignKey("user_id", "staff", "restrict"),),
    ),
    "purchase_lines": TableSpec(
        "purchase_lines",
        _c("id:id purchase_id:id product_id:id qty:int unit_price:money line_total:money created_at:ts"),
        required=("purchase_id", "product_id", "qty", "unit_price", "line_total"),
        foreign=(ForeignKey("purchase_id", "purchase_orders", "cascade"),
                 ForeignKey("product_id", "products", "restrict")),
    ),
    "api_requests": TableSpec(
        "api_requests",
        _c("seq:id received_at:ts method:str path:str user_id:id company_id:id ip_address:str user_agent:str body:str"),
        required=("seq", "received_at", "method", "path"),
    ),
}

STORED_TABLES = [n for n in TABLES if n != "api_requests"]
ALL_TABLES = list(TABLES)

# Tables that only some jobs use: further stretches of the request log, suppliers, and what the jobs themselves write.
TABLES |= {
    "contested_requests": replace(TABLES["api_requests"], name="contested_requests"),
    "purchase_requests": replace(TABLES["api_requests"], name="purchase_requests"),
    "suppliers": TableSpec(
        "suppliers",
        _c("id:id name:str cnpj:str email:str phone:str address:str city:str state:str postcode:str contact:str "
           "company_id:id active:bool created_at:ts updated_at:ts"),
        required=("name",),
        lengths={"name": 255, "cnpj": 18, "email": 100, "phone": 20, "city": 100, "state": 2, "postcode": 10, "contact": 255},
        unique=(UniqueKey(("cnpj",)),),
        foreign=(ForeignKey("company_id", "companies", "cascade"),),
    ),
    "stock_movements": TableSpec(
        "stock_movements",
        _c("ref_type:str line_id:id product_id:id movement_no:id movement_type:str qty:int qty_before:id qty_after:id "
           "reason:str ref_id:id user_id:id moved_at:ts"),
        required=("product_id", "movement_type", "qty", "qty_before", "qty_after"),
        enums={"movement_type": MOVEMENT_TYPES, "ref_type": MOVEMENT_SOURCES},
        foreign=(ForeignKey("product_id", "products", "cascade"), ForeignKey("user_id", "staff", "restrict")),
    ),
    "sessions": TableSpec(
        "sessions",
        _c("seq:id user_id:id token:str ip_address:str user_agent:str login_at:ts expires_at:ts active:bool"),
        required=("user_id", "token", "expires_at"),
        lengths={"token": 255, "ip_address": 45},
        unique=(UniqueKey(("token",)),),
        foreign=(ForeignKey("user_id", "staff", "cascade"),),
    ),
    "change_log": TableSpec(
        "change_log",
        _c("seq:id column_name:str table_name:str row_id:id old_value:str new_value:str user_id:id ip_address:str "
           "changed_at:ts"),
        required=("seq", "column_name", "table_name", "row_id"),
        foreign=(ForeignKey("user_id", "staff", "set_null"),),
    ),
}

# Derived output schemas shared by several jobs.
MOVEMENT_COLUMNS = TABLES["stock_movements"].column_names
