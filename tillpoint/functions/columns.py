"""Column expressions used across the jobs. All are native Spark expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpoint.schema import FOLDED, MONEY, TOTAL


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: str | Column) -> Column:
    """The value under a case- and accent-blind collation, for sorting, grouping and joining."""
    return F.collate(col(c), FOLDED)


def stock_level(stock_qty: str | Column = "stock_qty", min_qty: str | Column = "min_qty") -> Column:
    """'Baixo' up to the minimum, 'Médio' up to twice the minimum, otherwise 'Alto'.

    A null minimum never rates low, so it gives 'Alto'.
    """
    s, m = col(stock_qty), col(min_qty)
    return (F.when(s <= m, F.lit("Baixo"))
            .when(s <= m * 2, F.lit("Médio"))
            .otherwise(F.lit("Alto")))


def is_low_stock(stock_qty: str | Column = "stock_qty", min_qty: str | Column = "min_qty") -> Column:
    """Stock at or below the minimum; a null minimum is never low (the result is null, not true)."""
    return col(stock_qty) <= col(min_qty)


def format_cpf(cpf: str | Column = "cpf") -> Column:
    """Punctuate an 11-byte taxpayer number as ddd.ddd.ddd-dd; anything else is returned unchanged."""
    c = col(cpf)
    return F.when(
        F.octet_length(c) == 11,
        F.concat(F.substring(c, 1, 3), F.lit("."), F.substring(c, 4, 3), F.lit("."),
                 F.substring(c, 7, 3), F.lit("-"), F.substring(c, 10, 2)),
    ).otherwise(c)


def age_years(start: str | Column, as_of: str | Column) -> Column:
    """Completed years from ``start`` to ``as_of`` (dates).

    The difference of the years, less one when as_of's month and day come
    before the start's; negative when the start lies after as_of. A start of
    29 February completes a year on 1 March.
    """
    s, e = F.to_date(col(start)), F.to_date(col(as_of))
    forward = F.year(e) - F.year(s) - F.when(
        (F.month(e) < F.month(s)) | ((F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s))), 1
    ).otherwise(0)
    backward = F.year(s) - F.year(e) - F.when(
        (F.month(s) < F.month(e)) | ((F.month(s) == F.month(e)) & (F.dayofmonth(s) < F.dayofmonth(e))), 1
    ).otherwise(0)
    return F.when(s <= e, forward).otherwise(-backward).cast("int")


def digest(c: str | Column) -> Column:
    """SHA-256 of the UTF-8 bytes, as 64 lowercase hex characters; null stays null."""
    return F.sha2(col(c), 256)


def leading_number(c: str | Column, prefix_chars: int | None = None) -> Column:
    """The leading digits of a code after optional spaces, as a decimal; no digits give 0.

    With ``prefix_chars`` only the first characters of the code are read.
    """
    text = col(c)
    if prefix_chars is not None:
        text = F.substring(text, 1, prefix_chars)
    digits = F.regexp_extract(text, r"^ *([0-9]+)", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("decimal(38,0)")),
                      F.lit(0).cast("decimal(38,0)"))


def pad_number(n: str | Column, width: int) -> Column:
    """Decimal digits left-padded with zeros to at least ``width`` characters, never truncated."""
    s = col(n).cast("decimal(38,0)").cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def money_from_text(c: str | Column) -> Column:
    """A money value from text: a plain decimal with an optional point; anything else is null."""
    t = col(c)
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast(MONEY))


def int_from_text(c: str | Column) -> Column:
    """An integer from text holding digits with an optional sign; anything else is null."""
    t = col(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def id_from_text(c: str | Column) -> Column:
    """A 64-bit id from text holding digits with an optional sign; anything else is null."""
    t = col(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def as_total(c: str | Column) -> Column:
    return col(c).cast(TOTAL)


def ts_literal(value: str | dt.datetime) -> Column:
    """A zoneless timestamp literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")
