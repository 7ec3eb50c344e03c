"""Gap-free sequential numbering without a single-task window.

A ``row_number()`` over a whole table runs in one task, and
``monotonically_increasing_id`` leaves gaps. Here rows are grouped into
order-preserving buckets (for instance ``seq div 65536``); the small table of
per-bucket counts gets a running sum, which is joined back as an offset, and
``row_number()`` runs only inside each bucket. The result equals one global
numbering, but no task ever holds more than one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.columns import leading_number, pad_number

DEFAULT_BUCKET_WIDTH = 65536
_LOW = -(2 ** 62)  # bucket of rows whose ordering value is null: they sort first


def number_rows(df: DataFrame, order_cols: Sequence[str | Column], partition_cols: Sequence[str] = (),
                bucket: Column | None = None, rank_col: str = "rank",
                bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``rank_col``: 1-based, gap-free row numbers by ``order_cols`` within ``partition_cols``.

    ``bucket`` must never decrease along the order; by default it is the
    first order column (an integer) divided by ``bucket_width``. A hot
    partition value is spread over many buckets, so skew never lands in one
    task.
    """
    first = order_cols[0]
    first = F.col(first) if isinstance(first, str) else first
    b = bucket if bucket is not None else F.floor(first / F.lit(bucket_width))
    work = df.withColumn("_bkt", F.coalesce(b.cast("bigint"), F.lit(_LOW)))
    keys = list(partition_cols) + ["_bkt"]
    counts = work.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition_cols).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(k).alias(f"_o_{k}") for k in keys],
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    cond = [work[k].eqNullSafe(offsets[f"_o_{k}"]) for k in keys]
    joined = work.join(offsets, cond).drop(*[f"_o_{k}" for k in keys])
    inside = Window.partitionBy(*keys).orderBy(*order_cols)
    return (joined.withColumn(rank_col, (F.col("_off") + F.row_number().over(inside)).cast("bigint"))
            .drop("_bkt", "_off"))


def assign_ids(batch: DataFrame, existing: DataFrame, order_col: str = "seq", id_col: str = "new_id") -> DataFrame:
    """New surrogate keys after the table's highest id, consecutive in ``order_col`` order.

    The highest id is a one-row aggregate cross-joined to the batch.
    """
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("_top"))
    ranked = number_rows(batch, [order_col])
    return (ranked.crossJoin(top).withColumn(id_col, F.col("_top") + F.col("rank")).drop("_top", "rank"))


def assign_invoice_numbers(batch: DataFrame, invoices: DataFrame, order_col: str = "seq", width: int = 6,
                           number_col: str = "invoice_no") -> DataFrame:
    """Next invoice numbers across all companies: highest leading number + rank, padded to ``width``."""
    top = invoices.agg(F.coalesce(F.max(leading_number("invoice_no")), F.lit(0)).alias("_top"))
    ranked = number_rows(batch, [order_col])
    return (ranked.crossJoin(top).withColumn(number_col, pad_number(F.col("_top") + F.col("rank"), width))
            .drop("_top", "rank"))


def assign_product_codes(batch: DataFrame, products: DataFrame, prefix_only: bool = False,
                         order_col: str = "seq", width: int = 4, code_col: str = "code") -> DataFrame:
    """Next product codes per company: the company's highest code number + rank, padded to ``width``.

    A code's number is its leading digits after optional spaces (none: 0),
    read from the whole code or, with ``prefix_only``, from its first four
    characters. Inactive products count. The per-company maximum is a grouped
    aggregate joined to the batch by company.
    """
    tops = (products.where(F.col("company_id").isNotNull())
            .groupBy("company_id")
            .agg(F.max(leading_number("code", 4 if prefix_only else None)).alias("_top")))
    ranked = number_rows(batch, [order_col], partition_cols=["company_id"])
    return (ranked.join(tops, "company_id", "left")
            .withColumn(code_col, pad_number(F.coalesce(F.col("_top"), F.lit(0)) + F.col("rank"), width))
            .drop("_top", "rank"))
