import pytest

from tests.oracle import assert_same, duck
from tillpoint.plans import jobs


def test_ledger_chains_and_ends_at_closing_stock(spark, sf_dir):
    from pyspark.sql import Window, functions as F
    ledger = jobs.stock_ledger(spark, sf_dir)
    w = Window.partitionBy("product_id").orderBy("movement_no")
    broken = (ledger.withColumn("prev", F.lag("qty_after").over(w))
              .where(F.col("prev").isNotNull() & (F.col("prev") != F.col("qty_before"))).count())
    assert broken == 0
    last = ledger.groupBy("product_id").agg(F.max_by("qty_after", "movement_no").alias("last"))
    closing = jobs.closing_stock(spark, sf_dir)
    diff = closing.join(last, closing.id == last.product_id).where(F.col("closing_qty") != F.col("last")).count()
    assert diff == 0


def test_purge_leaves_no_new_dangling_reference(spark, sf_dir):
    from tillpoint.operators.integrity import apply_purge, check_foreign_keys, purge_rows
    from tillpoint.plans.jobs import _stored
    from pyspark.sql import functions as F
    from tillpoint.session import materialize
    tables = _stored(spark, sf_dir)
    # deactivate every category and the products that no line references
    sold = tables["invoice_lines"].select("product_id").union(tables["purchase_lines"].select("product_id"))
    tables["categories"] = tables["categories"].withColumn("active", F.lit(False))
    idle = tables["products"].join(sold.withColumnRenamed("product_id", "id"), "id", "left_anti").select("id")
    tables["products"] = (tables["products"].join(idle.withColumn("_idle", F.lit(True)), "id", "left")
                          .withColumn("active", F.when(F.col("_idle"), False).otherwise(F.col("active")))
                          .drop("_idle"))
    tables = {k: materialize(v) for k, v in tables.items()}
    before = check_foreign_keys(tables)
    effects = materialize(purge_rows(tables))
    assert effects.where("action = 'deleted'").count() > 0
    assert effects.where("action = 'nulled' AND column_name = 'category_id'").count() > 0
    nxt = {name: materialize(df) for name, df in apply_purge(tables, effects).items()}
    after = check_foreign_keys(nxt)
    assert after.subtract(before).count() == 0


def test_column_rules_on_built_rows(spark):
    from tillpoint.operators.integrity import check_columns_of
    from tillpoint.schema import TABLES
    spec = TABLES["customers"]
    # made-up customers: a state of two accented letters is 2 characters (4 bytes) and passes;
    # a lower-case customer type is outside the allowed values; a missing name is required
    rows = [
        {"id": 1, "full_name": "Ana", "state": "ÁÊ", "customer_type": "Pessoa Física"},
        {"id": 2, "full_name": None, "state": "SPX", "customer_type": "pessoa física"},
        {"id": 3, "full_name": "x" * 256, "cpf": "123.456.789-012"},
    ]
    df = spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in rows], spec.schema)
    got = sorted((r.row_id, r.column_name, r.rule) for r in check_columns_of("customers", df).collect())
    assert got == [(2, "customer_type", "enum"), (2, "full_name", "required"), (2, "state", "length"),
                   (3, "cpf", "length"), (3, "full_name", "length")]


def test_unique_keys_on_built_rows(spark):
    from tillpoint.operators.integrity import check_unique_key
    # made-up staff emails and product codes for this test
    staff = spark.createDataFrame([(5, "José@Loja.com"), (2, "jose@loja.com"), (9, " jose@loja.com"),
                                   (3, None), (4, None)], "id long, email string")
    got = sorted((r.row_id, r.kept_id) for r in check_unique_key("staff", staff, ("email",), True).collect())
    assert got == [(5, 2)]
    products = spark.createDataFrame([(1, 1, "0001"), (2, 1, "0001"), (3, 2, "0001"), (4, None, "0001"),
                                      (5, None, "0001")], "id long, company_id long, code string")
    got = sorted((r.row_id, r.kept_id, r.key_name) for r in
                 check_unique_key("products", products, ("company_id", "code"), False).collect())
    assert got == [(2, 1, "company_id,code")]
