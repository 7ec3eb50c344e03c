import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from tillpoint.session import new_work_dir
from tillpoint.sources import requests as rq
from tillpoint.sources.tables import SchemaMismatch, load_table, write_table


def test_one_deficient_part_file_fails_and_is_named(spark, small_dir):
    rows = load_table(spark, "categories", f"{small_dir}/categories.parquet")
    path = new_work_dir(spark, "categories")
    write_table(rows.coalesce(1), path)
    write_table(rows.coalesce(1), path, mode="append")
    assert load_table(spark, "categories", path).count() == 2 * rows.count()
    before = set(spark.read.parquet(path).inputFiles())
    rows.coalesce(1).drop("description").write.mode("append").parquet(path)
    new = (set(spark.read.parquet(path).inputFiles()) - before).pop()
    with pytest.raises(SchemaMismatch, match="missing column description") as failure:
        load_table(spark, "categories", path)
    assert new in str(failure.value)


def test_many_files_take_few_driver_calls(spark, small_dir, monkeypatch):
    rows = load_table(spark, "categories", f"{small_dir}/categories.parquet")
    path = new_work_dir(spark, "categories")
    many = rows.crossJoin(spark.range(50)).drop("id").select(F.lit(1).cast("bigint").alias("id"), *rows.columns[1:])
    write_table(many.repartition(300), path)
    calls = []
    read = DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths, **o: calls.append(paths) or read(self, *paths, **o))
    assert load_table(spark, "categories", path).count() == many.count()
    assert len(calls) == 2  # the folder, and one file for all that are stored alike
    load_table(spark, "categories", path)
    assert len(calls) == 3
    many.limit(1).withColumn("id", F.lit(1)).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="column id is int, expected bigint"):
        load_table(spark, "categories", path)


def test_csv_columns_are_found_by_name(spark):
    path = new_work_dir(spark, "categories-csv")
    rows = spark.sql("select 'x' extra, 'told' description, 'named' name, true active, 7L id, timestamp_ntz'2024-01-02 03:04:05' created_at")
    rows.coalesce(1).write.option("header", "true").csv(path)
    got = load_table(spark, "categories", path, "csv")
    assert got.columns == ["id", "name", "description", "active", "created_at"]
    assert tuple(got.first())[:4] == (7, "named", "told", True)
    rows.drop("name").coalesce(1).write.option("header", "true").csv(f"{path}-less")
    with pytest.raises(SchemaMismatch, match="missing column name"):
        load_table(spark, "categories", f"{path}-less", "csv")


@pytest.mark.parametrize("table", ["suppliers", "contested_requests", "purchase_requests"])
def test_further_tables_are_declared(spark, small_dir, table):
    assert load_table(spark, table, f"{small_dir}/{table}.parquet").count() > 0


def test_partitioned_table_loads(spark, small_dir):
    rows = load_table(spark, "products", f"{small_dir}/products.parquet")
    path = new_work_dir(spark, "products")
    # Folder names hold no types, so a partition column is read back by its declared one.
    write_table(rows.where("company_id < 4"), path, partition_by=["company_id"])
    got = load_table(spark, "products", path)
    assert got.count() == rows.where("company_id < 4").count() and dict(got.dtypes)["company_id"] == "bigint"


def test_only_whole_json_objects_count(spark):
    bodies = {'{"q":2}': 2, '{"q":"3"}': 3, ' {"q": 4}\n': 4, '{"q":2.0}': None, '{"q":2e0}': None, '{"q":1} xyz': "bad", '{"q":1},{"b":2}': "bad",
              '{"q":1},"c":2': "bad", "[1]": "bad", '{"q"': "bad", "": "bad"}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("v", rq.body_variant())
    got = rows.select("body", F.when(rq.is_object(F.col("v")), F.coalesce(rq.integer(F.col("v"), "q"), F.lit(-1))).alias("q")).collect()
    assert {r.body: r.q for r in got} == {b: {"bad": None, None: -1}.get(q, q) for b, q in bodies.items()}
