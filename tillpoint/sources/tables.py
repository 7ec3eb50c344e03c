"""Reading and writing the back-office tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Set
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillpoint.schema import ALL_TABLES, TABLES, TableSpec


class SchemaMismatch(ValueError):
    """A stored file lacks a declared column or holds it with another type."""


def table_path(base_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{table}.{fmt}"


def _verify(spec: TableSpec, schema: StructType, path: str, elsewhere: Set[str] = frozenset(), file: str | None = None) -> None:
    found = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name, dtype in spec.columns:
        if name in elsewhere:
            continue
        if name not in found:
            problems.append(f"missing column {name}")
        elif found[name] != dtype:
            problems.append(f"column {name} is {found[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems) + (f" (in {file})" if file else ""))


_verified: set[tuple[str, int]] = set()  # tables of several files that were found in order, by their file names


def _footers(declared: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads how each file stores the declared columns; null where only Spark can open the file."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stored = []
            for file in batch.column("file").to_pylist():
                try:
                    place, path = FileSystem.from_uri(file)
                    schema = parquet.ParquetFile(path, filesystem=place).schema
                    columns = [schema.column(i) for i in range(len(schema))]
                    stored.append("; ".join(sorted(f"{c.path} {c.physical_type} {c.logical_type}" for c in columns
                                                   if c.path.split(".")[0] in declared)))
                except (OSError, ValueError, ImportError):
                    stored.append(None)
            yield pa.RecordBatch.from_arrays([batch.column("file"), pa.array(stored, pa.string())], ["file", "stored"])
    return read


def _verify_files(spark: SparkSession, spec: TableSpec, path: str, files: list[str], folders: Set[str]) -> None:
    """Check every file of a table. Tasks read the footers; Spark then looks at one file of each kind found."""
    known = (spec.name, hash(tuple(sorted(files))))
    if known in _verified:
        return
    tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks)
    kinds = listed.mapInArrow(_footers(spec.column_names), "file string, stored string").groupBy(
        F.coalesce("stored", "file")).agg(F.min("file").alias("file"))
    with ThreadPoolExecutor(16) as pool:
        found = [r.file for r in kinds.collect()]
        for file, schema in zip(found, pool.map(lambda f: spark.read.parquet(f).schema, found), strict=True):
            _verify(spec, schema, path, folders, file)
    _verified.add(known)


def _load_csv(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Columns by the names in the header. Spark refuses files whose header differs from the first one's."""
    reader = spark.read.option("header", "true")
    header = reader.csv(path).columns
    missing = [c for c in spec.column_names if c not in header]
    if missing:
        raise SchemaMismatch(f"{path}: missing column {', '.join(missing)}")
    kinds = dict(spec.columns)
    schema = StructType([StructField(c, kinds.get(c, StringType())) for c in header])
    return reader.option("enforceSchema", "false").schema(schema).csv(path).select(spec.column_names)


def load_table(spark: SparkSession, table: str, path: str, fmt: str = "parquet",
               verify: bool = True) -> DataFrame:
    """Scan one table with its declared schema.

    With ``verify`` the schema of every Parquet file (read from the footers, no
    data) is compared with the declaration first: a missing column or a different
    type raises ``SchemaMismatch`` naming a file. A table of several files is
    checked by tasks, and once only as long as its files are the same. CSV columns
    are found by their header. Extra columns are not read.
    """
    spec = TABLES[table]
    if fmt == "csv":
        return _load_csv(spark, spec, path)
    if verify and fmt == "parquet":
        raw = spark.read.parquet(path)
        files = raw.inputFiles()
        # A partition column stands in the folder names, not in the files.
        folders = {n for n in raw.columns if any(f"/{n}=" in f for f in files[:1])}
        if len(files) > 1:  # Spark took the schema from one of them
            _verify_files(spark, spec, path, files, folders)
        else:
            _verify(spec, raw.schema, path, folders)
    return spark.read.schema(spec.schema).format(fmt).load(path)


def load_tables(spark: SparkSession, base_dir: str, names: Iterable[str] | None = None,
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Load several tables, ``{name}.{fmt}`` under ``base_dir``, into a dict of DataFrames."""
    return {n: load_table(spark, n, table_path(base_dir, n, fmt), fmt) for n in (names or ALL_TABLES)}


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per loaded table: row count, null and distinct counts of its first column."""
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(first).isNull()).alias("null_first"),
            F.count_distinct(F.col(first)).alias("distinct_first"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None, sort_within: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Persist a table state or new rows.

    ``sort_within`` clusters rows inside each file (e.g. by company or product)
    so Parquet min/max statistics prune later scans.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
