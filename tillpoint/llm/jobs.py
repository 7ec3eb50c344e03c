"""Ready-to-run corpus jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm import (decontaminate, lines, mixing, passages, phrases, pii, quality, shards, simhash, toxicity,
                           warc)
from tillpoint.session import materialize, new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a verbatim window of a benchmark item, and those items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    matched = decontaminate.match_benchmark(docs, _table(spark, tables_dir, "benchmark")).drop("text")
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return decontaminate.match_report(matched).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "longest")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, _table(spark, tables_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with its sources evened out, as copies of documents in random order."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with the words that reveal it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs)

    def joined(spans):
        """kind:start:end of all spans, by start and then kind."""
        order = F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(F.lit([*pii.KINDS, pii.TERM]), s["kind"]).alias("rank"),
            s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(order, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    terms = F.transform("terms", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(pii.TERM).alias("kind")))
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(joined(F.col("entities")), 256).alias("base_sha256"),
                        joined(F.concat("entities", terms)).alias("spans"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and report each capture's payload."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    captures = materialize(warc.assemble_captures(warc.read_archives(spark, path, keep_blocks=False)), "captures")

    def page_id(metadata):
        found = F.regexp_extract(metadata[0]["block"].cast("string"), "page_id: (-?[0-9]+)", 1)
        return F.when(found != "", found).cast("long")

    rows = warc.resolve_revisits(captures)
    return rows.select(page_id(F.col("metadata")).alias("page_id"), "payload_bytes", "payload_digest",
                       F.col("type").alias("record_type"), page_id(F.col("origin.metadata")).alias("refers_to"))


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that, but for a few edits, stand elsewhere before."""
    return lines.drop_repeated_lines(_table(spark, tables_dir, "documents"))


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that stand, with small changes, in two documents."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of two and three words that stand together most exclusively, by language."""
    return phrases.collocations(_table(spark, tables_dir, "documents").select("text", "lang"))


def shard_documents(spark: SparkSession, tables_dir: str, n_shards: int = 8) -> DataFrame:
    """Every document's shard, about equal in bytes, and its place there; the slot map is stored as a new version."""
    text = F.coalesce("text", F.lit(""))
    docs = materialize(_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), "sizes")
    path = new_work_dir(spark, "shard-maps")
    shards.save_map(spark, shards.balance(shards.slot_sizes(docs, "doc_id", F.col("size")), n_shards), path)
    placed = shards.place_rows(docs, shards.load_map(spark, path))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
