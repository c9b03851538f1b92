"""Jobs over the tables of a data folder: ``documents``, ``pages``, ``benchmark`` and
``embeddings``.

Each takes a Spark session and the folder, and returns its result for the whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerozone.llm import (
    decontamination,
    fill_in_middle,
    html_text,
    near_duplicates,
    packing,
    quality_rules,
    secret_scan,
    sentence_dedup,
    shard_placement,
    substring_dedup,
    url_filters,
    vector_codes,
    warc_archive,
)
from aerozone.llm.frames import stored
from aerozone.session import run_folder

TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the rules that fit its URL."""
    rules = url_filters.site_rules(spark).union(url_filters.pattern_rules(spark))
    judged = url_filters.filter_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets in every document and say where they are."""
    kinds = ("assign", "access", "hex")
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, kinds),
        F.sha2(secret_scan.spans_text(kinds), 256).alias("base_sha256"),
        secret_scan.spans_text().alias("spans"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which items of the benchmark."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay the tokens of all documents out in training sequences of 2048 tokens."""
    pieces = packing.cut_into_pieces(_table(spark, data_dir, "documents"), tokenizer_path(), control_tokens=True)
    # A checksum stands for the ids, so that only the layout is shuffled.
    return packing.pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return sentence_dedup.remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page."""
    return html_text.extract_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def drop_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without the strings that an earlier one has."""
    return substring_dedup.remove_repeated_strings(_table(spark, data_dir, "documents")).drop("kept")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a compressed web archive and read its records back."""
    folder = run_folder(spark, "page_archive")
    index = warc_archive.write_archive(_table(spark, data_dir, "pages"), folder)
    return warc_archive.read_records(index, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"))


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and keep it or not, by its own and its source's failures."""
    judged = quality_rules.judge_documents(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept", "source", "failure_rate", "verdict")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents out to 40 shards of even numbers, equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 16).cast("long").alias("size")
    placed = shard_placement.shard_equal_texts(_table(spark, data_dir, "documents"), keep=("doc_id", size, F.crc32(text).alias("text_crc32")))
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown)


def move_middles_behind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle texts of all documents, with proof that each can be restored."""
    pieces = fill_in_middle.cut_for_middle(_table(spark, data_dir, "documents"))
    return fill_in_middle.check_restoration(pieces).withColumnRenamed("id", "doc_id")


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short codes of all embeddings, with their errors and the sum of errors per label."""
    coded, books = vector_codes.compress_vectors(_table(spark, data_dir, "embeddings"), keep=("label",))
    coded = stored(coded, "vector_codes")
    labels = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    entries = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(labels, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(entries).alias("codebooks_sha256"))
