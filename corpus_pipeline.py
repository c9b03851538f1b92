"""The corpus pipeline: from raw documents to training sequences.

Documents pass the stages in order. Each stage works on all that the one before kept, and
its result is written before the next begins, so a lost executor costs one stage's tasks
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerozone.llm import decontamination, near_duplicates, packing, quality_rules, secret_scan
from aerozone.llm.frames import stored, without_ids
from aerozone.llm.jobs import tokenizer_path

_BATCH_BYTES = "4m"


def _small_batches(spark: SparkSession) -> None:
    """Let Python workers take texts a few megabytes at a time.

    By default a batch has 10,000 rows, and an executor holds several copies of it for each
    of its tasks.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their source."""
    _small_batches(spark)
    return quality_rules.keep_good_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    _small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return without_ids(docs, stored(leaks.select("doc_id").distinct(), "leaked_documents"), "doc_id")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    _small_batches(spark)
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, laid out in training sequences: one row per piece."""
    _small_batches(spark)
    return packing.pack_pieces(packing.cut_into_pieces(docs, tokenizer_path()))


STAGES = (
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
