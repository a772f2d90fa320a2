"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage
before it kept. Its result is written to shared storage and read again, so that a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.decontaminate import without_leaks
from churnwise.llm.jobs import END_ID, table, tokenizer_file
from churnwise.llm.near_duplicates import near_duplicates
from churnwise.llm.packing import pack_documents
from churnwise.llm.quality import fit_importance, keep_resampled
from churnwise.llm.secrets import redact_secrets
from churnwise.workspace import fresh_folder, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that look unlike text labelled as good."""
    model = fit_importance(docs, table(spark, data_dir, "labels"))
    return keep_resampled(docs, model, fresh_folder(spark, "importance"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies keep one row, with the smallest id; rows without an id or without words all stay."""
    groups = near_duplicates(docs).where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("doc_id").agg(
        F.max(F.expr("doc_id != component_id")).alias("is_copy"), F.count("*").alias("n_rows"))
    marked = stored(groups.where("is_copy OR n_rows > 1"), "copied-documents")
    repeated = stored(marked.where("NOT is_copy"), "repeated-documents")  # few as a rule, so that no text is moved for them

    def same(ids):
        return (docs["doc_id"] == ids["doc_id"]) & docs["text"].rlike(r"[^ \t\n\x0B\f\r]")

    return docs.join(marked, same(marked), "left_anti").union(
        docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id"]))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_leaks(docs, table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in texts by marks; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, fresh_folder(spark, "packed-pieces"), tokenizer_file(), END_ID)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_documents),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the pieces of the packed sequences."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
