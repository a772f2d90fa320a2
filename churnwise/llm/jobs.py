"""Corpus jobs over the delivered tables, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.decontaminate import benchmark_leaks
from churnwise.llm.lexical import build_index, search_index
from churnwise.llm.near_duplicates import near_duplicates
from churnwise.llm.packing import pack_documents
from churnwise.llm.pages import extract_pages
from churnwise.llm.quality import fit_importance, resample
from churnwise.llm.records import read_token_records, write_token_records
from churnwise.llm.search import nearest_vectors
from churnwise.llm.secrets import secret_spans, span_report
from churnwise.workspace import fresh_folder

END_ID = 1
NEAREST = 5
RANKED = 20
QUERY_EVERY = 50


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The word tokenizer below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token record files and report each one as read back."""
    folder = fresh_folder(spark, "token-records")
    write_token_records(table(spark, data_dir, "documents"), folder, tokenizer_file(), END_ID)
    return read_token_records(spark, folder)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    folder = fresh_folder(spark, "packed-pieces")
    return pack_documents(table(spark, data_dir, "documents"), folder, tokenizer_file(), END_ID).drop("ids")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return span_report(secret_spans(table(spark, data_dir, "documents")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(table(spark, data_dir, "pages"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for training, with their importance."""
    docs = table(spark, data_dir, "documents")
    model = fit_importance(docs, table(spark, data_dir, "labels"))
    return resample(docs, model, fresh_folder(spark, "importance"))[0]


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest other vectors of every fiftieth embedding."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), NEAREST)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(table(spark, data_dir, "documents"))


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def documents_ranked_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item, by their words."""
    folder = fresh_folder(spark, "lexical-index")
    build_index(table(spark, data_dir, "documents"), folder)
    return search_index(spark, folder, table(spark, data_dir, "benchmark"), RANKED)
