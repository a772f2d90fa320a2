"""Reading the delivered tables: subscriber extracts, landing list, contract, presets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.contract import ColumnContract

CHURN_EXTRACT = "churn_extract"
SCORING_EXTRACT = "scoring_extract"
LANDING_FILES = "landing_files"
COLUMN_RULES = "column_rules"
MODEL_PRESETS = "model_presets"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A delivered table stored as Parquet under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def churn_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHURN_EXTRACT)


def scoring_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORING_EXTRACT)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_FILES)


def contract(spark: SparkSession, data_dir: str) -> ColumnContract:
    """The column contract from ``column_rules`` (a fixed 100-row table)."""
    return ColumnContract.from_table(read_table(spark, data_dir, COLUMN_RULES))


def model_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_PRESETS)
