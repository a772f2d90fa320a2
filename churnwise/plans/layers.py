"""Refresh-layer jobs over the churn extract: silver, audit, gold and their checks.

Every job takes the Spark session and the folder holding the delivered tables.
Jobs that publish a table write it under a fresh folder in the shared
checkpoint location and return the table as read back by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise import schema
from churnwise.contract import ColumnContract, type_name
from churnwise.operators.aggregates import approx_median
from churnwise.plans import sqltext
from churnwise.operators.cleaning import (
    gold_table,
    is_missing,
    project_contract,
    silver_table,
)
from churnwise.operators.quality import (
    column_cardinality_profile,
    column_null_profile,
    decimal_parse_report,
    failure_reasons,
    rule_counts,
)
from churnwise.sources import extracts
from churnwise.sources.tables import TableStore
from churnwise.workspace import fresh_folder

DELIVERY_COLUMNS = (schema.SOURCE_FILE_COLUMN, schema.ARRIVAL_COLUMN)

BRONZE_VIEW = ["Customer_ID", "churn", "eqpdays", "lor", "income", "rev_Mean", "mou_Mean", "area",
               "crclscod", "hnd_webcap", "source_file", "file_modified_at"]
SILVER_VIEW = ["Customer_ID", "churn", "eqpdays", "lor", "adults", "income", "rev_Mean", "mou_Mean",
               "change_mou", "hnd_price", "area", "crclscod", "hnd_webcap", "prizm_social_one"]
GOLD_VIEW = ["Customer_ID", "churn", "rev_Mean", "mou_Mean", "area", "lor", "adults", "income",
             "numbcars", "prizm_social_one", "ownrent", "dwlltype", "infobase", "HHstatin",
             "dwllsize", "missing_income", "missing_adults"]


# --- building blocks ---------------------------------------------------------
def audit_table(silver: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """One row: approximate medians of lor and income, stamped with the run time.

    Taken over silver, after the row drop and before any fill. ``at`` fixes the
    stamp for repeatable runs; by default it is the query's current time.
    """
    return snapshot_stamp(approx_median(silver, ["lor", "income"]), at)


def snapshot_stamp(df: DataFrame, at: dt.datetime | None = None, name: str = "snapshot_timestamp") -> DataFrame:
    """Add one timestamp for the whole query: the run's time, or ``at`` for repeatable runs."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(name, stamp)


def silver_rows(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Silver over the churn extract, not written anywhere."""
    return silver_table(extracts.churn_extract(spark, data_dir), extracts.contract(spark, data_dir),
                        extra=extra)


def gold_rows(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Gold over the churn extract, not written anywhere."""
    c = extracts.contract(spark, data_dir)
    return gold_table(silver_table(extracts.churn_extract(spark, data_dir), c, extra=extra), c, extra)


def publish_layers(store: TableStore, bronze: DataFrame, contract: ColumnContract,
                   at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Write silver, audit and gold from bronze; silver is written once and read twice."""
    silver = store.overwrite(silver_table(bronze, contract), schema.SILVER_TABLE,
                             schema.TABLE_COMMENTS[schema.SILVER_TABLE], "silver")
    audit = store.overwrite(audit_table(silver, at), schema.AUDIT_TABLE,
                            schema.TABLE_COMMENTS[schema.AUDIT_TABLE], None)
    gold = store.overwrite(gold_table(silver, contract), schema.GOLD_TABLE,
                           schema.TABLE_COMMENTS[schema.GOLD_TABLE], "gold")
    return {schema.SILVER_TABLE: silver, schema.AUDIT_TABLE: audit, schema.GOLD_TABLE: gold}


def publish_bronze_batch(store: TableStore, bronze: DataFrame) -> DataFrame:
    """Store a bronze table built in batch (all delivered rows, unchanged)."""
    return store.overwrite(bronze, schema.BRONZE_TABLE, schema.TABLE_COMMENTS[schema.BRONZE_TABLE],
                           "bronze")


# --- jobs --------------------------------------------------------------------
def contract_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the decimal-comma columns and keep the rest, in contract order; no row dropped."""
    projected = project_contract(extracts.churn_extract(spark, data_dir), extracts.contract(spark, data_dir))
    return projected.select(*SILVER_VIEW)


def silver_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver (100 typed columns, rows missing a required value dropped)."""
    store = TableStore(spark, fresh_folder(spark, "silver"))
    silver = store.overwrite(silver_rows(spark, data_dir), schema.SILVER_TABLE,
                             schema.TABLE_COMMENTS[schema.SILVER_TABLE], "silver")
    return silver.select(*SILVER_VIEW)


def gold_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold (silver plus missing-value flags and constant fills)."""
    store = TableStore(spark, fresh_folder(spark, "gold"))
    gold = store.overwrite(gold_rows(spark, data_dir), schema.GOLD_TABLE,
                           schema.TABLE_COMMENTS[schema.GOLD_TABLE], "gold")
    return gold.select(*GOLD_VIEW)


def audit_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the one-row audit of silver."""
    store = TableStore(spark, fresh_folder(spark, "audit"))
    return store.overwrite(audit_table(silver_rows(spark, data_dir)), schema.AUDIT_TABLE,
                           schema.TABLE_COMMENTS[schema.AUDIT_TABLE], None)


def read_gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the production gold table by name, all rows, stored column order."""
    store = TableStore(spark, fresh_folder(spark, "catalog"), environment="prd")
    store.overwrite(gold_rows(spark, data_dir), schema.GOLD_TABLE,
                    schema.TABLE_COMMENTS[schema.GOLD_TABLE], "gold")
    return store.read(schema.GOLD_TABLE).select(*GOLD_VIEW)


def churn_null_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing and failing ``churn IS NOT NULL`` over all of bronze."""
    return rule_counts(extracts.churn_extract(spark, data_dir), schema.CHURN_RULE_NAME,
                       schema.CHURN_RULE_TEXT)


def decimal_parse_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each decimal-comma column's raw text parses."""
    return decimal_parse_report(extracts.churn_extract(spark, data_dir), extracts.contract(spark, data_dir))


def column_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts and unreadable decimal text per subscriber column of bronze."""
    return column_null_profile(extracts.churn_extract(spark, data_dir), extracts.contract(spark, data_dir))


def column_cardinality_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts and exact nulls of every bronze column."""
    bronze = extracts.churn_extract(spark, data_dir)
    return column_cardinality_profile(bronze, bronze.columns)


def silver_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each required column, rows it makes fail, alone or with others."""
    c = extracts.contract(spark, data_dir)
    parsed = project_contract(extracts.churn_extract(spark, data_dir), c)
    required = c.required_columns
    flags = {n: is_missing(parsed, n).cast("int") for n in required}
    flagged = parsed.select(*[v.alias(f"m__{n}") for n, v in flags.items()])
    n_missing = sum((F.col(f"m__{n}") for n in required), F.lit(0))
    flagged = flagged.withColumn("n_missing", n_missing)
    aggs = [F.count_if(F.col("n_missing") > 0).alias("any_missing")]
    for n in required:
        aggs.append(F.sum(f"m__{n}").alias(f"rows_missing__{n}"))
        aggs.append(F.count_if((F.col(f"m__{n}") == 1) & (F.col("n_missing") == 1)).alias(f"rows_only_reason__{n}"))
    wide = flagged.agg(*aggs)
    rows = ", ".join(f"'{n}', `rows_missing__{n}`, `rows_only_reason__{n}`" for n in required)
    per_column = wide.selectExpr(
        f"stack({len(required) + 1}, {rows}, '*', any_missing, CAST(NULL AS BIGINT)) "
        "as (column_name, rows_missing, rows_only_reason)")
    return per_column.select("column_name",
                             F.coalesce(F.col("rows_missing"), F.lit(0)).cast("bigint").alias("rows_missing"),
                             F.when(F.col("column_name") == "*", F.lit(None))
                             .otherwise(F.coalesce(F.col("rows_only_reason"), F.lit(0)))
                             .cast("bigint").alias("rows_only_reason"))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the quarantine of bronze rows that fail silver, with every reason."""
    c = extracts.contract(spark, data_dir)
    bronze = extracts.churn_extract(spark, data_dir)
    tagged = bronze.select("Customer_ID", "source_file", failure_reasons(bronze, c).alias("reasons"))
    quarantine = tagged.where(F.size("reasons") > 0)
    store = TableStore(spark, fresh_folder(spark, "quarantine"))
    return store.overwrite(quarantine, "customer_care_churn_quarantine",
                           "Bronze rows that fail silver, with every reason", "quarantine")


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts through bronze, rule failures, silver, gold and audit."""
    c = extracts.contract(spark, data_dir)
    bronze = extracts.churn_extract(spark, data_dir)
    store = TableStore(spark, fresh_folder(spark, "layers"))
    tables = publish_layers(store, bronze, c)
    counts = bronze.agg(F.count(F.lit(1)).alias("bronze"),
                        F.count_if(F.col(c.label).isNull()).alias("rule_failed"))
    silver_n = tables[schema.SILVER_TABLE].agg(F.count(F.lit(1)).alias("silver"))
    gold_n = tables[schema.GOLD_TABLE].agg(F.count(F.lit(1)).alias("gold"))
    audit_n = tables[schema.AUDIT_TABLE].agg(F.count(F.lit(1)).alias("audit"))
    parts = [
        counts.select(F.lit("bronze").alias("layer"), F.col("bronze").alias("rows")),
        counts.select(F.lit("rule_failed").alias("layer"), F.col("rule_failed").alias("rows")),
        silver_n.select(F.lit("silver").alias("layer"), F.col("silver").alias("rows")),
        gold_n.select(F.lit("gold").alias("layer"), F.col("gold").alias("rows")),
        audit_n.select(F.lit("audit").alias("layer"), F.col("audit").alias("rows")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("layer", F.col("rows").cast("bigint"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn label counts and shares in bronze, silver and gold."""
    c = extracts.contract(spark, data_dir)
    bronze = extracts.churn_extract(spark, data_dir)
    silver = silver_table(bronze, c)
    gold = gold_table(silver, c)
    parts = []
    for layer, df in (("bronze", bronze), ("silver", silver), ("gold", gold)):
        counts = df.groupBy(F.col(c.label).alias("churn")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.select(F.lit(layer).alias("layer"), "churn", "rows"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    total = F.sum("rows").over(Window.partitionBy("layer"))
    return out.select("layer", F.col("churn").cast("int"), F.col("rows").cast("bigint"),
                      (F.col("rows") / total).alias("share"))


def gold_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the written gold table's columns, order, types and nulls with the contract."""
    c = extracts.contract(spark, data_dir)
    store = TableStore(spark, fresh_folder(spark, "gold-check"))
    gold = store.overwrite(gold_rows(spark, data_dir), schema.GOLD_TABLE,
                           schema.TABLE_COMMENTS[schema.GOLD_TABLE], "gold")
    expected = [(f.name, type_name(f.dataType)) for f in c.gold_schema.fields]
    actual = {f.name: (i + 1, type_name(f.dataType)) for i, f in enumerate(gold.schema.fields)}
    present = [n for n, _ in expected if n in actual]
    null_counts = gold.agg(*[F.count_if(is_missing(gold, n)).alias(n) for n in present])
    rows = []
    for i, (name, typ) in enumerate(expected):
        pos, act = actual.get(name, (None, None))
        rows.append((name, i + 1, pos, typ, act))
    spec = spark.createDataFrame(rows, "column_name string, expected_position int, actual_position int, "
                                       "expected_type string, actual_type string")
    counts = ", ".join(f"'{n}', `{n}`" for n in present)
    long_counts = null_counts.selectExpr(f"stack({len(present)}, {counts}) as (column_name, null_count)")
    return (spec.join(long_counts, "column_name", "left")
            .select("column_name", "expected_position", "actual_position", "expected_type",
                    "actual_type", F.col("null_count").cast("bigint")))


def publish_table_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four refresh tables twice and report their comments, quality and rows."""
    from churnwise.plans.refresh import daily_refresh_from_table

    store = TableStore(spark, fresh_folder(spark, "metadata"))
    bronze = extracts.churn_extract(spark, data_dir)
    c = extracts.contract(spark, data_dir)
    for _ in range(2):
        daily_refresh_from_table(store, bronze, c)
    rows = []
    for name in (schema.BRONZE_TABLE, schema.SILVER_TABLE, schema.AUDIT_TABLE, schema.GOLD_TABLE):
        comment, quality = store.metadata(name)
        rows.append((name, comment, quality))
    meta = spark.createDataFrame(rows, "table_name string, table_comment string, quality string")
    counts = None
    for name in (schema.BRONZE_TABLE, schema.SILVER_TABLE, schema.AUDIT_TABLE, schema.GOLD_TABLE):
        n = store.read(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        n = n.select(F.lit(name).alias("table_name"), "row_count")
        counts = n if counts is None else counts.unionByName(n)
    return meta.join(counts, "table_name").select("table_name", "table_comment", "quality", "row_count")


# --- DuckDB statements of what the jobs return (used by tests) ---------------
def _view(cols: list[str]) -> str:
    return ", ".join(sqltext.q(c) for c in cols)


CONTRACT_PROJECTION_SQL = f"SELECT {_view(SILVER_VIEW)} FROM ({sqltext.projected()})"
SILVER_ROWS_SQL = f"SELECT {_view(SILVER_VIEW)} FROM ({sqltext.silver()})"
GOLD_ROWS_SQL = f"SELECT {_view(GOLD_VIEW)} FROM ({sqltext.gold()})"
CHURN_RULE_COUNTS_SQL = (
    "SELECT 'null_check_churn' AS rule_name, 'churn IS NOT NULL' AS rule_text, "
    "CAST(COUNT(*) AS BIGINT) AS rows_seen, CAST(COUNT(churn) AS BIGINT) AS rows_passed, "
    "CAST(COUNT(*) - COUNT(churn) AS BIGINT) AS rows_failed FROM churn_extract"
)
DECIMAL_PARSE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"CAST(COUNT(*) FILTER (WHERE {sqltext.q(c)} IS NULL) AS BIGINT) AS null_text, "
    f"CAST(COUNT(*) FILTER (WHERE {sqltext.q(c)} IS NOT NULL AND NOT isnan({sqltext.parse(c)})) AS BIGINT) AS parsed, "
    f"CAST(COUNT(*) FILTER (WHERE isnan({sqltext.parse(c)})) AS BIGINT) AS nan_values, "
    f"CAST(COUNT(*) FILTER (WHERE {sqltext.unreadable(c)}) AS BIGINT) AS unreadable FROM churn_extract"
    for c in schema.DECIMAL_COMMA_COLUMNS
)
COLUMN_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"CAST(COUNT(*) - COUNT({sqltext.q(c)}) AS BIGINT) AS nulls, "
    f"(COUNT(*) - COUNT({sqltext.q(c)})) / COUNT(*) AS null_share, "
    + (f"CAST(COUNT(*) FILTER (WHERE {sqltext.unreadable(c)}) AS BIGINT)"
       if c in schema.DECIMAL_COMMA_COLUMNS else "CAST(NULL AS BIGINT)")
    + " AS unreadable FROM churn_extract"
    for c in schema.DECIMAL_COMMA_COLUMNS + sqltext.KEPT
)
_MISSING = {c: (f"({sqltext.q(c)} IS NULL OR isnan({sqltext.q(c)}))" if c in schema.DECIMAL_COMMA_COLUMNS
                else f"({sqltext.q(c)} IS NULL)") for c in sqltext.REQUIRED}
_N_MISSING = " + ".join(f"CAST({m} AS INTEGER)" for m in _MISSING.values())
SILVER_DROP_COUNTS_SQL = (
    f"WITH p AS (SELECT *, {_N_MISSING} AS n_missing FROM ({sqltext.projected()})) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {m}) AS BIGINT) AS rows_missing, "
        f"CAST(COUNT(*) FILTER (WHERE {m} AND n_missing = 1) AS BIGINT) AS rows_only_reason FROM p"
        for c, m in _MISSING.items())
    + " UNION ALL SELECT '*', CAST(COUNT(*) FILTER (WHERE n_missing > 0) AS BIGINT), CAST(NULL AS BIGINT) FROM p"
)
_REASONS = ["CASE WHEN churn IS NULL THEN 'null_churn' END"]
_REASONS += [f"CASE WHEN {sqltext.unreadable(c)} THEN 'unreadable:{c}' END" for c in schema.DECIMAL_COMMA_COLUMNS]
_REASONS += [
    (f"CASE WHEN {sqltext.q(c)} IS NULL OR lower({sqltext.clean_text(c)}) = 'nan' THEN 'missing:{c}' END"
     if c in schema.DECIMAL_COMMA_COLUMNS else f"CASE WHEN {sqltext.q(c)} IS NULL THEN 'missing:{c}' END")
    for c in sqltext.REQUIRED if c != schema.LABEL_COLUMN
]
QUARANTINE_ROWS_SQL = (
    "SELECT Customer_ID, source_file, reasons FROM (SELECT Customer_ID, source_file, "
    f"list_sort(list_distinct(list_filter([{', '.join(_REASONS)}], lambda x: x IS NOT NULL))) AS reasons "
    "FROM churn_extract) WHERE len(reasons) > 0"
)
LAYER_ROW_COUNTS_SQL = (
    "SELECT 'bronze' AS layer, CAST(COUNT(*) AS BIGINT) AS rows FROM churn_extract "
    "UNION ALL SELECT 'rule_failed', CAST(COUNT(*) - COUNT(churn) AS BIGINT) FROM churn_extract "
    f"UNION ALL SELECT 'silver', CAST(COUNT(*) AS BIGINT) FROM ({sqltext.silver()}) "
    f"UNION ALL SELECT 'gold', CAST(COUNT(*) AS BIGINT) FROM ({sqltext.silver()}) "
    "UNION ALL SELECT 'audit', CAST(1 AS BIGINT)"
)
LABEL_COUNTS_SQL = (
    "WITH c AS (SELECT 'bronze' AS layer, churn, COUNT(*) AS rows FROM churn_extract GROUP BY churn "
    f"UNION ALL SELECT 'silver', churn, COUNT(*) FROM ({sqltext.silver()}) GROUP BY churn "
    f"UNION ALL SELECT 'gold', churn, COUNT(*) FROM ({sqltext.silver()}) GROUP BY churn) "
    "SELECT layer, CAST(churn AS INTEGER) AS churn, CAST(rows AS BIGINT) AS rows, "
    "rows / SUM(rows) OVER (PARTITION BY layer) AS share FROM c"
)
