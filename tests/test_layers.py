"""Silver, gold, audit and bronze-quality jobs against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnwise.plans import layers
from tests.oracle import assert_same_rows, duck

CASES = [
    (layers.contract_projection, layers.CONTRACT_PROJECTION_SQL),
    (layers.silver_subscribers, layers.SILVER_ROWS_SQL),
    (layers.gold_subscribers, layers.GOLD_ROWS_SQL),
    (layers.read_gold_table, layers.GOLD_ROWS_SQL),
    (layers.churn_null_expectation, layers.CHURN_RULE_COUNTS_SQL),
    (layers.decimal_parse_report_job, layers.DECIMAL_PARSE_COUNTS_SQL),
    (layers.column_null_profile_job, layers.COLUMN_NULL_COUNTS_SQL),
    (layers.silver_drop_reasons, layers.SILVER_DROP_COUNTS_SQL),
    (layers.quarantine_bad_rows, layers.QUARANTINE_ROWS_SQL),
    (layers.layer_row_counts, layers.LAYER_ROW_COUNTS_SQL),
    (layers.label_distribution, layers.LABEL_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_layer_jobs_match_sql(spark, small, job, sql):
    assert assert_same_rows(job(spark, small), sql, small) > 0


@pytest.mark.parametrize("job,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_layer_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_gold_has_no_nulls_and_silver_count(spark, small):
    gold = layers.gold_rows(spark, small)
    silver = layers.silver_rows(spark, small)
    assert gold.count() == silver.count()
    nulls = gold.select([F.count_if(F.col(c).isNull()).alias(c) for c in gold.columns]).first()
    assert sum(nulls) == 0
    assert gold.columns[-2:] == ["missing_income", "missing_adults"]
    assert len(gold.columns) == 102


def test_filling_twice_changes_nothing(spark, small):
    from churnwise.contract import ColumnContract
    from churnwise.operators.cleaning import fill_constants

    gold = layers.gold_rows(spark, small)
    again = fill_constants(gold, ColumnContract.default().fills)
    assert gold.exceptAll(again).count() == 0


def test_audit_medians_within_rank_tolerance(spark, small):
    audit = layers.audit_medians(spark, small).collect()
    assert len(audit) == 1
    con = duck(small)
    for col in ("lor", "income"):
        vals = sorted(v for (v,) in con.execute(
            f"SELECT {col} FROM ({layers.sqltext.silver()}) WHERE {col} IS NOT NULL").fetchall())
        n = len(vals)
        target = -(-n // 2)
        got = audit[0][f"median_{col}"]
        ranks = [i + 1 for i, v in enumerate(vals) if v == got]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.0001 * n + 1


def test_audit_of_empty_silver_has_one_null_row(spark):
    df = spark.createDataFrame([], "lor int, income int")
    row = layers.audit_table(df).collect()
    assert len(row) == 1 and row[0]["median_lor"] is None


def test_median_of_one_to_four_is_two(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4), (None, None)], "lor int, income int")
    row = layers.audit_table(df).first()
    assert row["median_lor"] == 2 and row["median_income"] == 2


def test_gold_schema_validation_all_present(spark, small):
    out = {r["column_name"]: r for r in layers.gold_schema_validation(spark, small).collect()}
    assert len(out) == 102
    assert all(r["actual_position"] == r["expected_position"] for r in out.values())
    assert all(r["null_count"] == 0 for r in out.values())
    assert out["rev_Mean"]["actual_type"] == "double"
    assert out["missing_adults"]["expected_position"] == 102


def test_silver_plan_has_no_shuffle_and_pushes_null_filters(spark, small):
    plan = layers.silver_rows(spark, small)._jdf.queryExecution().executedPlan().toString()
    # Only a round-robin spread of a scan with too few splits may appear; no keyed shuffle.
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert "PushedFilters: [IsNotNull(" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
