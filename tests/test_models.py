"""Boosted-tree pipeline on gold rows with planted labels.

The labels are made up for the test: a simple rule with a tenth of the labels
flipped, so a working model reaches about 0.9 accuracy and a broken one does not.
"""

from __future__ import annotations

import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from churnwise import schema
from churnwise.operators import modeling as M
from churnwise.operators.cleaning import silver_table
from churnwise.plans.layers import gold_rows
from churnwise.plans.modeling import (
    Fitted,
    batch_score_subscribers,
    churn_model_training,
    feature_importances,
    feature_schema,
    kfold_model_evaluation,
    model_decay_by_month,
    retention_precision,
    score_distribution,
)
from churnwise.sources import extracts

TREES = 20
PRESET = M.BoostedPreset("preset_a", TREES, 0.1, 4, subsample=0.8, colsample_bytree=0.7, random_state=67)


def _planted(spark, data_dir):
    gold = gold_rows(spark, data_dir)
    flip = (F.abs(F.col("eqpdays")) % 10) == 0
    y_cat = (F.col("crclscod").isin("A", "AA", "B") != flip).cast("int")
    y_num = ((F.col("rev_Mean") > 60) != flip).cast("int")
    return gold.withColumn("y_cat", y_cat).withColumn("y_num", y_num)


def _fit_score(df, label, passthrough):
    numeric, categorical = M.split_features(df.drop("churn", "y_cat", "y_num").schema, label, schema.KEY_COLUMN)
    split = M.holdout_split(df, 67, 0.2)
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    model = M.fit(M.churn_pipeline(categorical, numeric, PRESET, label, passthrough), train)
    scored = M.score(model, test, [label, schema.KEY_COLUMN])
    return model, test, M.classification_metrics(scored, label, "probability", "prediction").first()


def test_categorical_rule_is_learned(spark, small):
    df = _planted(spark, small)
    _, _, m = _fit_score(df, "y_cat", passthrough=False)
    assert m["accuracy"] > 0.8


def test_numeric_columns_reach_the_model_only_when_passed_through(spark, small):
    df = _planted(spark, small)
    _, _, without = _fit_score(df, "y_num", passthrough=False)
    _, _, with_numeric = _fit_score(df, "y_num", passthrough=True)
    assert with_numeric["accuracy"] > 0.8
    assert with_numeric["accuracy"] > without["accuracy"] + 0.1


def test_saved_model_scores_identically(spark, small):
    df = _planted(spark, small)
    model, test, _ = _fit_score(df, "y_cat", passthrough=False)
    registry = M.ModelRegistry(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "dev")
    registry.register("m", model, feature_schema(gold_rows(spark, small)), M.T.StructType([]), {"n": TREES})
    loaded, inputs, _ = registry.load("m")
    assert len(inputs.fields) == 100
    a = M.score(model, test, [schema.KEY_COLUMN]).orderBy(schema.KEY_COLUMN, "probability").collect()
    b = M.score(loaded, test, [schema.KEY_COLUMN]).orderBy(schema.KEY_COLUMN, "probability").collect()
    assert a == b


def _presets(spark, trees):
    rows = [("preset_a", trees, 0.1, 4), ("preset_b", trees + 1, 0.03, 6)]
    return spark.createDataFrame(rows, "model_type string, n_estimators int, learning_rate double, max_depth int")


def test_presets_are_fitted_in_full_and_fitted_once(spark, tiny, monkeypatch):
    runs = {r["model_type"]: r for r in churn_model_training(spark, tiny, _presets(spark, 3)).collect()}
    assert {name: r["n_estimators"] for name, r in runs.items()} == {"preset_a": 3, "preset_b": 4}
    monkeypatch.setattr(M, "fit", lambda *_: pytest.fail("a stored model was fitted again"))
    scores = batch_score_subscribers(spark, tiny, _presets(spark, 3))
    assert scores.count() > 0


def test_listed_presets_keep_their_size(spark, small):
    presets = M.read_presets(extracts.model_presets(spark, small))
    assert {name: p.classifier("churn").getMaxIter() for name, p in presets.items()} == {"preset_a": 600, "preset_b": 400}


@pytest.mark.parametrize("partitions", [1, 7])
def test_rows_are_dealt_exactly_and_repeatably(spark, partitions):
    """One line makes up half of the rows and lies across the cut."""
    rows = [(1, None)] * 50 + [(i, f"x{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(partitions)
    split = M.holdout_split(df)
    assert split.where("is_test").count() == 20 and sorted(split.drop("is_test").collect(), key=str) == sorted(df.collect(), key=str)
    assert sorted(split.collect(), key=str) == sorted(M.holdout_split(df.repartition(3)).collect(), key=str)
    folds = {r["fold"]: r["count"] for r in M.assign_folds(df.limit(98), 5).groupBy("fold").count().collect()}
    assert sorted(folds.values()) == [19, 19, 20, 20, 20]


def test_retention_precision_counts_the_latest_known_outcome(spark):
    """Made-up scores: account 1 is listed and left, 2 is listed and stayed after a correction, 3 is unknown."""
    scores = spark.createDataFrame([(1, "f", 0.9), (1, "f", 0.2), (2, "f", 0.8), (3, "f", 0.7), (4, "f", 0.1)],
                                   "Customer_ID long, source_file string, churn_probability double")
    outcomes = spark.createDataFrame(
        [(1, "f", 1, 1), (2, "f", 1, 1), (2, "f", 0, 2), (2, "f", None, 3), (4, "f", 1, 1), (9, "f", 1, 1)],
        "Customer_ID long, source_file string, churned int, reported_at int")
    row = retention_precision(scores, outcomes).first()
    assert row[1:] == (4, 3, 2, 3, 1, 1, 0.5, 0.5)


def test_score_distribution_has_every_bin(spark):
    scores = spark.createDataFrame([("a", 0.05), ("a", 1.0), ("b", 0.05)], "source_file string, churn_probability double")
    files = spark.sql("SELECT 'a' AS source_file, timestamp'2025-01-02' AS file_modified_at "
                      "UNION ALL SELECT 'b', timestamp'2025-02-02'")
    rows = score_distribution(scores, files).orderBy("delivery_month", "bin").collect()
    assert len(rows) == 20 and [r["rows"] for r in rows if r["rows"]] == [1, 1, 1]
    assert rows[0]["psi"] == 0 and rows[10]["share_change"] == 0.5 and rows[10]["psi"] > 0


def test_importances_add_up_and_find_the_planted_column(spark, small):
    df = _planted(spark, small)
    numeric, categorical = M.split_features(df.drop("churn", "y_cat", "y_num").schema, "y_cat", schema.KEY_COLUMN)
    preset = replace(PRESET, n_estimators=2, colsample_bytree=1.0)
    model = M.fit(M.churn_pipeline(categorical, numeric, preset, "y_cat"), df)
    rows = feature_importances(Fitted(model, preset, numeric, categorical, False))
    assert sum(r[2] for r in rows) == pytest.approx(1)
    assert sorted(r[4] for r in rows) == list(range(1, len(rows) + 1))
    assert next(r for r in rows if r[4] == 1)[0] == "crclscod"
    assert all(r[3] == pytest.approx(sum(o[2] for o in rows if o[0] == r[0])) for r in rows)


def test_decay_covers_each_later_month_without_training_accounts(spark, small):
    got = {r["delivery_month"]: r for r in model_decay_by_month(spark, small, _presets(spark, 3)).collect()}
    contract = extracts.contract(spark, small)
    rows = silver_table(extracts.churn_extract(spark, small), contract, extra=("file_modified_at",)) \
        .select("Customer_ID", F.date_format("file_modified_at", "yyyy-MM").alias("month")).collect()
    start = min(r["month"] for r in rows)
    number = {r["month"]: (int(r["month"][:4]) - int(start[:4])) * 12 + int(r["month"][5:]) - int(start[5:]) for r in rows}
    known = {r["Customer_ID"] for r in rows if number[r["month"]] < 6}
    want = [r["month"] for r in rows if number[r["month"]] >= 6 and r["Customer_ID"] not in known]
    assert {month: r["rows"] for month, r in got.items()} == {month: want.count(month) for month in set(want)}
    assert all(r["months_after"] == number[month] - 5 for month, r in got.items())


def test_folds_are_scored_by_full_models_of_the_others(spark, tiny):
    presets = extracts.model_presets(spark, tiny).withColumn("n_estimators", F.lit(3))
    rows = {r["fold"]: r for r in kfold_model_evaluation(spark, tiny, presets=presets).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5]
    sizes = [rows[k]["rows"] for k in range(1, 6)]
    assert rows[0]["rows"] == sum(sizes) == gold_rows(spark, tiny).count() and max(sizes) - min(sizes) <= 1
    for metric in ("accuracy", "log_loss", "recall"):
        assert rows[0][metric] == pytest.approx(sum(rows[k][metric] for k in range(1, 6)) / 5)
