"""Building blocks on small rows built here, including odd ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnwise.contract import ColumnContract, cast_fill
from churnwise.functions.decimal import decimal_text_status, parse_decimal_comma
from churnwise.operators import modeling as M
from churnwise.operators.cleaning import ContractError, dropna_except, fill_constants, flag_missing, project_contract
from churnwise.operators.ranking import global_rank, order_statistics


@pytest.mark.parametrize("text,expected", [
    ("23,5", 23.5), ("-0,25", -0.25), (",5", 0.5), ("7", 7.0), ("1.5", 1.5),
    (" 1,5 ", 1.5), ("\t1,5\n", 1.5), ("1,5E2", 150.0), ("1,234", 1.234),
    ("1.234,5", None), ("abc", None), ("", None), ("N/D", None), ("-", None), ("#VALUE!", None),
    ("n.a.", None), ("1,5d", None), ("1_0", None), (None, None),
])
def test_parse_decimal_comma(spark, text, expected):
    got = spark.createDataFrame([(text,)], "x string").select(parse_decimal_comma("x").alias("v")).first()["v"]
    assert got == expected


def test_parse_nan_and_status(spark):
    df = spark.createDataFrame([("NaN",), (" nan ",), ("1,5",), (None,), ("N/D",)], "x string")
    rows = df.select(parse_decimal_comma("x").alias("v"), decimal_text_status("x").alias("s")).collect()
    assert math.isnan(rows[0]["v"]) and math.isnan(rows[1]["v"])
    assert [r["s"] for r in rows] == ["nan", "nan", "parsed", "null", "unreadable"]


def test_strict_parse_raises(spark):
    df = spark.createDataFrame([("1.234,5",)], "x string")
    with pytest.raises(Exception):
        df.select(parse_decimal_comma("x", strict=True)).collect()


def test_fill_casts_to_column_type():
    assert cast_fill("5.7", "int", "lor") == 5
    assert cast_fill("5.0", "string", "x") == "5.0"
    with pytest.raises(ValueError):
        cast_fill("abc", "int", "lor")


def test_flags_before_fill_and_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (3.0,)], "income double")
    out = fill_constants(flag_missing(df, [("missing_income", "income")]), {"income": 6.0}).collect()
    assert [(r["income"], r["missing_income"]) for r in out] == [(6.0, "Y"), (6.0, "N"), (3.0, "N")]


def test_dropna_except(spark):
    df = spark.createDataFrame([(None, "a", 1.0), (1, "", 2.0), (1, "a", float("nan")), (None, None, 1.0)],
                               "a int, b string, c double")
    assert dropna_except(df, ["a"]).count() == 2  # null a allowed; empty string kept; NaN in c dropped
    assert dropna_except(df, ["a", "b", "c"]).count() == 4


def test_contract_projection_requires_every_column(spark):
    c = ColumnContract.default()
    df = spark.createDataFrame([(1,)], "Customer_ID bigint")
    with pytest.raises(ContractError):
        project_contract(df, c)


def test_global_rank_matches_sort_with_heavy_ties(spark):
    rows = [(i % 3 if i % 2 else 7, i) for i in range(500)]  # half the rows share the key 7
    df = spark.createDataFrame(rows, "k int, id int").repartition(5)
    ranked = global_rank(df, [F.col("k"), F.col("id")], "r", partitions=4, spread=["id"])
    got = [(r["k"], r["id"]) for r in ranked.orderBy("r").collect()]
    assert got == sorted(rows)
    assert sorted(r["r"] for r in ranked.collect()) == list(range(1, 501))


def test_order_statistics_brute_force(spark):
    vals = [(g, float((i * 37) % 101)) for g in ("a", "b") for i in range(203)]
    df = spark.createDataFrame(vals, "g string, v double")
    targets = spark.createDataFrame([("a", 1), ("a", 100), ("b", 203), ("b", 50)], "g string, r long")
    got = {(r["g"], r["r"]): r["v"] for r in order_statistics(df, "g", "v", targets).collect()}
    for g in ("a", "b"):
        s = sorted(v for gg, v in vals if gg == g)
        for (gg, r), v in got.items():
            if gg == g:
                assert v == s[r - 1]


def test_holdout_split_exact_and_partition_independent(spark):
    rows = [(i, f"c{i % 7}", i % 2) for i in range(1001)] + [(5, "c5", 1)] * 20  # repeated lines included
    df = spark.createDataFrame(rows, "id bigint, cat string, y int")
    a = M.holdout_split(df.repartition(3), 67, 0.2)
    b = M.holdout_split(df.repartition(11).orderBy(F.rand(1)), 67, 0.2)
    n_test = math.ceil(0.2 * len(rows))
    assert a.where("is_test").count() == n_test

    def sides(d):
        return sorted((r["id"], r["is_test"]) for r in d.collect())

    assert sides(a) == sides(b)


def test_folds_sizes_differ_by_at_most_one(spark):
    df = spark.createDataFrame([(i,) for i in range(103)], "id int")
    sizes = [r["count"] for r in M.assign_folds(df, 5, 67).groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1 and sum(sizes) == 103


def test_metrics_on_listed_scores(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (1, 0.7), (0, 0.2), (0, 0.6)], "y int, p double")
    m = M.classification_metrics(df, "y", "p").first()
    assert m["rows"] == 5
    assert m["accuracy"] == pytest.approx(0.6)
    assert m["log_loss"] == pytest.approx(0.458923, abs=1e-6)
    assert m["recall"] == pytest.approx(2 / 3)
    c = M.confusion_report(df, "y", "p").first()
    assert (c["tp"], c["fp"], c["tn"], c["fn"]) == (2, 1, 1, 1)
    assert c["f1"] == pytest.approx(2 / 3)


def test_recall_without_positives_is_zero(spark):
    df = spark.createDataFrame([(0, 0.9), (0, 0.1)], "y int, p double")
    assert M.classification_metrics(df, "y", "p").first()["recall"] == 0.0


def test_feature_roles_exclude_label_and_key():
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("Customer_ID", T.StringType()), T.StructField("a", T.StringType()),
                           T.StructField("churn", T.StringType()), T.StructField("n", T.IntegerType()),
                           T.StructField("b", T.BooleanType())])
    roles = M.feature_roles(schema, "churn", "Customer_ID")
    assert roles == [("Customer_ID", "key", None), ("a", "categorical", 1), ("churn", "label", None),
                     ("n", "numeric", 0), ("b", "categorical", 2)]


def test_one_hot_unseen_and_null_encode_as_zeros(spark):
    preset = M.BoostedPreset("t", 2, 0.1, 2)
    train = spark.createDataFrame([("b", 1), ("a", 0), ("b", 1), ("a", 0)], "c string, y int")
    model = M.churn_pipeline(["c"], [], preset, "y").fit(train)
    apply = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "c string")
    vecs = [r["features"].toArray().tolist() for r in model.transform(apply).collect()]
    assert vecs == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]


def test_vocabulary_and_long_encoding(spark):
    df = spark.createDataFrame([(1, "b", "x"), (2, "a", "x"), (3, "b ", None)], "k int, c1 string, c2 string")
    vocab = M.category_vocabulary(df, ["c1", "c2"])
    got = sorted((r["column_name"], r["category"], r["slot"]) for r in vocab.collect())
    assert got == [("c1", "a", 0), ("c1", "b", 1), ("c1", "b ", 2), ("c2", "x", 0)]
    long = M.encode_long(df, vocab, ["c1", "c2"], "k")
    assert sorted((r["k"], r["feature_index"]) for r in long.collect()) == [(1, 1), (1, 3), (2, 0), (2, 3), (3, 2)]


def test_unsupported_settings_are_reported():
    preset = M.BoostedPreset("preset_b", 400, 0.03, 6, num_leaves=31, reg_alpha=0.5, reg_lambda=1.5)
    text = " ".join(preset.unsupported())
    assert "num_leaves" in text and "reg_alpha" in text and "reg_lambda" in text
