"""Contributions to churn scores against the definition: every order of switching, every training row."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from churnwise.operators import modeling as M
from churnwise.plans.reasons import retention_list_reasons, score_reasons
from churnwise.sources import extracts


def test_contributions_equal_the_average_over_all_orders(spark):
    """Made-up rows of three columns; the subscriber's value 'new' is in no training row."""
    columns, rows = ["a", "b", "c"], [(i, "xyz"[i % 3], "pq"[i // 3 % 2], "uvw"[i * i % 7 % 3], int(i % 3 == 0 or i * i % 7 % 3 == 1 and i % 2)) for i in range(40)]
    train = spark.createDataFrame(rows, "id long, a string, b string, c string, churn int")
    model = M.fit(M.churn_pipeline(columns, [], M.BoostedPreset("made_up", 4, 0.3, 3), "churn"), train)
    asked = [("x", "p", "v"), ("z", "new", "u"), ("y", "q", "w")]
    mixtures = sorted(set(itertools.product(["x", "y", "z"], ["p", "q", "new"], ["u", "v", "w"])))
    scored = M.score(model, spark.createDataFrame(mixtures, "a string, b string, c string"), columns).collect()
    odds = {(r["a"], r["b"], r["c"]): math.log(r["probability"] / (1 - r["probability"])) for r in scored}
    found = score_reasons(spark.createDataFrame(asked, "a string, b string, c string").withColumn("who", F.concat(*columns)),
                          train, model, columns).collect()
    assert len(found) == 9
    for mine in asked:
        want = [0.0] * 3
        for (_, *theirs, _), order in itertools.product(rows, itertools.permutations(range(3))):
            now = list(theirs)
            for j in order:
                before = odds[tuple(now)]
                now[j] = mine[j]
                want[j] += (odds[tuple(now)] - before) / len(rows) / 6
        got = {r["column_name"]: r for r in found if r["who"] == "".join(mine)}
        for j, column in enumerate(columns):
            assert got[column]["value"] == mine[j] and got[column]["contribution"] == pytest.approx(want[j], abs=1e-9)
        assert [r["rank"] for r in sorted(got.values(), key=lambda r: -r["contribution"])] == [1, 2, 3]


def test_lists_name_every_trait_once(spark, small):
    presets = extracts.model_presets(spark, small).withColumn("n_estimators", F.lit(3))
    rows = retention_list_reasons(spark, small, presets)
    groups = rows.groupBy("source_file", "Customer_ID").agg(F.count("*").alias("n"), F.sum("rank").alias("ranks")).collect()
    assert groups and all((r["n"], r["ranks"]) == (23, 276) for r in groups)
