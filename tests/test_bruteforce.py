"""Jobs without an exact SQL statement, checked against brute-force computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from churnwise.operators import modeling as M
from churnwise.plans import  sqltext
from churnwise.plans.layers import gold_rows

MONTH = "strftime(file_modified_at AT TIME ZONE 'UTC', '%Y-%m')"


def _within_rank(values: list, got, q: float, tol: float) -> bool:
    """``got`` is a value whose rank among sorted ``values`` is within tol·n of ceil(q·n)."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol * n + 1


def test_lift_table_matches_pandas(spark, small):
    gold = gold_rows(spark, small)
    p = F.least(F.greatest(F.col("eqpdays") / F.lit(1000.0), F.lit(0.0)), F.lit(1.0))
    # A key unique per distinct row, so ties in (probability, key) hold identical labels.
    scored = gold.select(F.xxhash64(*gold.columns).alias("Customer_ID"), "churn", p.alias("probability"))
    got = {r["decile"]: r for r in M.lift_table(scored, "churn", "probability", "Customer_ID").collect()}
    pdf = scored.toPandas().sort_values(["probability", "Customer_ID"], ascending=[False, True]).reset_index()
    n = len(pdf)
    pdf["decile"] = np.ceil(10 * (np.arange(n) + 1) / n).astype(int)
    overall = pdf["churn"].mean()
    total = pdf["churn"].sum()
    running = 0
    for d, grp in pdf.groupby("decile"):
        running += grp["churn"].sum()
        assert got[d]["rows"] == len(grp)
        assert got[d]["churners"] == grp["churn"].sum()
        assert got[d]["cumulative_capture"] == pytest.approx(running / total)
        assert got[d]["lift"] == pytest.approx(grp["churn"].mean() / overall)


def test_holdout_exact_size_at_scale(spark, small):
    split = M.holdout_split(gold_rows(spark, small), 67, 0.2)
    n = split.count()
    assert split.where("is_test").count() == math.ceil(0.2 * n)


def _versions(history):
    return [tuple(r) for r in history.select("version", "income", "numbcars", "is_current").orderBy("version").collect()]
