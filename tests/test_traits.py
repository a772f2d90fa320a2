"""Survival curves and warning patterns against plain loops over the same rows."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import pytest

from churnwise.plans import traits
from churnwise.plans.layers import gold_rows


def test_patterns_equal_plain_counting(spark, tiny):
    columns = ["churn", "months", "area", "eqpdays", "marital", "rev_Mean"]
    gold = gold_rows(spark, tiny).select(*columns)
    rows = [r.asDict() for r in gold.collect()] * 2
    found = traits.warning_patterns(gold.union(gold).repartition(3), ["months", "eqpdays", "rev_Mean"], ["area", "marital"])
    ends = {c: [sorted(r[c] for r in rows)[math.ceil(len(rows) * q / 4) - 1] for q in (1, 2, 3)] for c in ("months", "eqpdays", "rev_Mean")}
    held = defaultdict(list)
    for r in rows:
        mine = [(c, str(1 + sum(r[c] > e for e in ends[c])) if c in ends else r[c]) for c in columns[1:]]
        for pattern in [(t,) for t in mine] + list(itertools.combinations(mine, 2)):
            held[pattern].append(r["churn"])
    rate, overall = {p: sum(c) / len(c) for p, c in held.items()}, sum(r["churn"] for r in rows) / len(rows)
    want = {}
    for pattern, churned in held.items():
        base = max([overall, *(rate[t,] for t in pattern if len(pattern) == 2)])
        if len(churned) * 100 >= len(rows) and rate[pattern] > base:
            want[pattern] = (len(churned), sum(churned), pytest.approx(rate[pattern]), pytest.approx(base), pytest.approx(
                (rate[pattern] - base) / math.sqrt(base * (1 - base) / len(churned))))
    got = {((r[0], r[1]),) + (((r[2], r[3]),) if r[2] else ()): tuple(r)[4:] for r in found.collect()}
    assert got == want and len(want) > 20
    assert traits.warning_patterns(gold.limit(0), ["months"], ["area"]).count() == 0
