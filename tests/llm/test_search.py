"""Searches and fingerprints against plain versions of the same rules, on small tables with odd rows."""

from __future__ import annotations

import math
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest

from churnwise.llm import hard_negatives as negatives
from churnwise.llm import lexical
from churnwise.llm.fingerprints import fingerprint, fingerprints, likeness, with_likeness
from churnwise.llm.search import nearest_vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/new"


def words(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counted = [(key, Counter(words(text))) for key, text, *_ in docs if words(text)]
    total = sum(sum(c.values()) for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    out = []
    for item in sorted({i for i, *_ in items if i is not None}):
        wanted, scores = Counter(t for text in {text for i, text, *_ in items if i == item} for t in words(text)), []
        for key, c in counted:
            m = 75 + 25 * sum(c.values()) * len(counted) // total
            score = sum(n * math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t, n in wanted.items() if t in c)
            if score > 0 and key is not None:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.fixture(scope="module")
def letters():
    random.seed(5)
    some = [f"w{int(random.expovariate(0.05))}" for _ in range(4000)]
    docs = [(i, " ".join(random.choices(some, k=random.choice([1, 5, 40, 41, 300]))), 0) for i in range(400)]
    docs += [(400 + i, docs[7][1], 0) for i in range(40)]  # copies
    docs += [(500, None, 1), (501, "", 1), (502, " .,! ", 1), (None, docs[3][1], 1), (503, "Ärger ärger ÄRGER W1", 1), docs[9],
             (504, "w1 " * 5000, 1)]
    items = [(1, "w1, W2; w3 w1"), (1, "w1, W2; w3 w1"), (2, docs[7][1]), (3, None), (4, "unknown"), (5, "ärger w5"), (None, "w1"),
             (6, " ".join(some[:500]))]
    return docs, items


@pytest.mark.parametrize("limits", [{}, {"BLOCK_DOCS": 50, "HELD_TERMS": 3}, {"QUERY_BYTES": 3000}])
def test_ranked_search_equals_plain_scoring(spark, letters, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical, name, value)
    docs, items = letters
    place = folder()
    lexical.build_index(spark.createDataFrame(docs, "doc_id long, text string, rank int").repartition(3), place)
    found = lexical.search_index(spark, place, spark.createDataFrame(items, "item_id long, text string"), 20)
    assert sorted(tuple(r) for r in found.collect()) == plain_ranking(docs, items, 20)


def test_ranked_search_in_empty_tables(spark, letters):
    place = folder()
    lexical.build_index(spark.createDataFrame([], "doc_id long, text string"), place)
    items = spark.createDataFrame(letters[1], "item_id long, text string")
    assert lexical.search_index(spark, place, items, 20).count() == 0
    assert lexical.search_index(spark, place, items.limit(0), 20).count() == 0


def plain_negatives(rows: list[tuple], anchors: list[tuple]) -> list[tuple]:
    usable = [(i, label, np.floor(np.array(v, float) * 256).astype(int)) for i, label, v in rows
              if None not in (i, label, v) and None not in v and np.isfinite(v).all()]
    chosen = {i: (label, v) for i, label, v in usable if any(i == a[0] for a in anchors)}
    out = []
    for anchor, (label, vector) in chosen.items():
        scores = sorted((-int(v @ vector), i, other) for i, other, v in usable if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            fitting = [(s, i) for s, i, other in scores if other != label and 50 * score >= 100 * s >= 95 * score][:3]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fitting, 1)]
    return sorted(out)


@pytest.mark.parametrize("rows", [4096, 37])
def test_hard_negatives_equal_plain_search(spark, monkeypatch, rows):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", rows)
    monkeypatch.setattr(negatives, "QUERY_ROWS", 9)
    drawn = np.random.default_rng(3)
    table = [(i, int(drawn.integers(4)), (drawn.normal(size=20) * drawn.choice([0.1, 0.3])).tolist()) for i in range(600)]
    table += [(1000 + i, i % 3, table[11][2]) for i in range(60)]  # one vector under several labels
    table += [(2000, None, table[0][2]), (2001, 1, None), (2010, 1, [None] * 20), (2020, 1, [float("nan")] * 20),
              (2030, 1, [float("inf")] * 20), (2040, 2, [0.0] * 20), (2050, 1, [1.0, 2.0]), (2051, 2, [1.0, 1.0]), (2052, 1, [1.0, 1.0]),
              (2060, 9, table[5][2]), (2070, 1, []), (2071, 1, []), (2072, 2, []), (None, 1, table[0][2])]
    anchors = [row for row in table if row[0] is not None and row[0] % 10 == 0]
    schema = "vec_id long, label int, embedding array<double>"
    found = negatives.hard_negatives(spark.createDataFrame(table, schema).repartition(3), spark.createDataFrame(anchors * 2, schema))
    assert sorted(tuple(r) for r in found.collect()) == plain_negatives(table, anchors)
    none = spark.createDataFrame([], schema)
    assert negatives.hard_negatives(none, none).count() == 0


def test_fingerprints_tell_what_texts_share():
    random.seed(8)
    text, other = (" ".join("".join(random.choices("aeinorst", k=random.randint(2, 8))) for _ in range(800)) for _ in range(2))
    of = fingerprint(text)
    half = text[:len(text) // 2] + other[:len(text) // 2]
    assert likeness(of, fingerprint(text)) == 1
    assert 0.3 < likeness(of, fingerprint(half)) < 0.7
    assert likeness(of, fingerprint(other)) < 0.05
    assert likeness(of, fingerprint(text[:100] + "moved " + text[100:])) > 0.9
    assert len(of) == len(fingerprint(text * 50)) == 512
    lines = "the same line again\n" * 200
    assert 0.3 < likeness(fingerprint(lines + text[:4000]), fingerprint(lines + other[:4000])) < 0.7


def test_fingerprints_of_odd_texts(spark):
    rows = [(1, None, ""), (2, "short", "short"), (3, "a" * 500, "a" * 400), (4, "x" * 200_000 + "end", ""), (None, "\U0001F600", "é"),
            (2, "short", "short")]
    named = fingerprints(spark.createDataFrame(rows, "doc_id long, text string, `odd name` string"), {"text": "one", "odd name": "two"})
    found = [tuple(r) for r in with_likeness(named, {"near": ("one", "two")}).select("doc_id", "one", "near").collect()]
    assert [near for _, _, near in found] == [1, 1, pytest.approx(0.9, abs=0.1), 0, 0, 1]
    assert found[0][1] == "" and all(one for _, one, _ in found[1:])
    assert with_likeness(named.limit(0), {"near": ("one", "two")}).count() == 0


def test_blocks_copied_over_tasks_are_not_broadcast(spark, capsys):
    """The copies are many times the size that the tables suggest to the planner."""
    rows = spark.createDataFrame([(i, i % 2, [i / 9, 1.0]) for i in range(9)], "vec_id long, label int, embedding array<double>")
    nearest_vectors(rows, rows, 2).explain()
    negatives.hard_negatives(rows, rows).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin [shard") == 1 and plans.count("SortMergeJoin [row") == 2
    assert "BroadcastHashJoin [shard" not in plans and "BroadcastHashJoin [row" not in plans
