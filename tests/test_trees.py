"""Boosted trees grown level by level, against those that Spark's own trainer grows from the same rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from churnwise.operators import modeling as M
from churnwise.operators.trees import Bins, fit_boosted_trees

PRESET = M.BoostedPreset("made_up", 7, 0.3, 3, min_child_samples=5)


@pytest.fixture(scope="module")
def encoded(spark):
    """Made-up rows: two text columns, one of them often null, and a number that may be 0 or negative."""
    random = np.random.default_rng(5)
    rows = [(str(a), None if b > 3 else str(b), float(n), int(random.random() < 0.2 + 0.1 * a + 0.1 * (n > 0) * (b == 2)))
            for a, b, n in zip(random.integers(0, 5, 900), random.integers(0, 6, 900), random.integers(-2, 4, 900), strict=True)]
    df = spark.createDataFrame(rows, "a string, b string, n double, y int").repartition(3)
    pipeline = M.churn_pipeline(["a", "b"], ["n"], PRESET, "y", passthrough=True)
    return pipeline, *M.encode(pipeline, df)


def _probabilities(model, vectors):
    rows = model.transform(vectors).select(vector_to_array("features"), vector_to_array("probability")[1])
    return np.array(sorted([*r[0], r[1]] for r in rows.collect()))


def test_without_sampling_trees_are_those_of_spark(spark, encoded):
    pipeline, encoders, vectors = encoded
    mine, sparks = M.fit_trees(pipeline, encoders, vectors), pipeline.getStages()[-1].fit(vectors)
    assert mine.getNumTrees == sparks.getNumTrees == 7 and mine.treeWeights == sparks.treeWeights
    assert mine.totalNumNodes == sparks.totalNumNodes
    assert _probabilities(mine, vectors) == pytest.approx(_probabilities(sparks, vectors))
    assert mine.featureImportances.toArray() == pytest.approx(sparks.featureImportances.toArray())


def test_a_level_takes_one_job_without_a_shuffle(spark, encoded):
    """A tree of three levels adds three jobs of one stage each, and none that moves rows."""
    pipeline, _, vectors = encoded
    tracker, stages = spark.sparkContext.statusTracker(), []
    for trees in (1, 2):
        spark.sparkContext.setJobGroup(f"trees-{trees}", "")
        fit_boosted_trees(pipeline.getStages()[-1].copy().setMaxIter(trees), vectors, [1, 5, 4])
        stages.append(sum(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(f"trees-{trees}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages[1] - stages[0] == 3


def test_unusable_rows_are_refused(spark, encoded):
    pipeline, encoders, vectors = encoded
    with pytest.raises(ValueError, match="no rows"):
        M.fit_trees(pipeline, encoders, vectors.where("y > 1"))
    with pytest.raises(Exception, match="labels must be 0 or 1"):
        M.fit_trees(pipeline, encoders, vectors.withColumn("y", F.lit(2)))


def test_columns_of_few_values_share_a_code():
    """Twenty columns of two categories take four numbers a row, from which each column can be read."""
    bins = Bins([np.array([0.5])] * 40, np.repeat(np.arange(20), 2))
    assert bins.sizes == [729, 729, 729, 9]
    places = np.random.default_rng(3).integers(0, 3, (20, 50))
    codes = [sum(places[c] * bins.worth[c] for c in np.flatnonzero(bins.code == code)) for code in range(4)]
    for column in range(20):
        assert (bins.digits(column)[codes[bins.code[column]]] == places[column]).all()
