"""Why a subscriber is on a retention list: how much each trait raised the churn score.

A trait's share is its Shapley value: the change in the score's log-odds when the trait
switches from a training row's value to the subscriber's, averaged over all orders of
switching the columns and over all training rows.

Trees make this exact and cheap. A leaf asks for values of a few columns only, so all
that matters of a training row is which of the leaf's columns it satisfies. One pass
counts these patterns for every leaf; a subscriber's shares then follow from the counts
and the patterns that the subscriber makes, without meeting any training row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schema
from churnwise.operators import modeling as M
from churnwise.operators.cleaning import scoring_table
from churnwise.plans.modeling import PRESET_A, Workspace
from churnwise.sources import extracts
from churnwise.workspace import fresh_folder, stored

LISTED_ABOVE = 0.5
ROWS_AT_ONCE = 64


@dataclass
class Leaves:
    """All leaves of a boosted model over one-hot columns, as conditions on the columns' values.

    Leaf i asks for values of the columns ``columns[i]``; value v of the j-th of them
    is allowed if ``allowed[starts[i, j] + v]``. Unused places allow everything.
    """

    categories: dict[str, list[str]]
    columns: np.ndarray
    starts: np.ndarray
    allowed: np.ndarray
    values: np.ndarray  # what a leaf adds to the log-odds

    def patterns(self, batch: pa.RecordBatch) -> np.ndarray:
        """For each row and leaf a number whose bits tell which of the leaf's columns the row satisfies."""
        codes = np.stack([pc.index_in(batch[c], value_set=pa.array(known, pa.string())).fill_null(len(known))
                          .to_numpy(zero_copy_only=False) for c, known in self.categories.items()], axis=1)
        found = np.zeros((batch.num_rows, len(self.values)), np.int64)
        for j in range(self.columns.shape[1]):
            found |= self.allowed[self.starts[:, j] + codes[:, self.columns[:, j]]].astype(np.int64) << j
        return found


def read_leaves(spark: SparkSession, model: PipelineModel, categorical: list[str]) -> Leaves:
    """The leaves of a fitted model without numeric columns."""
    categories = {c: list(known) for c, known in zip(categorical, model.stages[0].labelsArray, strict=True)}
    slots = [(c, v) for c, known in enumerate(categories.values()) for v in range(len(known))]
    trees, folder = model.stages[-1], fresh_folder(spark, "trees")
    trees.write().save(folder)
    nodes = {(r["treeID"], r["id"]): r for r in spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").collect()}
    leaves: list[tuple[dict[int, np.ndarray], float]] = []
    for tree, weight in enumerate(trees.treeWeights):
        open_ = [(0, {})]
        while open_:
            node, asked = open_.pop()
            r = nodes[tree, node]
            if r["leftChild"] < 0:
                leaves.append((asked, 2 * weight * r["prediction"]))  # the log-odds are twice the sum of the trees
                continue
            column, value = slots[r["split"]["featureIndex"]]
            ends, several = r["split"]["leftCategoriesOrThreshold"], r["split"]["numCategories"]
            without, with_ = ((x in ends) if several > 0 else x <= ends[0] for x in (0.0, 1.0))
            left = np.full(len(categories[categorical[column]]) + 1, without)  # the last place is for unseen values
            left[value] = with_
            before = asked.get(column, True)
            open_ += [(r["leftChild"], asked | {column: left & before}), (r["rightChild"], asked | {column: ~left & before})]
    width = max((len(asked) for asked, _ in leaves), default=0)
    anything = np.ones(max(map(len, categories.values())) + 1, bool)
    columns, starts, allowed, end = np.zeros((len(leaves), width), np.int64), np.zeros((len(leaves), width), np.int64), [anything], len(anything)
    for i, (asked, _) in enumerate(leaves):
        for j, (column, values) in enumerate(asked.items()):
            columns[i, j], starts[i, j] = column, end
            allowed.append(values)
            end += len(values)
    return Leaves(categories, columns, starts, np.concatenate(allowed), np.array([value for _, value in leaves]))


def switching_shares(width: int) -> np.ndarray:
    """Shapley values of a leaf's columns for every pattern of a subscriber and of a training row."""
    shares = np.zeros((1 << width, 1 << width, width))
    for mine in range(1 << width):
        for theirs in range(1 << width):
            gained, lost = (mine & ~theirs).bit_count(), (theirs & ~mine).bit_count()
            if (mine | theirs) != (1 << width) - 1 or not gained + lost:
                continue  # no mixture of the two rows reaches the leaf, or all do
            for j in range(width):
                if (mine ^ theirs) >> j & 1:
                    share = factorial(gained) * factorial(lost) / factorial(gained + lost)
                    shares[mine, theirs, j] = share / gained if mine >> j & 1 else -share / lost
    return shares


def _count(batches: Iterable[pa.RecordBatch], leaves) -> Iterator[pa.RecordBatch]:
    size = 1 << leaves.value.columns.shape[1]
    counts, first = np.zeros(len(leaves.value.values) * size, np.int64), np.arange(len(leaves.value.values)) * size
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            found = leaves.value.patterns(batch.slice(start, ROWS_AT_ONCE)) + first
            counts += np.bincount(found.ravel(), minlength=len(counts))
    there = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(counts[there])], names=["place", "n"])


def _explain(batches: Iterable[pa.RecordBatch], leaves, gains) -> Iterator[pa.RecordBatch]:
    columns, each = leaves.value.columns, np.arange(len(leaves.value.values))
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            shares = [np.bincount(columns.ravel(), gains.value[each, found].ravel(), minlength=len(leaves.value.categories))
                      for found in leaves.value.patterns(part)]
            ranks = [(np.argsort(np.argsort(-s, kind="stable")) + 1).tolist() for s in shares]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array([s.tolist() for s in shares], pa.list_(pa.float64())), pa.array(ranks, pa.list_(pa.int32()))],
                names=[*part.schema.names, "contributions", "ranks"])


def score_reasons(listed: DataFrame, train: DataFrame, model: PipelineModel, categorical: list[str]) -> DataFrame:
    """The listed rows, one for each categorical column, with its value, its contribution to the log-odds and its rank.

    Contributions of a row add up to its log-odds less the mean log-odds of the training rows.
    """
    spark = listed.sparkSession
    leaves = read_leaves(spark, model, categorical)
    shared, width = spark.sparkContext.broadcast(leaves), leaves.columns.shape[1]
    found = train.select(*categorical).mapInArrow(partial(_count, leaves=shared), "place long, n long") \
        .groupBy("place").agg(F.sum("n").alias("n")).toArrow()  # as many rows as the leaves have patterns
    counts = np.zeros(len(leaves.values) << width)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape(len(leaves.values), 1 << width)
    shares = np.einsum("lb,mbj->lmj", counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), switching_shares(width), optimize=True)
    gains = spark.sparkContext.broadcast(shares * leaves.values[:, None, None])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in listed.schema.fields)
    explained = listed.mapInArrow(partial(_explain, leaves=shared, gains=gains), f"{fields}, contributions array<double>, ranks array<int>")
    one_each = F.arrays_zip(F.array(*map(F.lit, categorical)).alias("column_name"), F.array(*categorical).alias("value"),
                            F.col("contributions").alias("contribution"), F.col("ranks").alias("rank"))
    return explained.select(*[c for c in listed.columns if c not in categorical], F.inline(one_each).alias(
        "column_name", "value", "contribution", "rank"))


def retention_list_reasons(spark: SparkSession, data_dir: str, presets: DataFrame | None = None) -> DataFrame:
    """For each account on a scoring file's retention list, what each of its traits added to the churn score."""
    ws = Workspace.prepare(spark, data_dir, presets=presets)
    fitted = ws.fitted(PRESET_A)
    cleaned = scoring_table(extracts.scoring_extract(spark, data_dir), extracts.contract(spark, data_dir), extra=(schema.SOURCE_FILE_COLUMN,))
    by = [schema.SOURCE_FILE_COLUMN, schema.KEY_COLUMN]
    scores = M.score(fitted.model, cleaned.where(F.col(schema.KEY_COLUMN) != schema.PLACEHOLDER_ACCOUNT), [*by, *fitted.categorical])
    highest = scores.groupBy(*by).agg(F.max(F.struct("probability", *fitted.categorical)).alias("row")) \
        .where(F.col("row.probability") > LISTED_ABOVE)
    listed = highest.select(*by, F.col("row.probability").alias("churn_probability"), *[f"row.{c}" for c in fitted.categorical])
    return score_reasons(stored(listed, "retention-lists"), ws.train, fitted.model, fitted.categorical)
