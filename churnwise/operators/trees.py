"""Gradient-boosted trees over one-hot features, one Spark job for each level of a tree.

The trees are those of Spark's ``GBTClassifier`` and follow its settings: the first
tree is fitted to the labels as -1 and 1, each later one to the gradients of the
logistic loss, and a split is the one that reduces the variance most. What differs is
how rows are kept. A column with hundreds of categories is one small number a row, not
hundreds of features; columns of few values share one number, so that they are counted
together, and each task keeps its rows as one array. A level counts only the smaller child
of each split node; the other is what remains of the parent. The driver
sees counts and sums per feature value, whose size does not depend on the rows.

The result is an ordinary ``GBTClassificationModel``, made in Spark's storage format.
"""

from __future__ import annotations

import json
import math
import operator
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.workspace import ensure_checkpoint_dir, fresh_folder

TREES_A_REFRESH = 5  # after which the rows' sums over all trees are stored again
REFRESHES_A_CHECKPOINT = 10
MOST_VALUES_A_CODE = 1024  # of columns that share a number; their counts fit in a core's cache
MOST_DIRECT_RESULTS = 64  # tasks whose counts the driver adds up itself
NO_GAIN = 1e-12
NODE_FIELDS = ("treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
               "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
               "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>")


# --- features as bins ------------------------------------------------------------------
@dataclass
class Bins:
    """Where each feature's values lie in one common numbering, and how rows are written as codes.

    Bin ``starts[f] + i`` holds the values of feature f above its i-th threshold only.
    ``columns[f]`` is the column that the feature belongs to; at most one feature of a
    column differs from zero in a row. So a column has one place a row: 0 if all its
    features are zero, or else one more than the feature's number in the column; for a
    column of one feature it is that feature's bin. Code ``code[c]`` of a row holds the
    place in column c as its digit of worth ``worth[c]``.
    """

    thresholds: list[np.ndarray]
    columns: np.ndarray
    starts: np.ndarray = field(init=False)
    zeros: np.ndarray = field(init=False)
    first: np.ndarray = field(init=False)  # feature of each column
    alone: np.ndarray = field(init=False)  # whether a column has one feature
    places: np.ndarray = field(init=False)  # of each column
    code: np.ndarray = field(init=False)
    worth: np.ndarray = field(init=False)
    sizes: list[int] = field(init=False)  # of each code

    def __post_init__(self):
        self.starts = np.cumsum([0] + [len(t) + 1 for t in self.thresholds])
        self.zeros = self.starts[:-1] + [np.searchsorted(t, 0.0) for t in self.thresholds]
        _, self.first, features = np.unique(self.columns, return_index=True, return_counts=True)
        self.alone = features == 1
        self.places = np.where(self.alone, np.diff(self.starts)[self.first], features + 1)
        self.code, self.worth, self.sizes = np.zeros_like(self.places), np.ones_like(self.places), []
        for column in np.argsort(-self.places, kind="stable"):
            places = int(self.places[column])
            code = next((i for i, size in enumerate(self.sizes) if size * places <= MOST_VALUES_A_CODE), len(self.sizes))
            if code == len(self.sizes):
                self.sizes.append(1)
            self.code[column], self.worth[column] = code, self.sizes[code]
            self.sizes[code] *= places

    @property
    def size(self) -> int:
        return int(self.starts[-1])

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type(max(self.sizes) - 1)

    def place(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The places that nonzero values of features give their columns."""
        columns = self.columns[features]
        places = np.where(values > 0.5, features - self.first[columns] + 1, 0)
        for column in np.flatnonzero(self.alone):
            mine = columns == column
            places[mine] = np.searchsorted(self.thresholds[self.first[column]], values[mine])
        return places

    def of_column(self, column: int) -> np.ndarray:
        """The bin that each place of a column stands for; ``size`` where all its features are zero."""
        first, places = self.first[column], self.places[column]
        if self.alone[column]:
            return self.starts[first] + np.arange(places)
        return np.append(self.size, self.starts[first:first + places - 1] + 1)

    def digits(self, column: int) -> np.ndarray:
        """The place in a column that each value of its code holds."""
        return np.arange(self.sizes[self.code[column]]) // self.worth[column] % self.places[column]


def find_bins(vectors: DataFrame, features: str, widths: list[int], most: int) -> Bins:
    """Up to ``most`` bins for each column of one feature, by quantiles; two for each one-hot feature."""
    columns = np.repeat(np.arange(len(widths)), widths)
    thresholds = [np.array([0.5])] * len(columns)
    numeric = [int(f) for f in np.flatnonzero(np.asarray(widths)[columns] == 1)]
    if numeric:
        vector = F.unwrap_udt(features)
        places = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1))
        cells = vectors.select(F.explode(F.arrays_zip(places.alias("f"), vector["values"].alias("v"))).alias("c")).select("c.*")
        shares = [i / (most - 1) for i in range(most - 1)]
        found = cells.where(F.col("f").isin(numeric) & (F.col("v") != 0)).groupBy("f").agg(F.percentile_approx("v", shares).alias("ends"))
        for f in numeric:
            thresholds[f] = np.empty(0)
        for row in found.collect():
            ends = np.unique([0.0, *row["ends"]])
            thresholds[row["f"]] = (ends[:-1] + ends[1:]) / 2
    return Bins(thresholds, columns)


@dataclass
class Rows:
    """The training rows of one task."""

    part: int
    codes: np.ndarray  # a line for each code, so that a split reads one of them
    signs: np.ndarray  # -1 or 1
    sums: np.ndarray  # over the trees so far


def _bin_rows(batches: Iterable[pa.RecordBatch], bins: Bins) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors, labels = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False)
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("labels must be 0 or 1")
        values = vectors.field("values")
        ends = values.offsets.to_numpy()
        lengths = np.diff(ends)
        features = np.arange(ends[0], ends[-1]) - np.repeat(ends[:-1], lengths)
        indices = vectors.field("indices")
        sparse = indices.is_valid().to_numpy(zero_copy_only=False)
        features[np.repeat(sparse, lengths)] = indices.flatten().to_numpy()
        placed = np.zeros((len(bins.places), len(labels)), int)
        placed[bins.alone] = (bins.zeros - bins.starts[:-1])[bins.first[bins.alone], None]
        cells = values.flatten().to_numpy()
        there = cells != 0
        features = features[there]
        placed[bins.columns[features], np.repeat(np.arange(len(labels)), lengths)[there]] = bins.place(features, cells[there])
        codes = np.zeros((len(bins.sizes), len(labels)), int)
        for code, worth, line in zip(bins.code, bins.worth, placed, strict=True):
            codes[code] += worth * line
        yield pa.RecordBatch.from_arrays([pa.array([codes.astype(bins.code_type).tobytes()], pa.binary()),
                                          pa.array([(2 * labels - 1).astype(np.int8).tobytes()], pa.binary())], names=["codes", "signs"])


def _join_rows(part: int, pieces: Iterable, bins: Bins) -> Iterator[Rows]:
    pieces = [(np.frombuffer(p["codes"], bins.code_type).reshape(len(bins.sizes), -1),
               np.frombuffer(p["signs"], np.int8)) for p in pieces]
    if pieces:
        signs = np.concatenate([s for _, s in pieces])
        yield Rows(part, np.concatenate([c for c, _ in pieces], axis=1), signs, np.zeros(len(signs)))


# --- trees -----------------------------------------------------------------------------
@dataclass
class Tree:
    """Nodes in the order of their making; the right child follows the left one."""

    number: int
    weight: float
    code: list[int] = field(default_factory=list)
    right: list[np.ndarray | None] = field(default_factory=list)  # whether rows go right, for each value of the code
    left: list[int] = field(default_factory=list)  # 0 for a leaf
    count: list[float] = field(default_factory=list)
    total: list[float] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)
    split: list[tuple[int, float]] = field(default_factory=list)  # feature and threshold

    def add(self, count: float, total: float) -> int:
        for values, value in ((self.code, 0), (self.right, None), (self.left, 0), (self.count, count), (self.total, total),
                              (self.gain, -1.0), (self.split, (-1, 0.0))):
            values.append(value)
        return len(self.left) - 1

    def parted(self, codes: np.ndarray, rows: np.ndarray, wanted: list[int]) -> list[np.ndarray]:
        """Those of the given rows that come to each wanted node."""
        needed = np.zeros(len(self.left), bool)
        needed[wanted] = True
        for node in reversed(range(len(self.left))):
            if self.left[node]:
                needed[node] |= needed[self.left[node]] | needed[self.left[node] + 1]
        at = {0: rows}
        for node, left in enumerate(self.left):
            if left and needed[node]:
                right = self.right[node][codes[self.code[node]][at[node]]]
                at |= {child: at[node][side] for child, side in ((left, ~right), (left + 1, right)) if needed[child]}
        return [at[node] for node in wanted]

    def add_to(self, sums: np.ndarray, codes: np.ndarray) -> None:
        """Add the tree's weighted predictions for rows to their sums."""
        leaves = [node for node, left in enumerate(self.left) if not left]
        for step, rows in zip(self.weight * self.predictions()[leaves], self.parted(codes, np.arange(len(sums)), leaves), strict=True):
            sums[rows] += step

    def predictions(self) -> np.ndarray:
        return np.array(self.total) / np.maximum(self.count, 1)


def _add_trees(rows: Rows, trees: list[Tree]) -> Rows:
    sums = rows.sums.copy()
    for tree in trees:
        tree.add_to(sums, rows.codes)
    return replace(rows, sums=sums)


def _count(rows: Rows, trees: list[Tree], tree: Tree, wanted: list[int], bins: Bins, share: float, seed: int) -> np.ndarray:
    """Rows and sum of what the tree is fitted to, for each wanted node and bin; the last place is for all its rows."""
    drawn = np.arange(len(rows.signs))
    if share < 1:
        drawn = np.flatnonzero(np.random.default_rng([seed, tree.number, rows.part]).random(len(drawn), np.float32) < share)
    parts = tree.parted(rows.codes, drawn, wanted)
    mine = np.concatenate(parts)
    codes, signs, sums = rows.codes[:, mine], rows.signs[mine].astype(float), rows.sums[mine]
    if tree.number:
        for earlier in trees:
            earlier.add_to(sums, codes)
        with np.errstate(over="ignore"):
            signs = 4 * signs / (1 + np.exp(2 * signs * sums))
    ends = np.cumsum([0] + [len(part) for part in parts])
    nodes = [slice(*pair) for pair in zip(ends[:-1], ends[1:], strict=True)]
    counted = [np.array([[np.bincount(code[node], minlength=size) for node in nodes],
                         [np.bincount(code[node], signs[node], size) for node in nodes]]) for code, size in zip(codes, bins.sizes, strict=True)]
    found = np.zeros((2, len(wanted), bins.size + 1))
    for column, places in enumerate(bins.places):
        of_code = counted[bins.code[column]]
        found[:, :, bins.of_column(column)] = of_code.reshape(2, len(wanted), -1, places, bins.worth[column]).sum(axis=(2, 4))
    found[:, :, -1] = counted[0].sum(axis=2)
    return found


def _split(tree: Tree, node: int, found: np.ndarray, bins: Bins, offered: np.ndarray, least: int) -> bool:
    """Give a node its best split among the offered features, if any reduces the variance."""
    found = found.copy()
    (n, total), values = found[:, -1], found[:, :-1]
    values[:, bins.zeros] = 0
    values[:, bins.zeros] = found[:, -1:] - np.add.reduceat(values, bins.starts[:-1], axis=1)
    running = np.cumsum(values, axis=1)
    before = np.concatenate([np.zeros((2, 1)), running], axis=1)[:, bins.starts[:-1]]
    of_bin = np.repeat(np.arange(len(bins.columns)), np.diff(bins.starts))
    n_left, left = np.round(running[0] - before[0, of_bin]), running[1] - before[1, of_bin]
    n_right, right = n - n_left, total - left
    possible = offered[of_bin] & (n_left >= max(least, 1)) & (n_right >= max(least, 1))
    possible[bins.starts[1:] - 1] = False
    if not possible.any():
        return False
    gains = np.full(len(possible), -np.inf)
    at = np.flatnonzero(possible)
    gains[at] = (left[at] ** 2 / n_left[at] + right[at] ** 2 / n_right[at] - total ** 2 / n) / n
    best = int(np.argmax(gains))
    if gains[best] <= NO_GAIN:
        return False
    feature = int(of_bin[best])
    column = int(bins.columns[feature])
    above = (bins.of_column(column) > best) & (bins.of_column(column) < bins.starts[feature + 1])
    tree.code[node], tree.right[node] = int(bins.code[column]), above[bins.digits(column)]
    tree.gain[node] = float(gains[best])
    tree.split[node] = feature, float(bins.thresholds[feature][best - bins.starts[feature]])
    tree.left[node] = tree.add(float(n_left[best]), float(left[best]))
    tree.add(float(n_right[best]), float(right[best]))
    return True


def _grow(rows: RDD, trees: list[Tree], tree: Tree, bins: Bins, trainer: GBTClassifier) -> None:
    """Grow one tree level by level; ``trees`` are those that the rows' sums do not hold yet."""
    random = np.random.default_rng([trainer.getSeed(), tree.number])
    n_offered = math.ceil(float(trainer.getFeatureSubsetStrategy()) * len(bins.columns))
    depth = 1 if rows.getNumPartitions() <= MOST_DIRECT_RESULTS else 2

    def count(wanted: list[int]) -> np.ndarray:
        counted = rows.map(partial(_count, trees=trees, tree=tree, wanted=wanted, bins=bins,
                                   share=trainer.getSubsamplingRate(), seed=trainer.getSeed()))
        return counted.treeReduce(operator.add, depth)

    tree.add(0.0, 0.0)
    found = {0: count([0])[:, 0]}
    tree.count[0], tree.total[0] = map(float, found[0][:, -1])
    for level in range(trainer.getMaxDepth()):
        if level:
            smaller = {node: min(tree.left[node], tree.left[node] + 1, key=tree.count.__getitem__) for node in found if tree.left[node]}
            if not smaller:
                break
            counted, parents, found = count(list(smaller.values())), found, {}
            for i, (node, child) in enumerate(smaller.items()):
                other = 2 * tree.left[node] + 1 - child
                found |= {child: counted[:, i], other: parents[node] - counted[:, i]}
        for node in sorted(found):
            offered = np.zeros(len(bins.columns), bool)
            offered[random.permutation(len(offered))[:n_offered]] = True
            _split(tree, node, found[node], bins, offered, trainer.getMinInstancesPerNode())


def fit_boosted_trees(trainer: GBTClassifier, vectors: DataFrame, widths: list[int]) -> GBTClassificationModel:
    """Fit the trainer's trees to feature vectors made of columns with the given numbers of features.

    At most one feature of a column may differ from zero in a row, as one-hot encoding gives.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    bins = find_bins(vectors, trainer.getFeaturesCol(), widths, trainer.getMaxBins())
    binned = vectors.select(F.unwrap_udt(trainer.getFeaturesCol()).alias("features"), F.col(trainer.getLabelCol()).cast("double")) \
        .mapInArrow(partial(_bin_rows, bins=bins), "codes binary, signs binary")
    rows = binned.rdd.mapPartitionsWithIndex(partial(_join_rows, bins=bins)).persist(StorageLevel.MEMORY_AND_DISK)
    if not rows.map(lambda r: len(r.signs)).sum():
        raise ValueError("there are no rows to fit trees to")
    trees, recent = [], []
    for number in range(trainer.getMaxIter()):
        if len(recent) == TREES_A_REFRESH:
            refreshed = rows.map(partial(_add_trees, trees=recent)).persist(StorageLevel.MEMORY_AND_DISK)
            if number % (TREES_A_REFRESH * REFRESHES_A_CHECKPOINT) == 0:
                refreshed.checkpoint()
            refreshed.count()
            rows.unpersist()
            rows, recent = refreshed, []
        tree = Tree(number, trainer.getStepSize() if number else 1.0)
        _grow(rows, recent, tree, bins, trainer)
        trees.append(tree)
        recent.append(tree)
    rows.unpersist()
    return _as_model(trainer, vectors, trees, len(bins.columns))


# --- Spark's model ---------------------------------------------------------------------
def _as_model(trainer: GBTClassifier, vectors: DataFrame, trees: list[Tree], n_features: int) -> GBTClassificationModel:
    """The trees as Spark's own model, written in its storage format and loaded."""
    spark, folder = vectors.sparkSession, fresh_folder(vectors.sparkSession, "boosted-trees")

    def described(kind: str, uid: str, settings: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": spark.version, "uid": uid,
                           "paramMap": settings, "defaultParamMap": {}, **more})

    settings = {param.name: value for param, value in trainer.extractParamMap().items()}
    of_tree = {name: settings[name] for name in ("featuresCol", "labelCol", "predictionCol", "maxDepth")}
    about = described("classification.GBTClassificationModel", trainer.uid, settings, numFeatures=n_features, numTrees=len(trees))
    spark.createDataFrame([(about,)], "value string").coalesce(1).write.text(f"{folder}/metadata")
    spark.createDataFrame([(t.number, described("regression.DecisionTreeRegressionModel", f"dtr_{uuid.uuid4().hex[:12]}", of_tree), t.weight)
                           for t in trees], "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{folder}/treesMetadata")
    nodes = []
    for t in trees:
        for node, (prediction, left, (feature, threshold)) in enumerate(zip(t.predictions().tolist(), t.left, t.split, strict=True)):
            # Sums of squares are not counted: the variance within a node is unknown, its reduction is not.
            nodes.append((t.number, (node, prediction, math.nan, [t.count[node], t.total[node], math.nan], int(t.count[node]), t.gain[node],
                                     left or -1, left + 1 if left else -1, (feature, [threshold] if left else [], -1))))
    spark.createDataFrame(nodes, NODE_FIELDS).coalesce(1).write.parquet(f"{folder}/data")
    return GBTClassificationModel.load(folder)
