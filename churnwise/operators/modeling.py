"""Feature preparation, boosted-tree training, scoring and model storage on Spark ML.

The rows never leave the executors: the split is an exact rank over a seeded
hash, the one-hot vocabulary is a distributed ``StringIndexer`` fit, and the
trees are Spark's gradient-boosted trees, grown by ``operators/trees.py``. Only category lists, tree splits and
metric rows reach the driver.
"""

from __future__ import annotations

import itertools
import json
import math
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.contract import type_name
from churnwise.operators.ranking import global_rank, values_at_ranks
from churnwise.operators.trees import fit_boosted_trees
from churnwise.workspace import has_data, stored

CATEGORICAL_TYPES = (T.StringType, T.BooleanType)
COMPLETE_MARKER = "_COMPLETE"


# --- feature roles -------------------------------------------------------------
def feature_roles(schema: T.StructType, label: str, key: str) -> list[tuple[str, str, int | None]]:
    """(column, role, feature index): numeric features first, then categorical, in column order.

    Label and key are never features, whatever their types.
    """
    numeric, categorical = [], []
    for f in schema.fields:
        if f.name in (label, key):
            continue
        (categorical if isinstance(f.dataType, CATEGORICAL_TYPES) else numeric).append(f.name)
    index = {n: i for i, n in enumerate(numeric + categorical)}
    out = []
    for f in schema.fields:
        if f.name == label:
            out.append((f.name, "label", None))
        elif f.name == key:
            out.append((f.name, "key", None))
        else:
            role = "categorical" if f.name in categorical else "numeric"
            out.append((f.name, role, index[f.name]))
    return out


def split_features(schema: T.StructType, label: str, key: str) -> tuple[list[str], list[str]]:
    roles = feature_roles(schema, label, key)
    numeric = [n for n, r, _ in roles if r == "numeric"]
    categorical = [n for n, r, _ in roles if r == "categorical"]
    return numeric, categorical


# --- exact, repeatable splits ------------------------------------------------------
def deal_rows(df: DataFrame, sizes: Callable[[int], list[int]], seed: int, name: str) -> DataFrame:
    """Number rows from 1 so that exactly ``sizes(n)[i]`` of the n rows get each number but the last.

    The choice depends only on the seed and the rows' values. The rows are written
    once with a seeded hash; a few of its values part the groups, and only copies of
    the line at such a value are told apart by their place. No row is sorted or moved,
    and whoever reads the result reads stored rows.
    """
    line = F.xxhash64(F.lit(seed), *[part for c in df.columns for part in (F.col(c), F.col(c).isNull())])
    rows = stored(df.withColumns({"_h": line, "_place": F.monotonically_increasing_id()}), "dealt-rows")
    ends = list(itertools.accumulate(sizes(rows.count())))[:-1]
    cuts = values_at_ranks(rows.select("_h"), "_h", [end for end in ends if end > 0])
    number = F.lit(1 + sum(end <= 0 for end in ends))
    for end, (value, smaller) in cuts.items():
        copies = rows.where(F.col("_h") == value).select("_place")
        last = values_at_ranks(copies, "_place", [end - smaller])[end - smaller][0]
        number += ((F.col("_h") > value) | (F.col("_h") == value) & (F.col("_place") > last)).cast("int")
    return rows.withColumn(name, number).drop("_h", "_place")


def holdout_split(df: DataFrame, seed: int = 67, test_share: float = 0.2,
                  flag: str = "is_test") -> DataFrame:
    """Mark exactly ceil(test_share·n) rows as test, chosen by a seeded hash of their values."""
    def sides(n: int) -> list[int]:
        n_test = math.ceil(test_share * n - 1e-9)
        return [n_test, n - n_test]

    return deal_rows(df, sides, seed, "_side").withColumn(flag, F.col("_side") == 1).drop("_side")


def assign_folds(df: DataFrame, folds: int = 5, seed: int = 67, name: str = "fold") -> DataFrame:
    """Deal rows into ``folds`` folds whose sizes differ by at most one, by seeded hash."""
    return deal_rows(df, lambda n: [n // folds + (k < n % folds) for k in range(folds)], seed, name)


# --- one-hot vocabulary ------------------------------------------------------------
def category_vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, category, slot): sorted distinct non-null categories per column."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, category)")
    distinct = long.where(F.col("category").isNotNull()).distinct()
    slot = F.row_number().over(Window.partitionBy("column_name").orderBy("category")) - 1
    return distinct.withColumn("slot", slot.cast("int"))


def encode_long(df: DataFrame, vocabulary: DataFrame, columns: list[str], key: str) -> DataFrame:
    """One-hot encoding in long form: one row per input row and active slot.

    The global feature index is the slot plus the number of categories of the
    earlier columns. Null and unseen values give no row (an all-zero block).
    """
    order = {c: i for i, c in enumerate(columns)}
    sizes = vocabulary.groupBy("column_name").agg(F.count(F.lit(1)).alias("size"))
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    sizes = sizes.withColumn("_pos", pos[F.col("column_name")])
    offset = F.coalesce(F.sum("size").over(Window.orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    offsets = sizes.withColumn("offset", offset).select("column_name", "offset")
    indexed = vocabulary.join(offsets, "column_name").select(
        "column_name", "category", (F.col("slot") + F.col("offset")).cast("int").alias("feature_index"))
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = df.selectExpr(f"`{key}`", f"stack({len(columns)}, {pairs}) as (column_name, category)")
    return long.join(indexed, ["column_name", "category"]).select(
        key, "column_name", "feature_index", F.lit(1.0).alias("value"))


# --- presets -------------------------------------------------------------------------
@dataclass
class BoostedPreset:
    """Settings of one boosted-tree model, as listed in ``model_presets``."""

    model_type: str
    n_estimators: int
    learning_rate: float
    max_depth: int
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    min_child_samples: int | None = None
    num_leaves: int | None = None
    subsample_freq: int | None = None
    reg_alpha: float | None = None
    reg_lambda: float | None = None
    random_state: int = 67
    test_size: float = 0.2
    extra: dict = field(default_factory=dict)

    @classmethod
    def from_row(cls, row) -> BoostedPreset:
        d = row.asDict()
        known = {k: d.get(k) for k in cls.__dataclass_fields__ if k in d and k != "extra"}
        return cls(**known)

    def unsupported(self) -> list[str]:
        """Settings Spark's gradient-boosted trees cannot honour, stated, never dropped silently."""
        out = []
        if self.num_leaves is not None:
            out.append(f"num_leaves={self.num_leaves} (trees grow by depth, up to {2 ** self.max_depth} leaves)")
        if self.reg_alpha:
            out.append(f"reg_alpha={self.reg_alpha} (no L1 penalty on leaf weights)")
        if self.reg_lambda:
            out.append(f"reg_lambda={self.reg_lambda} (no L2 penalty on leaf weights)")
        if self.subsample_freq not in (None, 0, 1):
            out.append(f"subsample_freq={self.subsample_freq} (rows are drawn for every tree)")
        return out

    def classifier(self, label: str, features: str = "features") -> GBTClassifier:
        return GBTClassifier(
            labelCol=label, featuresCol=features, maxIter=int(self.n_estimators), stepSize=float(self.learning_rate),
            maxDepth=int(self.max_depth), subsamplingRate=float(self.subsample),
            featureSubsetStrategy=str(float(self.colsample_bytree)),
            minInstancesPerNode=int(self.min_child_samples or 1), seed=int(self.random_state),
            checkpointInterval=10)


def read_presets(presets: DataFrame) -> dict[str, BoostedPreset]:
    """The presets table (one row per model type; a fixed, tiny table)."""
    return {r["model_type"]: BoostedPreset.from_row(r) for r in presets.collect()}


def churn_pipeline(categorical: list[str], numeric: list[str], preset: BoostedPreset, label: str,
                   passthrough: bool = False) -> Pipeline:
    """Encoder and classifier as one unit.

    Each categorical column gets one 0/1 slot per training category, sorted;
    a value unseen in training (or null) encodes as all zeros. Numeric columns
    reach the model only with ``passthrough=True``.
    """
    idx = [f"{c}__idx" for c in categorical]
    vec = [f"{c}__vec" for c in categorical]
    stages = [
        StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=(numeric if passthrough else []) + vec, outputCol="features",
                        handleInvalid="error"),
        preset.classifier(label),
    ]
    return Pipeline(stages=stages)


def with_booleans_as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    bools = [f.name for f in df.schema.fields if f.name in columns and isinstance(f.dataType, T.BooleanType)]
    return df.withColumns({c: F.col(c).cast("string") for c in bools}) if bools else df


ROWS_A_TASK = 25_000  # from which another core speeds up a tree
MOST_ROWS_A_TASK = 1_000_000


def spread(df: DataFrame) -> DataFrame:
    """Stored training rows in as many partitions as keep the cores busy without tiny tasks."""
    n, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, min(-(-n // ROWS_A_TASK), max(cores, -(-n // MOST_ROWS_A_TASK)))))


def encode(pipeline: Pipeline, rows: DataFrame, keep: tuple[str, ...] = ()) -> tuple[list, DataFrame]:
    """The pipeline's encoders fitted on the rows, and the rows' stored feature vectors and labels."""
    *encoders, trees = pipeline.getStages()
    fitted = Pipeline(stages=encoders).fit(rows)
    vectors = fitted.transform(rows).select(trees.getFeaturesCol(), trees.getLabelCol(), *keep)
    return fitted.stages, stored(vectors, "features")


def fit_trees(pipeline: Pipeline, encoders: list, vectors: DataFrame) -> GBTClassificationModel:
    """The pipeline's trees fitted to rows that its fitted encoders have encoded."""
    _, one_hot, assembler = encoders
    numeric = len(assembler.getInputCols()) - len(one_hot.categorySizes)
    widths = [1] * numeric + [int(size) - 1 for size in one_hot.categorySizes]  # unseen values have no slot
    return fit_boosted_trees(pipeline.getStages()[-1], spread(vectors), widths)


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit encoder and trees; the rows are encoded once, since every tree reads them again."""
    encoders, vectors = encode(pipeline, train)
    return PipelineModel([*encoders, fit_trees(pipeline, encoders, vectors)])


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Probability of class 1 and the class (1 when the probability is above 0.5)."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, p.alias("probability"),
                         (p > 0.5).cast("int").alias("prediction"))


def trees_used(model: PipelineModel) -> int:
    return int(model.stages[-1].getNumTrees)


# --- metrics -------------------------------------------------------------------------
def classification_metrics(scored: DataFrame, label: str = "y", prob: str = "p",
                           pred: str | None = None, eps: float = 1e-15, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows, accuracy, log loss (probability clipped to [eps, 1-eps]) and recall of class 1, for each value of ``by``."""
    y = F.col(label)
    p = F.col(prob)
    yhat = F.col(pred) if pred else (p > 0.5).cast("int")
    clipped = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    loss = F.when(y == 1, -F.log(clipped)).otherwise(-F.log(1 - clipped))
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg((yhat == y).cast("double")).alias("accuracy"),
        F.avg(loss).alias("log_loss"),
        F.count_if((yhat == 1) & (y == 1)).alias("_tp"),
        F.count_if(y == 1).alias("_pos"))
    recall = F.coalesce(F.try_divide(F.col("_tp"), F.col("_pos")), F.lit(0.0)).cast("double")
    return agg.select(*by, "rows", "accuracy", "log_loss", recall.alias("recall"))


def confusion_report(scored: DataFrame, label: str = "y", prob: str = "p",
                     pred: str | None = None) -> DataFrame:
    """Confusion counts, precision, recall and F1 (a zero denominator gives 0)."""
    y = F.col(label)
    yhat = F.col(pred) if pred else (F.col(prob) > 0.5).cast("int")
    agg = scored.agg(
        F.count_if((yhat == 1) & (y == 1)).cast("bigint").alias("tp"),
        F.count_if((yhat == 1) & (y == 0)).cast("bigint").alias("fp"),
        F.count_if((yhat == 0) & (y == 0)).cast("bigint").alias("tn"),
        F.count_if((yhat == 0) & (y == 1)).cast("bigint").alias("fn"))

    def ratio(num: Column, den: Column) -> Column:
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return agg.select("tp", "fp", "tn", "fn", ratio(tp, tp + fp).alias("precision"),
                      ratio(tp, tp + fn).alias("recall"), ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def lift_table(scored: DataFrame, label: str, prob: str, key: str, deciles: int = 10) -> DataFrame:
    """Cumulative lift per probability decile (rank 1 = highest probability)."""
    n = scored.count()
    salted = scored.select(key, label, prob, F.rand(0).alias("_salt"))
    ranked = global_rank(salted, [F.col(prob).desc(), F.col(key).asc_nulls_last()], "_r", spread=["_salt"])
    decile = F.ceil(F.lit(deciles) * F.col("_r") / F.lit(n)).cast("int")
    per = ranked.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("churners"))
    totals = scored.agg(F.count_if(F.col(label) == 1).alias("t"), F.count(F.lit(1)).alias("n")).first()
    all_churners, overall = totals["t"], (totals["t"] / totals["n"] if totals["n"] else 0.0)
    running = F.sum("churners").over(Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0))
    rate = F.col("churners") / F.col("rows")
    return per.select(
        "decile", "rows", "churners", rate.alias("churn_rate"),
        (running / F.lit(all_churners) if all_churners else F.lit(0.0)).cast("double").alias("cumulative_capture"),
        (rate / F.lit(overall) if overall else F.lit(None)).cast("double").alias("lift"))


def metrics_by_segment(scored: DataFrame, segments: list[str], label: str, pred: str) -> DataFrame:
    """Rows, churn rate, accuracy and recall per value of each segment column."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in segments)
    long = scored.selectExpr(f"stack({len(segments)}, {pairs}) as (segment_column, segment_value)",
                             f"`{label}` AS _y", f"`{pred}` AS _p")
    agg = long.groupBy("segment_column", "segment_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg((F.col("_y") == 1).cast("double")).alias("churn_rate"),
        F.avg((F.col("_p") == F.col("_y")).cast("double")).alias("accuracy"),
        F.count_if((F.col("_p") == 1) & (F.col("_y") == 1)).alias("_tp"),
        F.count_if(F.col("_y") == 1).alias("_pos"))
    recall = F.coalesce(F.try_divide(F.col("_tp"), F.col("_pos")), F.lit(0.0)).cast("double")
    return agg.select("segment_column", "segment_value", "rows", "churn_rate", "accuracy", recall.alias("recall"))


# --- signatures and storage -------------------------------------------------------------
def signature_mismatches(spark: SparkSession, expected: T.StructType, actual: T.StructType) -> DataFrame:
    """Every difference between a model's input schema and a table: missing, unexpected, type."""
    exp = {f.name: type_name(f.dataType) for f in expected.fields}
    act = {f.name: type_name(f.dataType) for f in actual.fields}
    rows = []
    for name, t in exp.items():
        if name not in act:
            rows.append((name, t, None, "missing"))
        elif act[name] != t:
            rows.append((name, t, act[name], "type"))
    for name, t in act.items():
        if name not in exp:
            rows.append((name, None, t, "unexpected"))
    return spark.createDataFrame(rows, "column_name string, expected_type string, actual_type string, "
                                       "problem string")


class SignatureError(ValueError):
    """A table does not match the input schema a model was saved with."""


@dataclass
class ModelRegistry:
    """Saved models per environment: the fitted pipeline, its schemas, run record and aliases.

    Layout: ``<root>/<environment>/models/<name>/v<N>/{model,signature.json,run.json}``
    and ``<name>/aliases.json``. Every path is on the shared file system that
    Spark's ``PipelineModel.save`` writes to.
    """

    spark: SparkSession
    root: str
    environment: str = "prd"

    def _dir(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.environment}/models/{name}"

    def _write_text(self, path: str, text: str) -> None:
        self.spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)

    def _read_text(self, path: str) -> str:
        return "\n".join(r["value"] for r in self.spark.read.text(path).collect())

    def versions(self, name: str) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self._dir(name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            return []
        out = []
        for st in fs.listStatus(path):
            n = st.getPath().getName()
            done = jvm.org.apache.hadoop.fs.Path(st.getPath(), COMPLETE_MARKER)
            if n.startswith("v") and n[1:].isdigit() and fs.exists(done):
                out.append(int(n[1:]))
        return sorted(out)

    def _next_version(self, name: str) -> int:
        """One past every version folder, finished or not, so a retry never reuses a folder."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._dir(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return 1
        taken = [int(st.getPath().getName()[1:]) for st in fs.listStatus(path)
                 if st.getPath().getName().startswith("v") and st.getPath().getName()[1:].isdigit()]
        return max(taken, default=0) + 1

    def register(self, name: str, model: PipelineModel, input_schema: T.StructType,
                 output_schema: T.StructType, run: dict) -> str:
        version = self._next_version(name)
        base = f"{self._dir(name)}/v{version}"
        model.write().overwrite().save(f"{base}/model")
        self._write_text(f"{base}/signature", json.dumps(
            {"inputs": json.loads(input_schema.json()), "outputs": json.loads(output_schema.json())}))
        self._write_text(f"{base}/run", json.dumps({**run, "registered_at": time.time()}, default=str))
        # Written last: a version without it was interrupted and is never loaded.
        self._write_text(f"{base}/{COMPLETE_MARKER}", "complete")
        return base

    def folder(self, name: str, version: int) -> str:
        """Where a model version lies; what belongs to it is stored beside it."""
        return f"{self._dir(name)}/v{version}"

    def run(self, name: str, version: int) -> dict:
        """The run record of a model version."""
        return json.loads(self._read_text(f"{self.folder(name, version)}/run"))

    def aliased(self, name: str, alias: str) -> int:
        """The version that an alias names."""
        return int(json.loads(self._read_text(f"{self._dir(name)}/aliases/{alias}"))["version"])

    def load(self, name: str, version: int | None = None,
             alias: str | None = None) -> tuple[PipelineModel, T.StructType, T.StructType]:
        """A saved model with its schemas: a version, the one behind an alias, or the latest."""
        version = self.aliased(name, alias) if alias else version or self.versions(name)[-1]
        base = f"{self._dir(name)}/v{version}"
        sig = json.loads(self._read_text(f"{base}/signature"))
        return (PipelineModel.load(f"{base}/model"), T.StructType.fromJson(sig["inputs"]),
                T.StructType.fromJson(sig["outputs"]))

    def set_alias(self, name: str, alias: str, version: int | None = None) -> None:
        version = version or self.versions(name)[-1]
        self._write_text(f"{self._dir(name)}/aliases/{alias}", json.dumps({"version": version, "set_at": time.time_ns()}))

    def holder(self, names: list[str], alias: str) -> tuple[str, int]:
        """Which of several models was given the alias last, and its version; raises if none has it."""
        given = []
        for name in names:
            if has_data(self.spark, f"{self._dir(name)}/aliases/{alias}"):
                found = json.loads(self._read_text(f"{self._dir(name)}/aliases/{alias}"))
                given.append((found["set_at"], name, int(found["version"])))
        if not given:
            raise LookupError(f"no registered model is the {alias}")
        return max(given)[1:]
