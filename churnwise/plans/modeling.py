"""Churn-model jobs: feature roles, split, vocabulary, training, scoring and evaluation.

Models are Spark ML pipelines (string indexer, one-hot encoder, assembler,
gradient-boosted trees) fitted on the executors. Fitted pipelines are saved
with their input and output schemas in a model registry under the shared
checkpoint folder.

Presets are always fitted in full. A model depends only on the rows, the split
and the preset, so it is kept under a name made from these: whatever scores or
evaluates loads it and trains only where there is none yet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise import schema
from churnwise.functions.temporal import utc_date, utc_month
from churnwise.operators import modeling as M
from churnwise.operators.cleaning import gold_table, scoring_table, silver_table
from churnwise.plans.layers import gold_rows
from churnwise.sources import extracts
from churnwise.sources.tables import TableStore
from churnwise.workspace import fresh_folder, shared_root, stored

SPLIT_SEED = 67
TEST_SHARE = 0.2
PRESET_A = "preset_a"
PRESET_B = "preset_b"
OUTPUT_SCHEMA = T.StructType([T.StructField("prediction", T.IntegerType())])
TEST_VIEW = [schema.KEY_COLUMN, schema.LABEL_COLUMN, "probability", "prediction"]
RUNS_TABLE = "customer_care_churn_model_runs"
RUN_SCHEMA = ("model_type string, n_estimators int, accuracy double, log_loss double, recall double, "
              "dataset_size bigint, features_used array<string>")


def model_name(model_type: str) -> str:
    return f"cc_churn_{model_type}_model"


def feature_schema(gold: DataFrame) -> T.StructType:
    """The model input schema: gold's feature columns in feature order, with their types."""
    numeric, categorical = M.split_features(gold.schema, schema.LABEL_COLUMN, schema.KEY_COLUMN)
    return T.StructType([gold.schema[c] for c in numeric + categorical])


@dataclass
class Fitted:
    model: PipelineModel
    preset: M.BoostedPreset
    numeric: list[str]
    categorical: list[str]
    passthrough: bool

    @property
    def trees(self) -> int:
        return M.trees_used(self.model)

    @property
    def features_used(self) -> list[str]:
        return (self.numeric if self.passthrough else []) + self.categorical


PARALLEL_FITS = 8  # models fitted side by side; a boosted tree leaves much of a cluster idle


def side_by_side(spark: SparkSession, jobs: list[Callable]) -> list:
    """Run independent jobs in a few threads and return their results in order."""
    with ThreadPool(min(PARALLEL_FITS, len(jobs))) as pool:
        return pool.map(lambda job: job(), [inheritable_thread_target(spark)(job) for job in jobs])


@dataclass
class Workspace:
    """Gold, its split and the presets for one training run."""

    spark: SparkSession
    gold: DataFrame
    presets: dict[str, M.BoostedPreset]
    seed: int = SPLIT_SEED
    test_share: float = TEST_SHARE

    @classmethod
    def prepare(cls, spark: SparkSession, data_dir: str, gold: DataFrame | None = None,
                presets: DataFrame | None = None) -> Workspace:
        gold = gold if gold is not None else gold_rows(spark, data_dir)
        return cls(spark, gold, M.read_presets(presets if presets is not None else extracts.model_presets(spark, data_dir)))

    @cached_property
    def contents(self) -> tuple[int, int]:
        """Row count and an order-free checksum of gold."""
        line = F.xxhash64(*[part for c in self.gold.columns for part in (F.col(c), F.col(c).isNull())])
        return tuple(self.split.agg(F.count(F.lit(1)), F.coalesce(F.sum(line.cast("decimal(38,0)")), F.lit(0))).first())

    @property
    def dataset_size(self) -> int:
        return self.contents[0]

    @cached_property
    def split(self) -> DataFrame:
        return M.holdout_split(self.gold, self.seed, self.test_share)

    @property
    def train(self) -> DataFrame:
        return self.split.where(~F.col("is_test")).drop("is_test")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("is_test")).drop("is_test")

    def fit(self, preset: M.BoostedPreset, train: DataFrame, passthrough: bool = False) -> Fitted:
        numeric, categorical = M.split_features(self.gold.schema, schema.LABEL_COLUMN, schema.KEY_COLUMN)
        pipeline = M.churn_pipeline(categorical, numeric, preset, schema.LABEL_COLUMN, passthrough)
        return Fitted(M.fit(pipeline, train), preset, numeric, categorical, passthrough)

    @property
    def registry(self) -> M.ModelRegistry:
        """Where models are kept under names made from all that they depend on."""
        return M.ModelRegistry(self.spark, f"{shared_root(self.spark)}/churnwise/fitted-models")

    def _made_from(self, model_type: str, passthrough: bool) -> str:
        return repr((self.contents, self.gold.dtypes, self.seed, self.test_share, self.presets[model_type], passthrough))

    def stored_name(self, model_type: str, passthrough: bool = False) -> str:
        return hashlib.sha256(self._made_from(model_type, passthrough).encode()).hexdigest()[:32]

    def fitted(self, model_type: str, passthrough: bool = False) -> Fitted:
        """The stored model of this gold, split and preset; fitted and stored if there is none."""
        preset, name = self.presets[model_type], self.stored_name(model_type, passthrough)
        numeric, categorical = M.split_features(self.gold.schema, schema.LABEL_COLUMN, schema.KEY_COLUMN)
        if self.registry.versions(name):
            return Fitted(self.registry.load(name)[0], preset, numeric, categorical, passthrough)
        fitted = self.fit(preset, self.train, passthrough)
        self.registry.register(name, fitted.model, feature_schema(self.gold), OUTPUT_SCHEMA,
                               {"made_from": self._made_from(model_type, passthrough)})
        return fitted

    def offered_features(self) -> list[str]:
        numeric, categorical = M.split_features(self.gold.schema, schema.LABEL_COLUMN, schema.KEY_COLUMN)
        return numeric + categorical


def _register(spark: SparkSession, ws: Workspace, fitted: Fitted, environment: str = "prd",
              root: str | None = None, metrics: dict | None = None) -> tuple[M.ModelRegistry, str]:
    registry = M.ModelRegistry(spark, root or fresh_folder(spark, "models"), environment)
    run = {"model_type": fitted.preset.model_type, "n_estimators": fitted.trees,
           "unsupported": fitted.preset.unsupported(), "features_used": fitted.features_used,
           "dataset_size": ws.dataset_size, "training_rows": ws.train.count(), **(metrics or {})}
    path = registry.register(model_name(fitted.preset.model_type), fitted.model,
                             feature_schema(ws.gold), OUTPUT_SCHEMA, run)
    return registry, path


def _metrics_row(scored: DataFrame) -> dict:
    row = M.classification_metrics(scored, schema.LABEL_COLUMN, "probability", "prediction").first()
    return {"accuracy": row["accuracy"], "log_loss": row["log_loss"], "recall": row["recall"]}


# --- feature preparation -------------------------------------------------------------
def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gold column's training role and its place in feature order."""
    gold = gold_rows(spark, data_dir)
    rows = M.feature_roles(gold.schema, schema.LABEL_COLUMN, schema.KEY_COLUMN)
    return spark.createDataFrame(rows, "column_name string, role string, feature_index int")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold split once into test (exactly ceil(0.2·n) rows) and training sides, seed 67."""
    split = M.holdout_split(gold_rows(spark, data_dir), SPLIT_SEED, TEST_SHARE)
    return split.select(schema.KEY_COLUMN, "is_test")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot vocabulary fitted on all gold rows: sorted categories and slots per column."""
    gold = gold_rows(spark, data_dir)
    _, categorical = M.split_features(gold.schema, schema.LABEL_COLUMN, schema.KEY_COLUMN)
    return M.category_vocabulary(gold, categorical)


def encoded_features_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows one-hot encoded, in long form: one row per gold row and active slot."""
    gold = gold_rows(spark, data_dir)
    _, categorical = M.split_features(gold.schema, schema.LABEL_COLUMN, schema.KEY_COLUMN)
    vocabulary = M.category_vocabulary(gold, categorical)
    return M.encode_long(gold, vocabulary, categorical, schema.KEY_COLUMN)


# --- training --------------------------------------------------------------------------
def _train_and_score(spark: SparkSession, data_dir: str, model_type: str, presets: DataFrame | None,
                     passthrough: bool = False) -> DataFrame:
    ws = Workspace.prepare(spark, data_dir, presets=presets)
    fitted = ws.fitted(model_type, passthrough)
    scored = M.score(fitted.model, ws.test, [schema.KEY_COLUMN, schema.LABEL_COLUMN])
    _register(spark, ws, fitted, metrics=_metrics_row(scored))
    return scored.select(*TEST_VIEW)


def train_boosted_shallow(spark: SparkSession, data_dir: str, presets: DataFrame | None = None) -> DataFrame:
    """Preset A (shallow trees) fitted on the training side; the test side scored."""
    return _train_and_score(spark, data_dir, PRESET_A, presets)


def train_boosted_deep(spark: SparkSession, data_dir: str, presets: DataFrame | None = None) -> DataFrame:
    """Preset B (deep trees) fitted on the same split and features; the test side scored."""
    return _train_and_score(spark, data_dir, PRESET_B, presets)


def train_with_numeric_features(spark: SparkSession, data_dir: str, presets: DataFrame | None = None) -> DataFrame:
    """Preset A with the numeric columns passed through beside the one-hot categories."""
    return _train_and_score(spark, data_dir, PRESET_A, presets, passthrough=True)


def record_runs(store: TableStore, runs: DataFrame) -> None:
    """Add run records to the stored ones."""
    # Each overwrite writes a new version folder, so reading the old version
    # while writing the new one is safe.
    history = store.read(RUNS_TABLE).unionByName(runs) if store.exists(RUNS_TABLE) else runs
    store.overwrite(history, RUNS_TABLE, "Churn model run records", "runs")


def train_presets(spark: SparkSession, ws: Workspace, environment: str = "prd", root: str | None = None,
                  store: TableStore | None = None) -> tuple[DataFrame, dict]:
    """Fit every preset on one split, evaluate on its test side, register, record runs."""
    root = root or fresh_folder(spark, "training")
    records, fitted_models = [], {}
    model_types, test = sorted(ws.presets), ws.test
    models = side_by_side(spark, [partial(ws.fitted, model_type) for model_type in model_types])
    for model_type, fitted in zip(model_types, models, strict=True):
        scored = M.score(fitted.model, test, [schema.KEY_COLUMN, schema.LABEL_COLUMN])
        metrics = _metrics_row(scored)
        _register(spark, ws, fitted, environment, root, metrics)
        fitted_models[model_type] = (fitted, scored)
        records.append((model_type, fitted.trees, metrics["accuracy"], metrics["log_loss"], metrics["recall"],
                        ws.dataset_size, ws.offered_features()))
    runs = spark.createDataFrame(records, RUN_SCHEMA)
    record_runs(store or TableStore(spark, root, environment), runs)
    return runs, fitted_models


def churn_model_training(spark: SparkSession, data_dir: str, presets: DataFrame | None = None) -> DataFrame:
    """Both presets trained on one split of gold, evaluated, saved; one run record each."""
    runs, _ = train_presets(spark, Workspace.prepare(spark, data_dir, presets=presets))
    return runs


def champion_challenger(spark: SparkSession, data_dir: str, presets: DataFrame | None = None,
                        root: str | None = None) -> DataFrame:
    """Both presets on one shared holdout, ranked by log loss, then recall, then name."""
    root = root or fresh_folder(spark, "champion")
    ws = Workspace.prepare(spark, data_dir, presets=presets)
    runs, _ = train_presets(spark, ws, root=root)
    order = Window.orderBy(F.col("log_loss").asc(), F.col("recall").desc(), F.col("model_type").asc())
    ranked = runs.withColumn("rank", F.row_number().over(order).cast("int")).withColumn(
        "role", F.when(F.col("rank") == 1, F.lit("champion")).otherwise(F.lit("challenger")))
    ranked = ranked.select("model_type", "accuracy", "log_loss", "recall", "rank", "role").cache()
    registry = M.ModelRegistry(spark, root, "prd")
    for r in ranked.collect():
        registry.set_alias(model_name(r["model_type"]), r["role"])
    return ranked


def tune_boosted_trees(spark: SparkSession, data_dir: str, grid_trees: tuple[int, ...] = (100, 300)) -> DataFrame:
    """Grid search of tree count, depth and rate on a validation fifth of the training side."""
    ws = Workspace.prepare(spark, data_dir)
    inner = M.holdout_split(ws.train, SPLIT_SEED, TEST_SHARE, "is_val")
    fit_rows = inner.where(~F.col("is_val")).drop("is_val")
    val = inner.where(F.col("is_val")).drop("is_val")

    def evaluate(trees: int, depth: int, rate: float) -> tuple:
        preset = replace(ws.presets[PRESET_A], n_estimators=trees, max_depth=depth, learning_rate=rate)
        fitted = ws.fit(preset, fit_rows)
        m = _metrics_row(M.score(fitted.model, val, [schema.LABEL_COLUMN]))
        return fitted.trees, depth, rate, m["log_loss"], m["accuracy"]

    rows = side_by_side(spark, [partial(evaluate, trees, depth, rate)
                                for trees in grid_trees for depth in (4, 6) for rate in (0.03, 0.1)])
    best = min(rows, key=lambda r: (r[3], r[0], r[1], r[2]))
    out = [(*r, r == best) for r in rows]
    return spark.createDataFrame(out, "n_estimators int, max_depth int, learning_rate double, "
                                      "val_log_loss double, val_accuracy double, is_best boolean")


def kfold_model_evaluation(spark: SparkSession, data_dir: str, folds: int = 5,
                           presets: DataFrame | None = None) -> DataFrame:
    """Five-fold cross-validated accuracy, log loss and recall of preset A; fold 0 holds the means."""
    preset = M.read_presets(presets if presets is not None else extracts.model_presets(spark, data_dir))[PRESET_A]
    dealt = M.assign_folds(gold_rows(spark, data_dir), folds, SPLIT_SEED)
    numeric, categorical = M.split_features(dealt.drop("fold").schema, schema.LABEL_COLUMN, schema.KEY_COLUMN)
    pipeline = M.churn_pipeline(categorical, numeric, preset, schema.LABEL_COLUMN)
    # a category that only the held-out fold has is 0 in all training rows, so no tree can use it
    encoders, vectors = M.encode(pipeline, dealt, ("fold",))

    def evaluate(k: int) -> tuple:
        trees = M.fit_trees(pipeline, encoders, vectors.where(F.col("fold") != k))
        scored = M.score(trees, vectors.where(F.col("fold") == k), [schema.LABEL_COLUMN])
        m = M.classification_metrics(scored, schema.LABEL_COLUMN, "probability", "prediction").first()
        return k, m["rows"], m["accuracy"], m["log_loss"], m["recall"]

    rows = side_by_side(spark, [partial(evaluate, k) for k in range(1, folds + 1)])
    total = sum(r[1] for r in rows)
    means = [sum(r[i] for r in rows) / folds for i in (2, 3, 4)]
    rows.insert(0, (0, total, *means))
    return spark.createDataFrame(rows, "fold int, rows bigint, accuracy double, log_loss double, recall double")


# --- scoring ------------------------------------------------------------------------------
def check_signature(spark: SparkSession, expected: T.StructType, df: DataFrame) -> None:
    """Fail when a feature column is missing or has another type; extra columns are allowed."""
    bad = [f for f in expected.fields if f.name not in df.columns or df.schema[f.name].dataType != f.dataType]
    if bad:
        raise M.SignatureError("input does not match the model's input schema: "
                               + ", ".join(f.name for f in bad))


def score_extract(model: PipelineModel, input_schema: T.StructType, extract: DataFrame,
                  contract) -> DataFrame:
    """Clean an unlabelled extract as gold is built, check it, and score it."""
    cleaned = scoring_table(extract, contract, extra=(schema.SOURCE_FILE_COLUMN,))
    check_signature(extract.sparkSession, input_schema, cleaned)
    scored = M.score(model, cleaned, [schema.KEY_COLUMN, schema.SOURCE_FILE_COLUMN])
    return scored.select(schema.KEY_COLUMN, schema.SOURCE_FILE_COLUMN,
                         F.col("probability").alias("churn_probability"),
                         F.col("prediction").alias("churn_prediction"))


def saved_churn_model(spark: SparkSession, data_dir: str, model_type: str = PRESET_A, presets: DataFrame | None = None) -> tuple[PipelineModel, T.StructType]:
    """The stored model of a preset for this gold, and its input schema."""
    ws = Workspace.prepare(spark, data_dir, presets=presets)
    return ws.fitted(model_type).model, feature_schema(ws.gold)


def batch_score_subscribers(spark: SparkSession, data_dir: str, presets: DataFrame | None = None) -> DataFrame:
    """Score the scoring extract with a saved churn model after checking its input schema."""
    model, inputs = saved_churn_model(spark, data_dir, presets=presets)
    return score_extract(model, inputs, extracts.scoring_extract(spark, data_dir),
                         extracts.contract(spark, data_dir))


def risk_segments(scores: DataFrame, low: float = 0.4, high: float = 0.7) -> DataFrame:
    """Count scored rows and accounts per risk segment; all three segments always appear."""
    p = F.col("churn_probability")
    seg = F.when(p >= high, "high").when(p >= low, "medium").otherwise("low")
    agg = scores.groupBy(seg.alias("risk_segment")).agg(
        F.count(F.lit(1)).cast("bigint").alias("subscribers"),
        F.count_distinct(schema.KEY_COLUMN).cast("bigint").alias("accounts"),
        F.avg(p).alias("mean_probability"))
    names = scores.sparkSession.createDataFrame([("low",), ("medium",), ("high",)], "risk_segment string")
    return (names.join(agg, "risk_segment", "left").fillna({"subscribers": 0, "accounts": 0})
            .select("risk_segment", "subscribers", "accounts", "mean_probability"))


def churn_risk_segments(spark: SparkSession, data_dir: str, presets: DataFrame | None = None) -> DataFrame:
    """Low, medium and high churn-risk segments of the scored subscribers."""
    return risk_segments(batch_score_subscribers(spark, data_dir, presets))


def top_risk(scores: DataFrame, k: int = 100) -> DataFrame:
    """The k accounts with the highest churn probability (the placeholder account left out).

    ``orderBy().limit(k)`` runs as a per-task top-k followed by one merge of k
    rows per task; only the final k rows are ranked.
    """
    per_account = (scores.where(F.col(schema.KEY_COLUMN) != schema.PLACEHOLDER_ACCOUNT)
                   .groupBy(schema.KEY_COLUMN).agg(F.max("churn_probability").alias("churn_probability")))
    top = per_account.orderBy(F.desc("churn_probability"), F.asc(schema.KEY_COLUMN)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("churn_probability"), F.asc(schema.KEY_COLUMN)))
    return top.select(schema.KEY_COLUMN, "churn_probability", rank.cast("int").alias("rank"))


def top_risk_subscribers(spark: SparkSession, data_dir: str, k: int = 100, presets: DataFrame | None = None) -> DataFrame:
    """Retention list: the k scored accounts with the highest churn probability."""
    return top_risk(batch_score_subscribers(spark, data_dir, presets), k)


def model_signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mismatch between the model input schema (gold's features) and the scoring extract."""
    expected = feature_schema(gold_rows(spark, data_dir))
    return M.signature_mismatches(spark, expected, extracts.scoring_extract(spark, data_dir).schema)


# --- evaluation ------------------------------------------------------------------------------
def lift_by_decile(spark: SparkSession, data_dir: str, presets: DataFrame | None = None) -> DataFrame:
    """Cumulative lift of preset A on the holdout, per probability decile."""
    scored = train_boosted_shallow(spark, data_dir, presets)
    return M.lift_table(scored, schema.LABEL_COLUMN, "probability", schema.KEY_COLUMN)


def metrics_by_segment(spark: SparkSession, data_dir: str, presets: DataFrame | None = None) -> DataFrame:
    """Accuracy and recall of preset A on the holdout per value of area, crclscod, marital, income."""
    ws = Workspace.prepare(spark, data_dir, presets=presets)
    fitted = ws.fitted(PRESET_A)
    segments = ["area", "crclscod", "marital", "income"]
    scored = M.score(fitted.model, ws.test, [schema.LABEL_COLUMN, *segments])
    return M.metrics_by_segment(scored, segments, schema.LABEL_COLUMN, "prediction")


def saved_model_roundtrip(spark: SparkSession, data_dir: str, presets: DataFrame | None = None) -> DataFrame:
    """Save preset A with its schemas, load it in a new session, and score the test side with both."""
    ws = Workspace.prepare(spark, data_dir, presets=presets)
    fitted = ws.fitted(PRESET_A)
    registry, _ = _register(spark, ws, fitted)
    before = fitted.model.transform(ws.test)
    p = vector_to_array(F.col("probability"))[1]
    before = before.select(*ws.test.columns, p.alias("probability_before"),
                           (p > 0.5).cast("int").alias("prediction_before"))
    other = M.ModelRegistry(spark.newSession(), registry.root, registry.environment)
    loaded, _, _ = other.load(model_name(PRESET_A))
    after = loaded.transform(before)
    q = vector_to_array(F.col("probability"))[1]
    return after.select(schema.KEY_COLUMN, "probability_before", q.alias("probability_after"),
                        "prediction_before", (q > 0.5).cast("int").alias("prediction_after"))


def feature_importances(fitted: Fitted) -> list[tuple[str, str | None, float, float, int]]:
    """(column, category, importance, importance of the column, rank) of each feature offered to a model's trees.

    Importance is the feature's share of the error reduction of all splits. A
    numeric column has no category.
    """
    features = [(c, None) for c in fitted.numeric] if fitted.passthrough else []
    for column, categories in zip(fitted.categorical, fitted.model.stages[0].labelsArray, strict=True):
        features += [(column, category) for category in categories]
    shares = np.nan_to_num(fitted.model.stages[-1].featureImportances.toArray())
    of_column: dict[str, float] = {}
    for (column, _), share in zip(features, shares, strict=True):
        of_column[column] = of_column.get(column, 0.0) + float(share)
    ranks = np.empty(len(shares), int)
    ranks[np.argsort(-shares, kind="stable")] = np.arange(1, len(shares) + 1)
    return [(column, category, float(share), of_column[column], int(rank))
            for (column, category), share, rank in zip(features, shares, ranks, strict=True)]


def feature_importance_report(spark: SparkSession, data_dir: str, presets: DataFrame | None = None) -> DataFrame:
    """What each boosted-tree model relies on, for explaining retention lists."""
    ws = Workspace.prepare(spark, data_dir, presets=presets)
    models = {PRESET_A: (PRESET_A, False), PRESET_B: (PRESET_B, False), f"{PRESET_A}_numeric": (PRESET_A, True)}
    ws.split  # made once, before the fits run side by side
    fitted = side_by_side(spark, [partial(ws.fitted, *wanted) for wanted in models.values()])
    rows = [(name, *row) for name, model in zip(models, fitted, strict=True) for row in feature_importances(model)]
    return spark.createDataFrame(rows, "model_type string, column_name string, category string, importance double, "
                                       "column_importance double, rank int")


DECAY_TRAINING_MONTHS = 6


def model_decay_by_month(spark: SparkSession, data_dir: str, presets: DataFrame | None = None) -> DataFrame:
    """Preset A fitted on the first six months of deliveries and measured on each later one.

    Accounts that occur in the training months are left out of the later ones,
    since lines sent again would flatter the model.
    """
    contract = extracts.contract(spark, data_dir)
    delivery = (schema.ARRIVAL_COLUMN,)
    gold = gold_table(silver_table(extracts.churn_extract(spark, data_dir), contract, extra=delivery), contract, delivery)
    day = utc_date(spark, F.col(schema.ARRIVAL_COLUMN))
    dated = stored(gold.withColumn("month", F.year(day) * 12 + F.month(day) - 1).drop(*delivery), "dated-gold")
    first = dated.agg(F.min("month")).first()[0]
    after = (F.col("month") - F.lit(first) - DECAY_TRAINING_MONTHS + 1).cast("int")
    train = dated.where(after <= 0).drop("month")
    later = dated.where(after > 0).join(train.select(schema.KEY_COLUMN).distinct(), schema.KEY_COLUMN, "left_anti") \
        .withColumn("months_after", after)
    ws = Workspace.prepare(spark, data_dir, gold=dated.drop("month"), presets=presets)
    scored = stored(M.score(ws.fit(ws.presets[PRESET_A], train).model, later,
                            ["month", "months_after", schema.LABEL_COLUMN]), "later-scores")
    by = ("month", "months_after")
    metrics = M.classification_metrics(scored, schema.LABEL_COLUMN, "probability", "prediction", by=by)
    rates = scored.groupBy(*by).agg(F.avg(schema.LABEL_COLUMN).alias("churn_rate"))
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return metrics.join(rates, list(by)).select(name.alias("delivery_month"), "months_after", "rows", "churn_rate",
                                                "accuracy", "log_loss", "recall")


# --- scores over time -------------------------------------------------------------------------
SCORE_BINS = 10


def score_distribution(scores: DataFrame, files: DataFrame) -> DataFrame:
    """Share of each probability bin per delivery month and its stability index against the first month.

    ``files`` has the arrival time of each scoring file.
    """
    month = utc_month(scores.sparkSession, F.col(schema.ARRIVAL_COLUMN)).alias("delivery_month")
    number = F.least(F.floor(F.col("churn_probability") * SCORE_BINS).cast("int") + 1, F.lit(SCORE_BINS)).alias("bin")
    counts = scores.groupBy(schema.SOURCE_FILE_COLUMN, number).count().join(files, schema.SOURCE_FILE_COLUMN) \
        .groupBy(month, "bin").agg(F.sum("count").alias("rows"))
    every = counts.groupBy("delivery_month").agg(F.sum("rows").alias("month_rows")).withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(SCORE_BINS))))
    filled = every.join(counts, ["delivery_month", "bin"], "left").fillna(0, "rows").withColumn(
        "share", F.col("rows") / F.col("month_rows"))
    first = F.first("share").over(Window.partitionBy("bin").orderBy("delivery_month"))  # one row a month
    now, then = (F.greatest(c, F.lit(0.0001)) for c in (F.col("share"), first))
    terms = filled.withColumns({"share_change": F.col("share") - first, "term": (now - then) * F.log(now / then)})
    return terms.select("delivery_month", "bin", "month_rows", "rows", "share", "share_change",
                        F.sum("term").over(Window.partitionBy("delivery_month")).alias("psi"))


def score_distribution_by_month(spark: SparkSession, data_dir: str, presets: DataFrame | None = None) -> DataFrame:
    """How churn probabilities of each delivery month differ from the first month's."""
    files = extracts.scoring_extract(spark, data_dir).groupBy(schema.SOURCE_FILE_COLUMN).agg(
        F.min(schema.ARRIVAL_COLUMN).alias(schema.ARRIVAL_COLUMN))
    return score_distribution(batch_score_subscribers(spark, data_dir, presets), files)


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """What is known of each scored account and file: the outcome that was reported last."""
    return outcomes.where("churned IS NOT NULL").groupBy(schema.SOURCE_FILE_COLUMN, schema.KEY_COLUMN).agg(
        F.max(F.struct("reported_at", "churned"))["churned"].alias("churned"))


def account_scores(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each scored account and file with its highest probability and its outcome, if known; without the placeholder account."""
    by = [schema.SOURCE_FILE_COLUMN, schema.KEY_COLUMN]
    highest = scores.where(F.col(schema.KEY_COLUMN) != schema.PLACEHOLDER_ACCOUNT).groupBy(*by).agg(
        F.max("churn_probability").alias("churn_probability"))
    return highest.join(latest_outcomes(outcomes), by, "left")


def retention_precision(scores: DataFrame, outcomes: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Precision and recall of the accounts listed in each scoring file, as far as outcomes are known."""
    accounts = account_scores(scores, outcomes).withColumn("is_listed", F.col("churn_probability") > threshold)
    hit = F.col("is_listed") & (F.col("churned") == 1)
    counted = accounts.groupBy(schema.SOURCE_FILE_COLUMN).agg(
        F.count(F.lit(1)).alias("accounts"), F.count("churned").alias("observed"),
        F.count_if(F.col("churned") == 1).alias("churners"), F.count_if("is_listed").alias("listed"),
        F.count_if(hit).alias("true_positives"),
        F.count_if(F.col("is_listed") & (F.col("churned") == 0)).alias("false_positives"))
    return counted.withColumns({
        "precision": F.try_divide("true_positives", F.col("true_positives") + F.col("false_positives")),
        "recall": F.try_divide("true_positives", "churners")})


def retention_list_precision(spark: SparkSession, data_dir: str, presets: DataFrame | None = None) -> DataFrame:
    """How many of the accounts listed for retention did leave, per scoring file."""
    return retention_precision(batch_score_subscribers(spark, data_dir, presets),
                               extracts.read_table(spark, data_dir, "churn_outcomes"))
