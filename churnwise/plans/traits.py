"""Which subscribers leave, and when: survival by segment and warning patterns among traits."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise import schema
from churnwise.operators.modeling import split_features
from churnwise.operators.ranking import order_statistics
from churnwise.plans.deliveries import DELIVERY
from churnwise.plans.layers import gold_rows
from churnwise.workspace import stored

LEAST_PERCENT = 1  # of all rows that a pattern needs


# --- survival ----------------------------------------------------------------------
def current_subscribers(gold: DataFrame) -> DataFrame:
    """The different gold rows of each account's latest delivery, and all different ones of the placeholder account.

    ``gold`` has the delivery columns, which the result lacks.
    """
    columns = [c for c in gold.columns if c not in DELIVERY]
    delivered = F.struct(schema.ARRIVAL_COLUMN, schema.SOURCE_FILE_COLUMN)
    placeholder = F.col(schema.KEY_COLUMN) == schema.PLACEHOLDER_ACCOUNT
    named = gold.where(~placeholder).withColumn("delivered", delivered)
    latest = named.groupBy(schema.KEY_COLUMN).agg(F.max("delivered").alias("delivered"))
    rows = named.join(latest, [schema.KEY_COLUMN, "delivered"], "left_semi").select(*columns)
    return rows.unionByName(gold.where(placeholder).select(*columns)).distinct()


def survival_curves(subscribers: DataFrame, segments: list[str], months: str = "months", left: str = schema.LABEL_COLUMN) -> DataFrame:
    """Kaplan-Meier estimate of the share still there after each month, for every value of the segment columns."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in segments)
    counts = subscribers.selectExpr(f"stack({len(segments)}, {pairs}) as (column_name, value)", months, left) \
        .groupBy("column_name", "value", months).agg(F.count(F.lit(1)).alias("subscribers"), F.count_if(F.col(left) == 1).alias("leavers"))
    of_group = Window.partitionBy("column_name", "value")  # one row a month
    at_risk = F.sum("subscribers").over(of_group.orderBy(F.desc(months)))
    staying = F.product(1 - F.col("leavers") / F.col("at_risk")).over(of_group.orderBy(months))
    return counts.withColumn("at_risk", at_risk).select("column_name", "value", months, "at_risk", "leavers", staying.alias("survival"))


def subscriber_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subscribers still there after each month of tenure, by each value of gold's text columns."""
    subscribers = current_subscribers(gold_rows(spark, data_dir, DELIVERY))
    _, segments = split_features(subscribers.schema, schema.LABEL_COLUMN, schema.KEY_COLUMN)
    return survival_curves(subscribers, segments)


# --- warning patterns ------------------------------------------------------------------
def quarter_ends(rows: DataFrame, columns: list[str], n: int) -> dict[str, list[float]]:
    """For each numeric column the least values that 25%, 50% and 75% of the n rows don't exceed."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    ranks = [max(1, math.ceil(n * quarter / 4)) for quarter in (1, 2, 3)]
    wanted = rows.sparkSession.createDataFrame([(c, r) for c in columns for r in sorted(set(ranks))], "column_name string, r long")
    found = order_statistics(rows.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, value)"), "column_name", "value", wanted)
    at = {(r["column_name"], r["r"]): r["value"] for r in found.collect()}
    return {c: [at[c, r] for r in ranks] for c in columns}


def _together(batches: Iterable[pa.RecordBatch], ends: dict[str, list[float]], values: dict[str, list[str]],
              label: str) -> Iterator[pa.RecordBatch]:
    """How many rows and leavers of a task have every two traits; traits are numbered column by column."""
    traits = 4 * len(ends) + sum(map(len, values.values()))
    counts = np.zeros((2, traits, traits))
    for batch in batches:
        has, first = np.zeros((batch.num_rows, traits), np.float32), 0
        for column, cuts in ends.items():
            quarter = np.searchsorted(cuts, batch[column].cast(pa.float64()).to_numpy(zero_copy_only=False))
            has[np.arange(batch.num_rows), first + quarter] = 1
            first += 4
        for column, known in values.items():
            place = pc.index_in(batch[column], value_set=pa.array(known, pa.string())).fill_null(-1).to_numpy(zero_copy_only=False)
            has[np.flatnonzero(place >= 0), first + place[place >= 0]] = 1
            first += len(known)
        left = pc.equal(batch[label], 1).to_numpy(zero_copy_only=False)
        counts += has.T @ has, has[left].T @ has[left]
    a, b = np.nonzero(np.triu(counts[0]))
    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (a, b, counts[0][a, b], counts[1][a, b])],
                                     names=["a", "b", "subscribers", "churners"])


def warning_patterns(rows: DataFrame, numeric: list[str], text: list[str], label: str = schema.LABEL_COLUMN) -> DataFrame:
    """Traits, and pairs of them, whose rows leave more often than all rows do and than either trait alone explains.

    A trait is a text column's value or the quarter ('1' to '4') of a numeric one, held
    by a hundredth of the rows at least, so that a column has a hundred at most. Each
    task multiplies a matrix of its rows and traits with itself; rows are never paired.
    """
    spark, order = rows.sparkSession, {c: i for i, c in enumerate(rows.columns)}
    n, churners = rows.agg(F.count(F.lit(1)), F.count_if(F.col(label) == 1)).first()
    frequent = (F.col("subscribers") * 100 >= LEAST_PERCENT * n)
    ends = quarter_ends(rows, numeric, n) if n else {}
    pairs = ", ".join(f"'{c}', `{c}`" for c in text)
    held = rows.selectExpr(f"stack({len(text)}, {pairs}) as (column_name, value)").groupBy("column_name", "value") \
        .agg(F.count(F.lit(1)).alias("subscribers")).where(frequent & F.col("value").isNotNull()).orderBy("column_name", "value").collect()
    values: dict[str, list[str]] = {}
    for r in held:
        values.setdefault(r["column_name"], []).append(r["value"])
    traits = [(c, str(quarter)) for c in ends for quarter in (1, 2, 3, 4)] + [(c, v) for c, known in values.items() for v in known]
    together = stored(rows.select(*ends, *values, label).mapInArrow(
        partial(_together, ends=ends, values=values, label=label), "a long, b long, subscribers long, churners long")
        .groupBy("a", "b").agg(F.sum("subscribers").alias("subscribers"), F.sum("churners").alias("churners")).where(frequent), "traits")
    alone = {r["a"]: r["churners"] / r["subscribers"] for r in together.where("a = b").collect()}
    named = spark.createDataFrame([(i, order[c], c, v, alone.get(i)) for i, (c, v) in enumerate(traits)],
                                  "trait long, place int, column string, value string, rate double")
    overall = F.lit(churners / n if n else None).cast("double")
    one, other = (F.broadcast(named.select(*[F.col(c).alias(f"{side}_{c}") for c in named.columns])) for side in "ab")
    both = together.join(one, F.col("a") == F.col("a_trait")).join(other, F.col("b") == F.col("b_trait")) \
        .where((F.col("a") == F.col("b")) | (F.col("a_column") != F.col("b_column")))
    single, swapped = F.col("a") == F.col("b"), F.col("a_place") > F.col("b_place")

    def side(field: str, first: str, second: str) -> F.Column:
        return F.when(swapped, F.col(f"{second}_{field}")).otherwise(F.col(f"{first}_{field}"))

    rate, base = F.col("churners") / F.col("subscribers"), F.col("baseline_rate")
    return both.withColumn("churn_rate", rate).withColumn(
        "baseline_rate", F.when(single, overall).otherwise(F.greatest(overall, "a_rate", "b_rate"))) \
        .where(F.col("churn_rate") > base).select(
            side("column", "a", "b").alias("column_a"), side("value", "a", "b").alias("value_a"),
            F.when(~single, side("column", "b", "a")).alias("column_b"), F.when(~single, side("value", "b", "a")).alias("value_b"),
            "subscribers", "churners", "churn_rate", "baseline_rate",
            F.when(base > 0, (F.col("churn_rate") - base) / F.sqrt(base * (1 - base) / F.col("subscribers"))).alias("strength"))


def churn_warning_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traits and pairs of traits of gold rows that go with more churn than expected."""
    gold = stored(gold_rows(spark, data_dir), "gold")
    return warning_patterns(gold, *split_features(gold.schema, schema.LABEL_COLUMN, schema.KEY_COLUMN))
