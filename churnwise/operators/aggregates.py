"""Aggregates over subscriber tables: medians, quantile profiles, summaries, rates.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``),
so each task keeps a small sketch per group and only sketches cross the
shuffle; a group holding a third of all rows costs one sketch merge, not one
overloaded task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative rank error 1 / accuracy of percentile_approx.
DEFAULT_ACCURACY = 10_000

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def approx_median(df: DataFrame, columns: list[str], accuracy: int = DEFAULT_ACCURACY,
                  prefix: str = "median_") -> DataFrame:
    """Ungrouped approximate median of each column, in the column's type; nulls ignored."""
    return df.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(f"{prefix}{c}") for c in columns])


def grouped_median(df: DataFrame, keys: list[str | Column], columns: dict[str, str],
                   count_name: str = "subscribers", accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Row count and approximate medians per group; ``columns`` maps output name to input."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias(count_name)]
    aggs += [F.percentile_approx(src, 0.5, accuracy).alias(out) for out, src in columns.items()]
    return df.groupBy(*keys).agg(*aggs)


def every_column(result: DataFrame, columns: list[str], zeros: list[str]) -> DataFrame:
    """One row per profiled column even when the input has no rows.

    The column list is fixed by the schema, so joining it to the result is a
    join against a tiny table; counts of absent columns become 0.
    """
    names = result.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(result, "column_name", "left").fillna({z: 0 for z in zeros})


def _numbers_long(df: DataFrame, columns: list[str]) -> DataFrame:
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    return df.select(F.explode(F.array(*structs)).alias("_v")).select("_v.*")


def quantile_profile(df: DataFrame, columns: list[str],
                     quantiles: tuple[float, ...] = (0.05, 0.25, 0.5, 0.75, 0.95),
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per column: count of non-null values and approximate quantiles as double.

    The columns are turned into (column_name, value) rows and grouped by name,
    so one small sketch aggregate serves every column.
    """
    names = [f"p{round(q * 100):02d}" for q in quantiles]
    agg = _numbers_long(df, columns).groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("values"),
        F.percentile_approx("value", list(quantiles), accuracy).alias("q"))
    out = agg.select("column_name", "values", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
    return every_column(out, columns, ["values"])


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: count, mean, sample standard deviation, min and max as double."""
    agg = _numbers_long(df, columns).groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"))
    out = agg.select("column_name", "count", "mean",
                     F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"), "min", "max")
    return every_column(out, columns, ["count"])


def melt_strings(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Long form of string columns: one row per input row and column (column_name, value).

    Used ahead of a ``groupBy(column_name, value)``; the partial aggregation
    that follows collapses it per task, so the wide-to-long step never crosses
    the shuffle in full.
    """
    keep = keep or []
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, value)", *[f"`{k}`" for k in keep])


def rate_by_category(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """For each column and value: rows, rows with label 1, and their ratio."""
    long = melt_strings(df, columns, [label])
    return (long.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("subscribers"),
                 F.count_if(F.col(label) == 1).cast("bigint").alias("churners"))
            .withColumn("churn_rate", F.col("churners") / F.col("subscribers")))


def rate_by_group(df: DataFrame, key: Column, key_name: str, label: str,
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """Rows, churners and churn rate per group, plus extra aggregates."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("subscribers"),
            F.count_if(F.col(label) == 1).cast("bigint").alias("churners")]
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    out = df.groupBy(key.alias(key_name)).agg(*aggs)
    return out.withColumn("churn_rate", F.col("churners") / F.col("subscribers"))


def category_shares(df: DataFrame, columns: list[str], side: str | None = None) -> DataFrame:
    """Share of rows holding each value of each column (null is a value of its own).

    The denominator is the sum of the value counts of the same column (and
    side), taken over the already aggregated counts, so no second pass over the
    rows and no join are needed.
    """
    long = melt_strings(df, columns, [side] if side else [])
    scope = ["column_name"] + ([side] if side else [])
    counts = long.groupBy(*scope, "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*scope))
    return counts.withColumn("share", F.col("n") / total)
