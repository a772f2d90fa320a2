"""Data-quality rules and profiles: rule counts, parse reports, null profiles, quarantine.

Each profile is one aggregation pass with partial (map-side) aggregation: wide
per-column counters are computed in a single ``agg`` and then unpivoted with
``stack``, so the data is read once however many columns are profiled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.contract import ColumnContract
from churnwise.operators.aggregates import every_column
from churnwise.functions.decimal import decimal_text_status, is_nan_text, is_unreadable


def rule_counts(df: DataFrame, rule_name: str, rule_text: str) -> DataFrame:
    """Rows passing and failing a SQL predicate; no row is removed.

    A row where the predicate is null counts as failing, as a quality rule
    counts it.
    """
    passed = F.expr(rule_text)
    return df.agg(
        F.count(F.lit(1)).alias("rows_seen"),
        F.count_if(F.coalesce(passed, F.lit(False))).alias("rows_passed"),
    ).select(
        F.lit(rule_name).alias("rule_name"),
        F.lit(rule_text).alias("rule_text"),
        F.col("rows_seen").cast("bigint").alias("rows_seen"),
        F.col("rows_passed").cast("bigint").alias("rows_passed"),
        (F.col("rows_seen") - F.col("rows_passed")).cast("bigint").alias("rows_failed"),
    )


def long_form(df: DataFrame, columns: list[str], values: dict[str, Callable[[str], Column]]) -> DataFrame:
    """One row per input row and column: ``column_name`` plus one value per entry of ``values``.

    ``values`` maps an output name to a function of the column name giving a
    Column of one fixed type. Profiles then group by ``column_name`` only: the
    generated code stays small however many columns are profiled, and each
    task sends one partial row per column to the shuffle.
    """
    names = list(values)
    structs = [F.struct(F.lit(c).alias("column_name"), *[values[n](c).alias(n) for n in names])
               for c in columns]
    return df.select(F.explode(F.array(*structs)).alias("_v")).select("_v.*")


def decimal_parse_report(df: DataFrame, contract: ColumnContract) -> DataFrame:
    """Per decimal-comma column: rows, null text, parsed numbers, NaN, unreadable."""
    long = long_form(df, contract.decimal_columns, {"status": decimal_text_status})
    status = F.col("status")
    out = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(status == "null").cast("bigint").alias("null_text"),
        F.count_if(status == "parsed").cast("bigint").alias("parsed"),
        F.count_if(status == "nan").cast("bigint").alias("nan_values"),
        F.count_if(status == "unreadable").cast("bigint").alias("unreadable"))
    return every_column(out, contract.decimal_columns, ["rows", "null_text", "parsed", "nan_values", "unreadable"])


def column_null_profile(df: DataFrame, contract: ColumnContract) -> DataFrame:
    """Per subscriber column: rows, nulls, null share, unreadable decimal text."""
    decimal = set(contract.decimal_columns)
    long = long_form(df, contract.columns, {
        "is_null": lambda c: F.col(c).isNull().cast("int"),
        "bad": lambda c: is_unreadable(c).cast("int") if c in decimal else F.lit(None).cast("int"),
    })
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("is_null").cast("bigint").alias("nulls"),
        F.sum("bad").cast("bigint").alias("unreadable"))
    out = every_column(agg, contract.columns, ["rows", "nulls"])
    unreadable = F.when(F.col("column_name").isin(*decimal), F.coalesce(F.col("unreadable"), F.lit(0)))
    return out.select("column_name", "rows", "nulls",
                      F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).alias("null_share"),
                      unreadable.cast("bigint").alias("unreadable"))


def column_cardinality_profile(df: DataFrame, columns: list[str], rsd: float = 0.005) -> DataFrame:
    """Per column: approximate distinct non-null values (HyperLogLog++) and exact nulls.

    Values are compared as text. ``rsd`` is the relative standard deviation of
    the sketch; HyperLogLog++ is exact in practice for small counts.
    """
    long = long_form(df, columns, {"value": lambda c: F.col(c).cast("string")})
    out = long.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("nulls"))
    return every_column(out, columns, ["approx_distinct", "nulls"])


def failure_reasons(df: DataFrame, contract: ColumnContract) -> Column:
    """Every reason a raw row fails silver, as a sorted array of distinct strings.

    'null_churn' for a null label; 'unreadable:<col>' for decimal text that is no
    number; 'missing:<col>' for another required column that is null or NaN
    after parsing.
    """
    decimal = set(contract.decimal_columns)
    reasons: list[Column] = [F.when(F.col(contract.label).isNull(), F.lit("null_churn"))]
    for n in contract.decimal_columns:
        reasons.append(F.when(is_unreadable(n), F.lit(f"unreadable:{n}")))
    for n in contract.required_columns:
        if n == contract.label:
            continue
        if n in decimal:
            missing = F.col(n).isNull() | is_nan_text(n)
        else:
            missing = F.col(n).isNull()
        reasons.append(F.when(missing, F.lit(f"missing:{n}")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*reasons))))
