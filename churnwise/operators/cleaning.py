"""Bronze to silver to gold: contract projection, row drop, flags and fills.

Every step is a narrow transformation (one ``select`` or one ``where``), so a
refresh of silver and gold from bronze runs as scan-project-filter tasks with
no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.contract import SPARK_TYPES, ColumnContract
from churnwise.functions.decimal import JOIN_CHAR, numbers_pattern, parse_decimal_comma

FLOAT_TYPES = (T.DoubleType, T.FloatType)


class ContractError(ValueError):
    """The input does not carry the columns the contract names."""


def check_columns(df: DataFrame, names: list[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ContractError(f"input lacks contract columns: {', '.join(missing)}")


def project_contract(df: DataFrame, contract: ColumnContract, strict: bool = False,
                     extra: tuple[str, ...] = (), numbers_checked: bool = False) -> DataFrame:
    """Parse the decimal-comma columns and keep the others, in contract order.

    Columns the contract does not name are dropped (``extra`` keeps some, such
    as delivery columns, after the contract's); a missing contract column is an
    error, not a null column. Kept columns are cast to the contract type only if
    they arrive with another type. ``numbers_checked`` says every decimal-comma
    value is already known to be a number, so the parse is a plain cast.
    """
    check_columns(df, contract.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs: list[Column] = []
    for rule in contract.rules:
        target = SPARK_TYPES[rule.silver_type]
        if rule.role == "parse_decimal_comma":
            src = F.col(rule.name)
            if not isinstance(types[rule.name], T.StringType):
                src = src.cast("string")
            if numbers_checked:
                exprs.append(F.translate(src, ",", ".").cast("double").alias(rule.name))
            else:
                exprs.append(parse_decimal_comma(src, strict).alias(rule.name))
        elif types[rule.name] == target:
            exprs.append(F.col(rule.name))
        else:
            exprs.append(F.col(rule.name).cast(target).alias(rule.name))
    exprs += [F.col(c) for c in extra]
    return df.select(*exprs)


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for a floating-point column."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, FLOAT_TYPES):
        return F.col(name).isNull() | F.isnan(F.col(name))
    return F.col(name).isNull()


def required_present(df: DataFrame, columns: list[str]) -> Column:
    """True when none of ``columns`` is null or NaN.

    Written as explicit ``IS NOT NULL`` terms (not ``dropna``) so that Catalyst
    can push the terms on unparsed columns into a Parquet scan.
    """
    terms = []
    for name in columns:
        term = F.col(name).isNotNull()
        if isinstance(df.schema[name].dataType, FLOAT_TYPES):
            term = term & ~F.isnan(F.col(name))
        terms.append(term)
    return reduce(lambda a, b: a & b, terms, F.lit(True))


def dropna_except(df: DataFrame, allowed_null: list[str]) -> DataFrame:
    """Drop rows with null or NaN in any column outside ``allowed_null``."""
    required = [c for c in df.columns if c not in set(allowed_null)]
    return df.where(required_present(df, required))


def flag_missing(df: DataFrame, flags: list[tuple[str, str]]) -> DataFrame:
    """Add ``flag = 'Y'`` where the source column is null, else ``'N'``.

    Only null counts as missing here (a NaN is not flagged), as in the gold
    table's definition. Run it before filling.
    """
    return df.withColumns({
        flag: F.when(F.col(src).isNull(), F.lit("Y")).otherwise(F.lit("N")) for flag, src in flags
    })


def fill_constants(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace null (and NaN in float columns) with a constant per column.

    Fills are cast to the column's type. One projection, so the optimizer folds
    it with its neighbours.
    """
    check_columns(df, list(values))
    replaced = {}
    for name, value in values.items():
        data_type = df.schema[name].dataType
        fill = F.lit(value).cast(data_type)
        replaced[name] = F.when(is_missing(df, name), fill).otherwise(F.col(name))
    return df.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in df.columns])


def raw_required_present(df: DataFrame, contract: ColumnContract) -> Column:
    """Silver's row rule evaluated on the raw delivered columns.

    A decimal-comma value is present after parsing exactly when its text is a
    number, so the rule needs no parsed value and runs before the projection
    (Catalyst then never copies the parse expressions into the filter). The
    required decimal-comma columns are checked together: each must be non-null
    (a term the Parquet scan receives), and their texts joined by a control
    character must match one anchored pattern of that many numbers. A value
    holding the joining character is no number and breaks the count, so the
    combined test is exact. The plain ``IS NOT NULL`` terms on kept columns
    also reach the scan.
    """
    decimal = [c for c in contract.required_columns if c in set(contract.decimal_columns)]
    terms = [F.col(c).isNotNull() for c in decimal]
    if decimal:
        joined = F.concat_ws(JOIN_CHAR, *[F.col(c).cast("string") for c in decimal])
        terms.append(joined.rlike(numbers_pattern(len(decimal), JOIN_CHAR)))
    for name in contract.required_columns:
        if name in decimal:
            continue
        term = F.col(name).isNotNull()
        if isinstance(df.schema[name].dataType, FLOAT_TYPES):
            term = term & ~F.isnan(F.col(name))
        terms.append(term)
    return reduce(lambda a, b: a & b, terms, F.lit(True))


def silver_table(bronze: DataFrame, contract: ColumnContract, strict: bool = False,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Silver: rows with every required value present, projected to the contract.

    A value that parses to null (unreadable text) drops its row too.
    """
    check_columns(bronze, contract.columns)
    kept = bronze.where(raw_required_present(bronze, contract))
    # Every decimal-comma column is required, so the kept rows hold numbers only.
    checked = set(contract.decimal_columns) <= set(contract.required_columns)
    return project_contract(kept, contract, strict, extra, numbers_checked=checked)


def gold_table(silver: DataFrame, contract: ColumnContract, extra: tuple[str, ...] = ()) -> DataFrame:
    """Gold: silver's columns, the missing-value flags, then the constant fills."""
    flagged = flag_missing(silver, list(contract.flags))
    filled = fill_constants(flagged, contract.fills)
    return filled.select(*contract.gold_columns, *extra)


def scoring_table(extract: DataFrame, contract: ColumnContract, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean unlabelled rows as gold is built; the label is not required.

    The label column is absent from a scoring extract; rows are dropped only for
    a missing required feature, then flagged and filled.
    """
    return gold_table(silver_table(extract, feature_contract(contract), extra=extra),
                      feature_contract(contract), extra)


def feature_contract(contract: ColumnContract) -> ColumnContract:
    """The contract without its label column."""
    return ColumnContract(tuple(r for r in contract.rules if r.name != contract.label),
                          contract.flags, contract.label, contract.key)
