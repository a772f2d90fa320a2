"""Fragments of DuckDB SQL that state, column by column, what the jobs compute.

The SQL constants beside each job are built from these fragments and the
column lists of :mod:`churnwise.schema`; tests run them in DuckDB over the
same Parquet tables and compare the results with the Spark jobs.
"""

from __future__ import annotations

from churnwise import schema

NULLABLE = tuple(name for name, _ in schema.FILL_VALUES)
KEPT = tuple(name for name, _ in schema.KEPT_COLUMNS)
KEPT_TYPES = dict(schema.KEPT_COLUMNS)
REQUIRED = tuple(c for c in schema.DECIMAL_COMMA_COLUMNS + KEPT if c not in NULLABLE)
STRING_COLUMNS = tuple(c for c in KEPT if KEPT_TYPES[c] == "string")
GOLD_STRING_COLUMNS = STRING_COLUMNS + tuple(f for f, _ in schema.MISSING_FLAGS)
NUMERIC_COLUMNS = schema.DECIMAL_COMMA_COLUMNS + tuple(
    c for c in KEPT if KEPT_TYPES[c] != "string" and c != schema.KEY_COLUMN)


def q(name: str) -> str:
    return '"' + name + '"'


def clean_text(col: str) -> str:
    return f"regexp_replace(replace({q(col)}, ',', '.'), '^\\s+|\\s+$', '', 'g')"


def parse(col: str) -> str:
    t = clean_text(col)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) WHEN lower({t}) = 'nan' THEN CAST('NaN' AS DOUBLE) END")


def unreadable(col: str) -> str:
    t = clean_text(col)
    return (f"({q(col)} IS NOT NULL AND NOT regexp_full_match({t}, "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') AND lower({t}) <> 'nan')")


def projected(source: str = "churn_extract", extra: tuple[str, ...] = (),
              kept: tuple[str, ...] = KEPT) -> str:
    cols = [f"{parse(c)} AS {q(c)}" for c in schema.DECIMAL_COMMA_COLUMNS]
    cols += [q(c) for c in kept] + [q(c) for c in extra]
    return f"SELECT {', '.join(cols)} FROM {source}"


def gold_features(source: str = "scoring_extract", extra: tuple[str, ...] = ()) -> str:
    """Gold built from an extract without the label column."""
    kept = tuple(c for c in KEPT if c != schema.LABEL_COLUMN)
    required = tuple(c for c in REQUIRED if c != schema.LABEL_COLUMN)
    silver_rows = f"SELECT * FROM ({projected(source, extra, kept)}) WHERE {required_ok(required)}"
    return _fill(silver_rows, kept, extra)


def required_ok(columns: tuple[str, ...] = REQUIRED) -> str:
    terms = []
    for c in columns:
        if c in schema.DECIMAL_COMMA_COLUMNS:
            terms.append(f"({q(c)} IS NOT NULL AND NOT isnan({q(c)}))")
        else:
            terms.append(f"{q(c)} IS NOT NULL")
    return " AND ".join(terms)


def silver(source: str = "churn_extract", extra: tuple[str, ...] = ()) -> str:
    return f"SELECT * FROM ({projected(source, extra)}) WHERE {required_ok()}"


def gold(source: str = "churn_extract", extra: tuple[str, ...] = ()) -> str:
    return _fill(silver(source, extra), KEPT, extra)


def _fill(silver_sql: str, kept: tuple[str, ...], extra: tuple[str, ...]) -> str:
    fills = dict(schema.FILL_VALUES)
    cols = []
    for c in schema.DECIMAL_COMMA_COLUMNS + kept:
        if c in fills:
            typ = KEPT_TYPES[c]
            value = f"CAST(CAST('{fills[c]}' AS DOUBLE) AS INTEGER)" if typ == "int" else f"'{fills[c]}'"
            cols.append(f"COALESCE({q(c)}, {value}) AS {q(c)}")
        else:
            cols.append(q(c))
    cols += [f"CASE WHEN {q(src)} IS NULL THEN 'Y' ELSE 'N' END AS {q(flag)}"
             for flag, src in schema.MISSING_FLAGS]
    cols += [q(c) for c in extra]
    return f"SELECT {', '.join(cols)} FROM ({silver_sql})"
