"""Column contract: which columns to parse, keep, allow null and fill.

The contract is small configuration (one entry per subscriber column) that
generates Spark ``Column`` expressions. It is read once from the
``column_rules`` table, whose size is fixed by the schema, not by the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from churnwise import schema

SPARK_TYPES: dict[str, T.DataType] = {
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}

PARSE_ROLE = "parse_decimal_comma"
KEEP_ROLE = "keep"

# A contract table larger than this is not a column contract.
MAX_CONTRACT_COLUMNS = 10_000


def type_name(data_type: T.DataType) -> str:
    """Short SQL name of a Spark type: double, int, bigint, string, timestamp."""
    return data_type.simpleString()


@dataclass(frozen=True)
class ColumnRule:
    position: int
    name: str
    role: str
    silver_type: str
    nullable: bool
    fill_value: str | None = None
    flag_column: str | None = None


@dataclass(frozen=True)
class ColumnContract:
    """The subscriber layout of silver and gold."""

    rules: tuple[ColumnRule, ...]
    flags: tuple[tuple[str, str], ...] = field(default=schema.MISSING_FLAGS)
    label: str = schema.LABEL_COLUMN
    key: str = schema.KEY_COLUMN

    @classmethod
    def default(cls) -> ColumnContract:
        fills = dict(schema.FILL_VALUES)
        flags = {src: flag for flag, src in schema.MISSING_FLAGS}
        rules = []
        for i, name in enumerate(schema.DECIMAL_COMMA_COLUMNS):
            rules.append(ColumnRule(i + 1, name, PARSE_ROLE, "double", False))
        offset = len(rules)
        for i, (name, typ) in enumerate(schema.KEPT_COLUMNS):
            rules.append(ColumnRule(offset + i + 1, name, KEEP_ROLE, typ, name in fills,
                                    fills.get(name), flags.get(name)))
        return cls(tuple(rules))

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> ColumnContract:
        """Read the contract from a ``column_rules`` table.

        The flag columns are ordered as gold lays them out (``schema.MISSING_FLAGS``
        first, then any other flag in position order).
        """
        rows = rules_df.orderBy("position").limit(MAX_CONTRACT_COLUMNS + 1).collect()
        if len(rows) > MAX_CONTRACT_COLUMNS:
            raise ValueError("column_rules holds more rows than a column contract can")
        rules = tuple(
            ColumnRule(
                int(r["position"]), r["column_name"], r["role"], r["silver_type"],
                bool(r["nullable"]), r["fill_value"], r["flag_column"],
            )
            for r in rows
        )
        for r in rules:
            if r.role not in (PARSE_ROLE, KEEP_ROLE):
                raise ValueError(f"unknown role {r.role!r} for column {r.name}")
            if r.silver_type not in SPARK_TYPES:
                raise ValueError(f"unknown type {r.silver_type!r} for column {r.name}")
        known = [(f, s) for f, s in schema.MISSING_FLAGS]
        declared = [(r.flag_column, r.name) for r in rules if r.flag_column]
        ordered = [f for f in known if f in declared] + [f for f in declared if f not in known]
        return cls(rules, tuple(ordered))

    # --- column lists -------------------------------------------------------
    @property
    def columns(self) -> list[str]:
        return [r.name for r in self.rules]

    @property
    def decimal_columns(self) -> list[str]:
        return [r.name for r in self.rules if r.role == PARSE_ROLE]

    @property
    def kept_columns(self) -> list[str]:
        return [r.name for r in self.rules if r.role == KEEP_ROLE]

    @property
    def nullable_columns(self) -> list[str]:
        return [r.name for r in self.rules if r.nullable]

    @property
    def required_columns(self) -> list[str]:
        return [r.name for r in self.rules if not r.nullable]

    @property
    def fills(self) -> dict[str, object]:
        """Fill constants, already cast to their column's type."""
        out: dict[str, object] = {}
        for r in self.rules:
            if r.fill_value is None:
                continue
            out[r.name] = cast_fill(r.fill_value, r.silver_type, r.name)
        return out

    @property
    def flag_columns(self) -> list[str]:
        return [f for f, _ in self.flags]

    def silver_type(self, name: str) -> str:
        for r in self.rules:
            if r.name == name:
                return r.silver_type
        raise KeyError(name)

    @property
    def silver_schema(self) -> T.StructType:
        return T.StructType([T.StructField(r.name, SPARK_TYPES[r.silver_type]) for r in self.rules])

    @property
    def gold_schema(self) -> T.StructType:
        fields = list(self.silver_schema.fields)
        fields += [T.StructField(f, T.StringType()) for f in self.flag_columns]
        return T.StructType(fields)

    @property
    def landing_schema(self) -> T.StructType:
        """Types of the delivered text: decimal-comma columns stay strings."""
        return T.StructType([
            T.StructField(r.name, T.StringType() if r.role == PARSE_ROLE else SPARK_TYPES[r.silver_type])
            for r in self.rules
        ])

    @property
    def gold_columns(self) -> list[str]:
        return self.columns + self.flag_columns

    def string_columns(self) -> list[str]:
        return [r.name for r in self.rules if r.silver_type == "string"]


def cast_fill(text: str, type_name_: str, column: str) -> object:
    """Cast a fill constant written as text to the column type.

    As Spark's ``fillna`` does, a fractional fill for an integer column is
    truncated (``5.7`` fills an ``int`` column with ``5``).
    """
    try:
        if type_name_ in ("int", "bigint"):
            return int(float(text))
        if type_name_ == "double":
            return float(text)
        if type_name_ == "boolean":
            return text.strip().lower() in ("true", "1", "y", "yes")
    except ValueError as exc:
        raise ValueError(f"fill value {text!r} does not fit column {column} of type {type_name_}") from exc
    return text
