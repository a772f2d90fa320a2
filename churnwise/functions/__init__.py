"""Column-level functions: parsing, calendar and text helpers."""

from churnwise.functions.decimal import (
    decimal_text_status,
    is_unreadable,
    normalized_decimal_text,
    parse_decimal_comma,
)

__all__ = [
    "decimal_text_status",
    "is_unreadable",
    "normalized_decimal_text",
    "parse_decimal_comma",
]
