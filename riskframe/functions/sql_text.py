"""Helpers for safely formatting Spark SQL identifiers and literals."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

_NEEDS_NO_ESCAPE = re.compile(r"[\w ,.:#/<>+-]*", re.ASCII)


def quote_identifier(name: str) -> str:
    """Quote a column name as an identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each name as an identifier."""
    return [quote_identifier(name) for name in names]


def text_literal(value: str) -> str:
    """Format a string literal that is unaffected by parser settings or variable substitution."""
    if _NEEDS_NO_ESCAPE.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double_literal(value: float) -> str:
    """Format a double literal without losing precision."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
