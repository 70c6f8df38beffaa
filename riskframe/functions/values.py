"""Expressions for missing values, categories and probabilities. All functions take and return SQL strings."""

from __future__ import annotations

from collections.abc import Iterable

# Sentinel values for missing categories, missing numeric application fields and unseen categories.
MISSING_CATEGORY = "nan"
MISSING_NUMBER = -999
UNSEEN_CODE = -1


def to_category(value: str) -> str:
    """Cast a value to a category string, mapping null to ``MISSING_CATEGORY``."""
    return f"coalesce(CAST({value} AS STRING), '{MISSING_CATEGORY}')"


def to_double(value: str) -> str:
    """Cast a number or boolean to double, replacing NaN with null so that aggregates skip it."""
    return f"nanvl(CAST({value} AS DOUBLE), NULL)"


def double_array(values: Iterable[str]) -> str:
    """Build an array of doubles from numeric expressions."""
    items = ", ".join(f"CAST({value} AS DOUBLE)" for value in values)
    return f"array({items})" if items else "CAST(array() AS ARRAY<DOUBLE>)"


def to_nullable_double_array(values: Iterable[str]) -> str:
    """Build an array of doubles from numeric or boolean expressions, replacing NaN with null."""
    return double_array(map(to_double, values))


def all_not_null(values: Iterable[str]) -> str:
    """Check that all values are non-null."""
    return " AND ".join(f"{value} IS NOT NULL" for value in values)


def year_month(date_text: str) -> str:
    """Extract the yyyy-mm prefix of a date string as a category."""
    return to_category(f"substring({date_text}, 1, 7)")


def logistic(margin: str) -> str:
    """Convert a log-odds margin to a probability."""
    return f"(1 / (1 + exp(-({margin}))))"


def array_mean(values: str) -> str:
    """Return the mean of an array of doubles, summed in array order, or null for an empty array."""
    return f"try_divide(aggregate({values}, 0D, (total, item) -> total + item), size({values}))"


def mean_probability(margins: str) -> str:
    """Compute an ensemble score from an array of margins, converting each to a probability before averaging."""
    return array_mean(f"transform({margins}, each -> {logistic('each')})")


def ntile_bucket(row_number: str, n_rows: str, n_buckets: int) -> str:
    """Return the 1-based NTILE bucket for a 1-based row number.

    Buckets are equal in size, except that the first ``n_rows mod n_buckets`` have one extra row.
    """
    size = f"({n_rows} div {n_buckets})"
    remainder = f"({n_rows} % {n_buckets})"
    large_bucket = f"({row_number} - 1) div ({size} + 1)"
    small_bucket = f"({row_number} - 1 - {remainder}) div greatest({size}, 1)"
    return f"CAST(1 + IF({row_number} <= {remainder} * ({size} + 1), {large_bucket}, {small_bucket}) AS INT)"
