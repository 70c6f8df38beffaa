"""Expressions for parsing RFC 4180 CSV records and field values. All functions take and return SQL strings."""

from __future__ import annotations

from riskframe.functions.sql_text import text_literal

# Field values treated as null, regardless of column type.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Regex for each non-string type, in type inference order.
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*+),'


def is_well_quoted(record: str) -> str:
    """Check that every quote opens a field, closes a field, or is escaped by doubling inside one."""
    return rf"""(NOT contains({record}, '"') OR concat({record}, ',') RLIKE r'\A(?:{_FIELD_AND_COMMA})*+\z')"""


def split_record(record: str) -> str:
    """Split a correctly quoted record into an array of unquoted fields."""
    fields = f"regexp_extract_all(concat({record}, ','), r'{_FIELD_AND_COMMA}', 1)"
    unquoted = """IF(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    return f"""IF(contains({record}, '"'), transform({fields}, f -> {unquoted}), split({record}, ','))"""


def null_if_missing(field: str) -> str:
    """Replace any value in ``MISSING_TOKENS`` with null."""
    return f"IF({field} IN ({', '.join(map(text_literal, MISSING_TOKENS))}), NULL, {field})"


def parse_value(field: str, type_name: str) -> str:
    """Cast a field to the given type, returning null if the cast fails or the type's pattern does not fully match."""
    if type_name == "string":
        return field
    cast_expr = f"try_cast({field} AS {type_name})"
    if type_name not in TYPE_PATTERNS:
        return cast_expr
    return rf"IF({field} RLIKE r'\A{TYPE_PATTERNS[type_name]}\z', {cast_expr}, NULL)"


def compatible_type_mask(field: str) -> str:
    """Return a bitmask of compatible types, one bit per ``TYPE_PATTERNS`` entry, or null for a null field."""
    is_bigint, is_double, is_boolean = (
        f"{parse_value(field, name)} IS NOT NULL" for name in TYPE_PATTERNS
    )
    return (
        f"CASE WHEN {field} IS NULL THEN NULL "
        f"WHEN {is_bigint} THEN 1 | 2 WHEN {is_double} THEN 2 WHEN {is_boolean} THEN 4 ELSE 0 END"
    )


def infer_type(type_mask: str) -> str:
    """Aggregate ``compatible_type_mask`` values into the narrowest common type, or double if all are null."""
    common_mask = f"coalesce(bit_and({type_mask}), 2)"
    return f"CASE {common_mask} WHEN 1 | 2 THEN 'bigint' WHEN 2 THEN 'double' WHEN 4 THEN 'boolean' ELSE 'string' END"
