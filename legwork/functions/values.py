"""Strict parsing of untrusted strings into typed values.

Spark's casts are lenient: they trim whitespace, and accept `NaN` as a number or `2024` as a timestamp.
Here a string must match its type's pattern before it is cast. Invalid input yields null and never raises.
"""

from legwork.schemas import Field

NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

_WHOLE_NUMBER = r"([+-]?\d++)(?:\.0++)?"
_TYPE_PATTERNS = {
    "int": _WHOLE_NUMBER,
    "bigint": _WHOLE_NUMBER,
    "double": f"({NUMBER})",
    "timestamp_ntz": r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d++)?)",
}


def sql_string_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_value(text: str, field: Field) -> str:
    """Parse `text` as the field's type, returning null if it is invalid."""
    if field.type == "string":
        return text
    matched_text = rf"nullif(regexp_extract({text}, r'^{field.pattern or _TYPE_PATTERNS[field.type]}\z', 1), '')"
    parsed_value = f"try_cast({matched_text} AS {field.type})"
    if field.type == "double":
        return f"nullif(nullif({parsed_value}, double('inf')), double('-inf'))"
    return parsed_value


def violated_rule(text: str, parsed_value: str, field: Field) -> str:
    """Return the validation rule a field violates ('missing', 'type' or 'length'), or null if it is valid."""
    missing_violation = "'missing'" if field.required else "NULL"
    is_too_long = (
        f"length({text}) > {field.max_length}" if field.max_length else "false"
    )
    return f"""CASE
        WHEN {text} IS NULL THEN {missing_violation}
        WHEN {parsed_value} IS NULL THEN 'type'
        WHEN {is_too_long} THEN 'length'
    END"""
