"""Strict CSV field parsing and type casting.

Spark's CSV parser is lenient: it repairs malformed quotes, accepts ``NaN`` or ``1.5f`` as
numbers and silently drops blank lines. Sales used for pricing must be valid or quarantined, so
fields are parsed and cast by these rules instead:

- Fields are comma-delimited and never span lines.
- A field containing a comma or quote is enclosed in double quotes, with inner quotes doubled.
- Whitespace is not trimmed, a backslash is not an escape character, and an empty field is null.
"""

from pricewalk.functions.numeric import finite_or_null
from pricewalk.functions.sql import literal

# The quantifiers are possessive, so a field of any length matches without backtracking.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = _INTEGER_PATTERN + r"(?:\.\d+)?(?:[eE][+-]?\d+)?"

# Accepted format for each SQL type, ordered from the narrowest type to the widest.
TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "float": _DECIMAL_PATTERN,
    "double": _DECIMAL_PATTERN,
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
}


def _matches(text: str, pattern: str) -> str:
    anchored_pattern = rf"\A{pattern}\z"
    return f"regexp_like({text}, {literal(anchored_pattern)})"


def split_fields(line: str) -> str:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_split = (
        f"regexp_extract_all(concat({line}, ','), {literal(f'({_FIELD_PATTERN}),')})"
    )
    return (
        f"CASE WHEN NOT contains({line}, '\"') THEN split({line}, ',')"
        f" WHEN {_matches(line, f'{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+')} THEN {quoted_split} END"
    )


def unquote_field(field: str) -> str:
    """Return a field's unquoted, unescaped value, or null if it is empty."""
    unquoted = f"replace(substr({field}, 2, length({field}) - 2), '\"\"', '\"')"
    return f"nullif(IF(startswith({field}, '\"'), {unquoted}, {field}), '')"


def try_cast_strict(text: str, sql_type: str) -> str:
    """Cast ``text`` to ``sql_type``, returning null if it is malformed or out of range."""
    if sql_type == "string":
        return text
    cast_value = f"try_cast({text} AS {sql_type})"
    checked_value = (
        finite_or_null(cast_value) if sql_type in ("float", "double") else cast_value
    )
    return f"IF({_matches(text, TYPE_PATTERNS[sql_type])}, {checked_value}, NULL)"
