"""SQL expressions shared by the corpus operators."""

from __future__ import annotations

import json

from pricewalk.functions.sql import literal

WHITESPACE = " \t\n\v\f\r"

TEXT = "coalesce(text, '')"
# Spark accepts malformed UTF-8, but Arrow's string functions reject it.
VALID_TEXT = f"make_valid_utf8({TEXT})"
WORD_COUNT = rf"bigint(regexp_count({TEXT}, r'[^\x20\x09-\x0D]+'))"


def constant(value: list | dict, sql_type: str) -> str:
    """Encode nested lists and dictionaries as one JSON literal, which Spark parses once per query."""
    return f"from_json({literal(json.dumps(value))}, '{sql_type}')"


def uniform(*values: str) -> str:
    """Return SQL that hashes ``values`` to a deterministic uniform value in the open interval (0, 1)."""
    return (
        f"((shiftrightunsigned(xxhash64({', '.join(values)}), 12) + 0.5D) / {2**52}D)"
    )
