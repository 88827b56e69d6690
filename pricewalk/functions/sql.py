"""Building blocks for SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

Scalar = bool | int | float | str | date | None


def literal(value: Scalar) -> str:
    """Format a value as a SQL literal. Floats are typed as doubles rather than decimals."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{value}')"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            )
            return f"'{escaped}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def array(items: Iterable[str]) -> str:
    """Return an array of the given expressions."""
    return f"array({', '.join(items)})"


def struct(**fields: str) -> str:
    """Return a struct with one field per keyword argument."""
    pairs = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def let(body: str, **bindings: str) -> str:
    """Return ``body`` with each binding evaluated once; a binding may reference earlier ones.

    Spark does not eliminate common subexpressions inside lambdas, so a value used in one is
    otherwise recomputed for every element. Aggregating an empty array passes the initial value
    directly to the finish lambda, which is the cheapest way to bind a variable in Spark SQL.
    """
    for name, value in reversed(bindings.items()):
        body = f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"
    return body


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Return whether ``value`` is in ``choices``, where ``None`` matches null."""
    choices = list(choices)
    literals = ", ".join(literal(choice) for choice in choices if choice is not None)
    predicate = f"{value} IN ({literals})" if literals else "false"
    return f"({predicate} OR {value} IS NULL)" if None in choices else predicate


def case_when(conditions: dict[str, str], otherwise: str | None = None) -> str:
    """Return the label of the first matching condition, or ``otherwise`` if none matches."""
    branches = " ".join(
        f"WHEN {cond} THEN {literal(label)}" for label, cond in conditions.items()
    )
    fallback = f"string({literal(otherwise)})"
    return f"CASE {branches} ELSE {fallback} END" if conditions else fallback
