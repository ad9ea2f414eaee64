"""Quoting and escaping of Python values and identifiers for SQL expressions."""

import re
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

type Value = str | int | float | date | datetime


def literal(value: Value) -> str:
    """Format a value as a SQL literal; a datetime becomes a ``TIMESTAMP_NTZ``."""
    if isinstance(value, str):
        # Escape dollar signs too, or Spark would apply variable substitution to ${...}.
        return (
            "'"
            + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value!r}')"
    return str(int(value))


def identifier(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_in(column: str, values: Iterable[Value]) -> str:
    """Build an ``IN`` predicate for ``column``, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(literal, values))
    return f"({column} IN ({literals}))" if literals else "false"


def sql_position(column: str, values: Iterable[Value]) -> str:
    """Build a SQL expression for the 1-based position of ``column`` in ``values``."""
    return f"int(array_position(array({', '.join(map(literal, values))}), {column}))"


def aliased_exprs(**expressions: str | Column) -> list[Column]:
    """Alias expressions for ``select`` or ``agg``, as in ``aliased_exprs(requests="count(*)")``."""
    return [
        F.expr(f"{expr} AS {alias}") if isinstance(expr, str) else expr.alias(alias)
        for alias, expr in expressions.items()
    ]
