"""Quote and escape identifiers and literals for Spark SQL expressions."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | date | datetime) -> str:
    """Format a string, date or datetime as a SQL literal. Datetimes become `TIMESTAMP_NTZ` in UTC."""
    if isinstance(value, datetime):
        utc = value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
        return f"TIMESTAMP_NTZ '{utc.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    # Escape dollar signs too, because Spark substitutes ${variables} even inside string literals.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def is_one_of(value: str, allowed_values: Iterable[str]) -> str:
    """Build an `IN` predicate over string literals, or `false` if `allowed_values` is empty."""
    in_list = ", ".join(map(literal, allowed_values))
    return f"({value} IN ({in_list}))" if in_list else "false"


def string_array(values: Iterable[str]) -> str:
    """Build an `array<string>` literal, which may be empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns aliased by keyword, for use in `agg`, `groupBy` and `select`."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
