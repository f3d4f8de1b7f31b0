"""Quoting and escaping helpers for Spark SQL expression strings.

Expressions over all feed columns are built as SQL strings because every `Column` operation is a JVM call: building
the 67 scores with the Column API takes longer than evaluating them on a small delivery.
"""

from collections.abc import Iterable


def sql_name(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Quote a string as a SQL literal. Dollar signs are escaped to prevent Spark's `${name}` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\044")
        + "'"
    )


def sql_array(columns: Iterable[str]) -> str:
    """Build a SQL array expression from the named columns."""
    return f"array({', '.join(map(sql_name, columns))})"


def sql_texts(values: Iterable[str]) -> str:
    """Build a SQL array expression of string literals."""
    literals = ", ".join(map(sql_text, values))
    return f"array({literals})" if literals else "CAST(array() AS array<string>)"
