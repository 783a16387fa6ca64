"""Column expressions that accept column names or SQL strings and run entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

type Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert a column name or SQL string to a Column; return a Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expression) -> list[Column]:
    """Convert each expression to a Column aliased to its keyword argument name."""
    return [
        (
            F.expr(f"{expression} AS {name}")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]
