"""Null-safe predicates, and helpers for building SQL strings and converting them to columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Column or a SQL expression string, such as a plain column name.
Expression = Column | str


def as_column(expression: Expression) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_true(condition: Expression) -> Column:
    """Treat a null condition as false, so that negating it keeps rows with missing values."""
    return F.equal_null(as_column(condition), F.lit(True))


def only_if(condition: Column, value: Column) -> Column:
    """Return ``value`` if the condition is true, otherwise null.

    This generates less code than ``when``. That matters on wide tables, since the JVM won't compile a huge method.
    """
    return F.call_function("if", condition, value, F.lit(None))


def any_of(conditions: Iterable[Expression]) -> Column:
    """Check whether any condition is true. The result is never null, and is false if there are no conditions."""
    columns = [as_column(condition) for condition in conditions]
    return is_true(reduce(operator.or_, columns)) if columns else F.lit(False)
