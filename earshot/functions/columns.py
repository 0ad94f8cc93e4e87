"""Shared helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row regardless of how often it is referenced.

    Spark does not eliminate common subexpressions inside lambdas, so a direct reference would be recomputed for each
    array element.
    """
    return transform(array(value), lambda x: func(x))[0]
