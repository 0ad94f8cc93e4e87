"""DataFrame helpers shared across operators."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    With a plain ``withColumn``, the optimizer inlines the expression into every downstream filter and join condition
    that uses it. A generator prevents this while still allowing predicate pushdown on other columns.
    """
    return df.withColumn(name, explode(array(expression)))


def tag_matches(
    df: DataFrame, tag_col: str, conditions: Mapping[int | str, Column]
) -> DataFrame:
    """Evaluate several filters in one scan, emitting each row once per matching condition with that condition's tag."""
    tags = array(*(when(condition, lit(tag)) for tag, condition in conditions.items()))
    matched = df.filter(reduce(or_, conditions.values(), lit(False)))
    return matched.withColumn(tag_col, explode(tags)).filter(col(tag_col).isNotNull())
