"""Column expressions built from native Spark functions, avoiding Python UDF overhead."""

import operator
from collections.abc import Callable, Iterable
from functools import cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression to its keyword name, for use in `select` and `agg`."""
    return [expression.alias(name) for name, expression in expressions.items()]


def built_once(builder: Callable) -> Callable:
    """Cache the expressions returned by `builder` per SparkContext, since building each node requires JVM calls."""
    cached_builder = cache(lambda _, *args: builder(*args))
    return wraps(builder)(
        lambda *args: cached_builder(SparkContext.getOrCreate(), *args)
    )
