"""Expressions over named conditions, such as the validation rules of a table."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def holds(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false, so the result and its negation cover every row."""
    return coalesce(condition, lit(False))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    return array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )
