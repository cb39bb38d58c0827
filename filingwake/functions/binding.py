"""Let-binding to avoid re-evaluating expensive subexpressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]
