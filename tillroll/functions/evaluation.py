"""Helpers that prevent Spark from re-evaluating an expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, however many downstream filters reference it.

    Predicate pushdown inlines an ordinary column expression into every filter, but the
    optimizer cannot push those filters through a generator.
    """
    return F.explode(F.array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if an array function reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
