"""Small helpers for composing expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, explode, lit, transform


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute ``value``.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    reparse each field for every reference. Filters on a generator's output stay above it, while
    column pruning still applies.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
