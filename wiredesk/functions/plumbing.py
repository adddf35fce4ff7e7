"""Expressions that control query optimization without changing results."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column | str) -> Column:
    """Block predicate pushdown so downstream filters don't re-evaluate ``value``. Use in a separate select.

    The optimizer pushes a filter below a projection by inlining the projected expression, which would run a
    parser or tokenizer twice. Filters on a generator's output cannot be pushed below it.
    """
    return F.explode(F.array(value))
