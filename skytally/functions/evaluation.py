"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Wrap a `withColumn` expression so it is evaluated once per row, even if downstream filters reference it.

    Predicate pushdown moves a filter through a projection by inlining the expressions it references,
    but never inlines the output of a generator.
    """
    return F.explode(F.array(expression))
