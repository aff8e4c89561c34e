"""Helpers for Spark SQL expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    The optimiser may copy a column's expression into a lambda function that uses it, and
    so compute it again for every element of an array; a lambda's own variable stays as it is.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
