"""Missing-value predicates: NULL for every column, NaN too for floating columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN when the column is floating point; empty strings are values."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that aggregates skip it."""
    return F.when(~F.isnan(c), c)
