"""Column expressions that use only built-in Spark functions and work on batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do. Columns are returned unchanged."""
    return F.col(value) if isinstance(value, str) else value
