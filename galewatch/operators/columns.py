"""Add expensive columns so that each is evaluated only once per row.

Predicate pushdown moves a filter below its projection and inlines the projected expression into
the filter, which repeats expensive work such as JSON parsing or regex matching. Filters on a
generator's output cannot be pushed down, so these helpers add columns through a single-row generator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.functions import ColumnOrName
from galewatch.functions.documents import parse_json_object


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown so later filters do not recompute them."""
    passthrough_columns = [name for name in rows.columns if name not in columns]
    new_columns = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(*passthrough_columns, F.inline(F.array(new_columns)))


def with_parsed_json(
    rows: DataFrame,
    json_col: ColumnOrName,
    schema: str,
    verbatim_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse ``json_col`` into a ``document`` column, which is null unless the input is exactly one JSON object.

    String fields listed in ``verbatim_fields`` preserve the original formatting of numbers, such as ``74.50``.
    """
    return with_columns_no_pushdown(
        rows, document=parse_json_object(json_col, schema, verbatim_fields)
    )


def explode_records(*records: dict[str, Column]) -> Column:
    """Return a generator expression that expands each input row into one row per record.

    Unlike ``unpivot``, it preserves the input partitioning, so a subsequent window or aggregation
    can avoid another shuffle.
    """
    structs = (
        F.struct(*(value.alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))
