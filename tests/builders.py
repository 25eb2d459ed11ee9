"""Builders for small test input tables. All locations, readings and documents are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from galewatch.schemas import TABLE_SCHEMAS
from galewatch.sources.inputs import table_path

START = datetime(2024, 3, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the UTC time at the given offset from ``START``."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def text(time: datetime) -> str:
    return time.isoformat(" ", "seconds")


def build_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. Missing values are null, but a leading bigint id column defaults to the row index."""
    fields = [column.split() for column in schema.split(",")]
    first_column, first_type = fields[0]
    rows_with_ids = [
        {first_column: index, **row} if first_type == "bigint" else row
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        rows_with_ids,
        pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields]),
    )


def create_dataframe(
    spark: SparkSession, table_or_schema: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from ``rows``, given an input table name or a DDL schema string."""
    return spark.createDataFrame(
        build_arrow_table(TABLE_SCHEMAS.get(table_or_schema, table_or_schema), rows)
    )


def write_tables(
    folder: str, tables: Mapping[str, Sequence[Mapping]], files: int = 1
) -> str:
    """Write every input table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = build_arrow_table(schema, tables.get(name, ()))
        path = table_path(folder, name)
        os.makedirs(path)
        for part in range(files):
            row_indices = pa.array(range(part, table.num_rows, files), pa.int64())
            pq.write_table(table.take(row_indices), f"{path}/{part}.parquet")
    return folder


def message(
    arrived_at: datetime = START, key: bytes | None = None, **fields: object
) -> dict:
    return {"key": key, "value": json.dumps(fields).encode(), "arrived_at": arrived_at}


def reading(station_id: str, time: datetime, **measures: object) -> dict:
    values = {
        name: None if value is None else str(value) for name, value in measures.items()
    }
    return {"station_id": station_id, "dh_utc": text(time), "loaded_at": time, **values}


def station(
    station_id: str,
    latitude: float | None,
    longitude: float | None,
    name: str | None = None,
) -> dict:
    return {
        "station_id": station_id,
        "name": name,
        "latitude": latitude,
        "longitude": longitude,
    }
