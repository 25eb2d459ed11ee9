"""Readers for the input tables and manually maintained lists. Schemas are declared, never inferred."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from galewatch import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder using the schema of the input table ``name``."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return read_path(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path`` recursively, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream."""
    return stream_files(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def read_response_files(
    reader: DataFrameReader | DataStreamReader, path: str, name: str
) -> DataFrame:
    """Read ``city_responses`` or ``station_responses`` saved as one file per response.

    A file's modification time is used as the request time. For city responses, the parent folder name
    is the requested city. Pass ``spark.read``, or ``spark.readStream`` to stream new files.
    """
    files_df = reader.text(path, wholetext=True, recursiveFileLookup=True)
    file_path = F.col("_metadata.file_path")
    folder_name = F.url_decode(
        F.replace(
            F.split_part(file_path, F.lit("/"), F.lit(-2)), F.lit("+"), F.lit("%2B")
        )
    )
    responses_df = files_df.select(
        F.xxhash64(file_path).alias("response_id"),
        folder_name.alias("city"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )
    return responses_df.select(StructType.fromDDL(schemas.TABLE_SCHEMAS[name]).names)


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read a manually maintained text file, such as the station catalogue, as one row per line."""
    return spark.read.text(path).toDF(column)


def listed(spark: SparkSession, column: str, values: str | Iterable[str]) -> DataFrame:
    """Create a single-column DataFrame from one or more strings."""
    value_list = [values] if isinstance(values, str) else list(values)
    return spark.range(1).select(
        F.explode(F.lit(value_list).cast("array<string>")).alias(column)
    )
