"""Streaming readers over folders of arriving Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    with_arrival: bool = False,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``file_glob``, oldest first.

    By default each micro-batch takes every file that has arrived;
    ``max_files_per_trigger`` caps a batch to bound its size.

    With ``with_arrival`` each row carries where it arrived: the file's
    modification time and path and its row position in the file.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(folder)
    if with_arrival:
        df = df.select(
            *schema.fieldNames(),
            F.col("_metadata.file_modification_time").alias("_file_time"),
            F.col("_metadata.file_path").alias("_file_path"),
            F.col("_metadata.row_index").alias("_row_index"),
        )
    return df


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to process everything present, then stop."""
    query.awaitTermination()
    query.stop()
