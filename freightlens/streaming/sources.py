"""Streaming sources: change messages and carrier CSV lines landing as files.

Both feeds land as Parquet files in a folder, possibly in sub-folders per
delivery (all levels are read). The file source tracks which
files each micro-batch consumed in the query's checkpoint, so a restarted
query resumes after the last committed batch without skipping or
re-reading a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.schemas import CARRIER_LINES, SHIPMENT_CHANGES


def change_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Change messages from ``landing``, oldest files first."""
    return (
        spark.readStream.schema(SHIPMENT_CHANGES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def carrier_line_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Carrier CSV lines (text fields by header name) from ``landing``, oldest files first."""
    return (
        spark.readStream.schema(CARRIER_LINES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
