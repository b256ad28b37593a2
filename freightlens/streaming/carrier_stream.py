"""Ingesting carrier CSV lines as they land, exactly once.

Each micro-batch of lines is parsed (``sources.carrier_csv``) and appended to
one Parquet file sink partitioned by outcome: ``outcome=accepted`` holds
typed fact rows, ``outcome=quarantined`` the failing lines with their file,
line number, failing field names and original text. The file sink commits
each batch's files in its own log together with the source offsets in the
checkpoint, so after a stop the query resumes without losing or duplicating
a line, and readers never see files of an unfinished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightlens.schemas import FACT_COLUMNS
from freightlens.sources.carrier_csv import FAILED, PARSED_OK, parse_lines


def tag_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines with an ``outcome`` column: accepted or quarantined."""
    parsed = parse_lines(lines)
    outcome = F.when(F.col(PARSED_OK), F.lit("accepted")).otherwise(F.lit("quarantined"))
    return parsed.withColumn("outcome", outcome).drop(PARSED_OK)


def start_carrier_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (
        tag_lines(stream)
        .writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("outcome")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def accepted_rows(spark: SparkSession, out: str) -> DataFrame:
    """The appended fact rows (read through the sink's log: committed batches only)."""
    return spark.read.parquet(out).filter(F.col("outcome") == "accepted").select(*FACT_COLUMNS)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(out).filter(F.col("outcome") == "quarantined")
    return rows.select("source_file", "line_no", FAILED, "raw.*")
