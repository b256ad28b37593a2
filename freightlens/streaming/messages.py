"""Taking each change message from a stream once, whenever its copies arrive.

Structured Streaming keeps, for every ``change_id``, the copy that arrived
first: a running ``min`` in its own state store, with a partial aggregate
before the shuffle. A batch gives back the ids it touched; those seen for the
first time are new messages. A later copy therefore has no effect, even if it
differs. State is kept for as long as the feed lives, so a large feed should
use the RocksDB state store, which holds it on disk.

The new messages of a batch are stored in a folder of its number before they
are used. A batch that is replayed after a stop writes the same folder again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from freightlens.operators.changes import copy_order
from freightlens.schemas import SHIPMENT_CHANGES


def _batch_path(log: str, epoch: int) -> str:
    return f"{log}/v{epoch:08d}"


def message_schema(wanted: Iterable[str]) -> T.StructType:
    return T.StructType([SHIPMENT_CHANGES[c] for c in ("change_id", *wanted)])


def first_copies(stream: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Each touched message of a batch: change_id, the columns ``wanted`` of its first copy, and whether it is new.

    The time of the batch is the same for all of its rows, also when it is replayed.
    """
    timed = stream.withColumn("taken_at", F.current_timestamp())
    copy = F.min(F.struct(*copy_order(wanted))).alias("m")
    new = (F.min("taken_at") == F.max("taken_at")).alias("is_new")
    return timed.groupBy("change_id").agg(copy, new).select("change_id", *[f"m.{c}" for c in wanted], "is_new")


def start_once(stream: DataFrame, wanted: Iterable[str], log: str, checkpoint: str,
               handle: Callable[[DataFrame, int], None], available_now: bool = True,
               query_name: str | None = None) -> StreamingQuery:
    """Starts a query that gives ``handle`` the new messages of each batch, and the batch's number.

    With ``available_now`` it consumes what has landed and stops; otherwise it runs on.
    """
    spark, wanted = stream.sparkSession, tuple(wanted)

    def run(batch: DataFrame, epoch: int) -> None:
        batch.filter("is_new").drop("is_new").write.mode("overwrite").parquet(_batch_path(log, epoch))
        handle(spark.read.schema(message_schema(wanted)).parquet(_batch_path(log, epoch)), epoch)

    writer = (
        first_copies(stream, wanted).writeStream.outputMode("update").foreachBatch(run).option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def logged(spark: SparkSession, log: str, wanted: Iterable[str]) -> DataFrame:
    """All messages taken so far, one row per change_id."""
    return spark.read.schema(message_schema(wanted)).option("recursiveFileLookup", "true").parquet(log)
