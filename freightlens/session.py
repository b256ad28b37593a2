"""Session settings and the shared folder that jobs write to.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``
(or, when set, ``spark.freightlens.outputDir``), which every executor can
reach. Only a single-machine (``local``) session without either setting
falls back to a temporary folder on that machine; on a cluster a missing
setting is an error, never a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.freightlens.outputDir"

# Settings the library is written for. Adaptive execution re-plans joins from
# measured sizes (broadcasting a dimension only when it is actually small),
# splits skewed partitions of hot customers, and coalesces small shuffles.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and checkpoints."""
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own disk is the shared folder.
        folder = tempfile.mkdtemp(prefix="freightlens-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared folder configured: set spark.checkpoint.dir (or "
        f"{OUTPUT_DIR_KEY}) to a folder every executor can reach"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/freightlens/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder if it is unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/freightlens/checkpoints")
