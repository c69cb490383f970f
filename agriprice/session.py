"""Session settings and the shared working folder.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage visible to every
executor). Only a local-mode session without that setting gets a fresh
temporary folder, because there the driver's disk is the only disk.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC dates, AQE re-planning and skew handling.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files once their DataFrames are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "agriprice", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the package's defaults; ``extra`` overrides them."""
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). When it is
    unset and the session runs in local mode, a new temporary folder is made and
    registered; on a cluster an unset folder is an error, since a machine-local
    folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="agriprice-ckpt-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/agriprice/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder of a job's tables for one input, the same in every run."""
    return f"{checkpoint_root(spark)}/agriprice/{job}/{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"


def cut_lineage(df):
    """Materialise a DataFrame with a reliable checkpoint in the shared folder.

    Survives the loss of executors (unlike a local checkpoint) and keeps later
    plans short.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
