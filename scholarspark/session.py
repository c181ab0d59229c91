"""Session-level helpers: table loading, shared work folders and checkpointing.

Jobs never choose a machine-local temporary folder. Intermediate results that must
survive a lost executor are written under the folder the cluster names in
``spark.checkpoint.dir``. Only when a session has no such folder (a laptop or a test)
does the library pick one, under the session's warehouse folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Settings these jobs are written for. Adaptive execution re-plans joins from measured
# sizes, coalesces small shuffle partitions and splits skewed ones; the rest size file
# splits and shuffles for large inputs. Apply with ``recommended_conf`` or on the
# cluster; the jobs stay correct without them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
}


def recommended_conf(spark: SparkSession, overwrite: bool = False) -> dict[str, str]:
    """Apply ``RECOMMENDED_CONF`` to a session (keeping values already set unless
    ``overwrite``); returns what was set."""
    applied = {}
    for key, value in RECOMMENDED_CONF.items():
        if overwrite or spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
            applied[key] = value
    return applied


def table_path(data_dir: str, name: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a data folder.

    Projection and filters applied later reach the scan, so callers select only the
    columns they need and Parquet reads only those.
    """
    return spark.read.parquet(table_path(data_dir, name))


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:  # a remote session has no local context
        return None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Order of preference: the session's ``spark.checkpoint.dir``; the checkpoint folder
    already set on the SparkContext; otherwise ``<warehouse>/_scholarspark``, which is
    then registered as the checkpoint folder so later ``checkpoint()`` calls work.
    """
    sc = _context(spark)
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        # The context appends an application sub-folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{warehouse.rstrip('/')}/_scholarspark"
    if sc is not None:
        sc.setCheckpointDir(folder)
    else:
        spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named output folder for one run of a job."""
    return f"{work_dir(spark)}/outputs/{job}-{uuid.uuid4().hex[:12]}"


def job_output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The output folder of a job over one data folder. It is the same in every run, so a
    rerun overwrites the output of the run before."""
    return f"{work_dir(spark)}/outputs/{job}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared checkpoint folder and cut its lineage.

    Used by iterative jobs (breadth-first search, hierarchy walks) so the plan does not
    double at every step and a lost executor does not replay all earlier steps.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def counted_checkpoint(df: DataFrame) -> tuple[DataFrame, int]:
    """``reliable_checkpoint`` that also returns the row count, observed while the
    checkpoint is written (no second pass over the data)."""
    work_dir(df.sparkSession)
    observation = Observation(f"rows_{uuid.uuid4().hex}")
    stored = df.observe(observation, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    return stored, int(observation.get["rows"])
