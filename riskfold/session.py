"""Session helpers: the shared work folder used for checkpoints and stored tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_WORK: dict[int, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session (tests, a laptop) without that setting gets a private temporary
    folder, which is then registered as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        _ensure_context_checkpoint(spark, configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master if _has_context(spark) else ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    key = id(spark)
    if key not in _LOCAL_WORK:
        _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="riskfold-")
    path = _LOCAL_WORK[key]
    spark.conf.set("spark.checkpoint.dir", path)
    _ensure_context_checkpoint(spark, path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the work folder for one run of one job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str) -> str:
    """A stable sub-folder of the work folder: reruns of a job replace its content."""
    return f"{work_dir(spark)}/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and drop its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _has_context(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext is not None

    except Exception:
        return False


def _ensure_context_checkpoint(spark: SparkSession, path: str) -> None:
    if not _has_context(spark):
        return
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if path.startswith("/"):
            os.makedirs(path, exist_ok=True)
        sc.setCheckpointDir(path)
