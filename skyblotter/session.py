"""Session-level helpers: where jobs keep their tables and cut lineage."""

import hashlib
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """Shared folder for written tables, stream checkpoints and cut lineage.

    This is the cluster's ``spark.checkpoint.dir``, or else the SparkContext's checkpoint
    folder. Only a session that runs on a single machine may go without: it gets a
    temporary folder.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="skyblotter-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared folder, so that lost executors don't matter."""
    storage_root(df.sparkSession)
    return df.checkpoint()


def job_root(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one job over one input folder within one deployment.

    Reruns in the same deployment reuse it: tables are overwritten, and streams resume from
    their checkpoints. ``spark.skyblotter.deployment`` names the deployment; without it, each
    application is one of its own and starts from a clean folder.
    """
    deployment = spark.conf.get("spark.skyblotter.deployment", None) or spark.sparkContext.applicationId
    token = hashlib.sha1(f"{source}|{deployment}".encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/skyblotter/{job}/{token}"
