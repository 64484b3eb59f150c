"""Where jobs keep checkpoints and stored outputs.

A cluster names one shared folder in ``spark.checkpoint.dir``; every executor can read it, so
checkpoints, stream state and stored tables of the jobs live under it. Only a local session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints and job outputs."""
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="kassa-")
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has a reliable folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for one job over one input folder, under the shared folder."""
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/kassa/{job}/{tag}"
