"""Where jobs keep their durable state: checkpoints, stored results, models.

All of it lives under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``).  Only a local-mode session without one
gets a fresh temporary folder, as tests and single-machine runs need.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored results, the same in every session with one setting."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripflow-"))
    # Spark appends a folder of its own for each session.
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def dataset_tag(path: str) -> str:
    """A short stable tag for an input folder, to keep outputs of inputs apart."""
    full = path if "://" in path else os.path.abspath(path)
    return hashlib.sha1(full.encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source: str, fresh: bool = False) -> str:
    """Folder for one job over one input.  ``fresh`` gives a new folder per run."""
    base = f"{work_dir(spark)}/{job}/{dataset_tag(source)}"
    return f"{base}/run-{uuid.uuid4().hex[:12]}" if fresh else base


def model_path(spark: SparkSession, source: str) -> str:
    """Where the rider-type model trained on ``source`` is saved."""
    return f"{work_dir(spark)}/models/rider_type/{dataset_tag(source)}"
