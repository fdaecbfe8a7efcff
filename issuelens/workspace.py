"""Scratch and state locations for jobs that persist progress, models or sinks.

Jobs keep their state under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster), never on a
machine-local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured on the session.

    A session in local mode without one gets a fresh folder of its own (the
    machine is the whole cluster there); any other session must configure a
    shared folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job state")
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return os.path.join(checkpoint_root(spark), "issuelens", f"{name}-{uuid.uuid4().hex}")


def stored(table: DataFrame, name: str = "intermediate") -> DataFrame:
    """``table`` written to a fresh shared folder and read back.

    Later steps start from the files: they know the table's real size, and a
    lost executor costs no more than the step it was running.
    """
    path = new_workspace(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
