"""Where jobs keep their intermediate and output tables.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``;
only when the session names none (a local run or a test) is a fresh local
folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Only a local-mode session without one gets a fresh temporary folder; a
    cluster session must name a shared folder, since executors on other
    machines cannot see a local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="basketlens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/basketlens/{name}-{uuid.uuid4().hex[:12]}"


def is_written(spark: SparkSession, table: str) -> bool:
    """Whether a write of the files of ``table`` came to its end."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


@contextmanager
def work_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder path for intermediate tables of one run, deleted when the run ends."""
    path = work_path(spark, name)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
