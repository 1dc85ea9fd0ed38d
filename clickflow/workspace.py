"""Where jobs put the files they make: a shared folder named by the session.

Jobs that write intermediate or output tables without a caller-given path use
a fresh folder under ``spark.checkpoint.dir``, which on a cluster names shared
storage every executor can reach. A machine-local temporary folder is never
used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if it is not configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running this job"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/clickflow/{purpose}/{uuid.uuid4().hex}"
