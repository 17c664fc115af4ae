"""Where jobs put the tables they write when the caller gives no location.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir``; the SQL warehouse folder is the fallback.  Each run
takes a fresh sub-folder, so nothing written earlier is ever replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, else its warehouse folder.

    On a cluster a warehouse in the local file system is refused, as each machine may have its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and root.startswith(("/", "file:")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share; "
                             f"the warehouse folder {root} may be local to each machine")
    return root.rstrip("/")


def fresh_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tradelens/{job}/{uuid.uuid4().hex}"
