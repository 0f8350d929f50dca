"""Where jobs keep the tables they write and the checkpoints they cut lineage with.

Everything goes under the shared folder the session names in
``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory), so that
an executor lost mid-job never takes a written table with it. Each run takes
a fresh, uniquely named sub-folder; nothing is ever deleted here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    ``spark.checkpoint.dir`` when set, else the SparkContext's checkpoint
    directory, else a folder inside the session's warehouse directory, which
    a cluster keeps on shared storage. The SparkContext is pointed at the same
    folder so that ``DataFrame.checkpoint`` writes there too.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/_sparkmeans_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job called ``name``."""
    return f"{shared_dir(spark)}/sparkmeans/{name}/{uuid.uuid4().hex}"
