"""Session settings and the shared folder that written tables go to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster session keeps its own values for the rest.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "gridlens", driver_memory: str = "8g") -> SparkSession:
    """A local session for running the jobs on one machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    builder = builder.config("spark.driver.memory", driver_memory)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster session must name one that every executor can reach; the jobs never
    invent one there. A local-mode session without one gets a fresh scratch folder,
    since its only executor is this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="gridlens-")
    if path:
        # DataFrame.checkpoint() reads the context's folder, so name it there as well.
        sc.setCheckpointDir(path)
        return sc.getCheckpointDir() or path
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder all executors share before "
        "running jobs that write tables")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's written tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/gridlens/{label}-{uuid.uuid4().hex[:12]}"
