"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# skew-join splitting (hot unit codes and large submissions), and dynamic
# partition overwrite so a write replaces only the partitions it has rows for.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Unions that keep their inputs' partitioning fail when adaptive execution
    # has coalesced one input and not the other.
    "spark.sql.unionOutputPartitioning": "false",
    # Plans of the full check are long; their text is kept for every execution.
    "spark.sql.maxPlanStringLength": "100000",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerlint",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs need to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder is created and
    registered; on a cluster the setting is required, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledgerlint jobs")
    folder = tempfile.mkdtemp(prefix="ledgerlint-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    entries = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop_path)
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]


def default_store(spark: SparkSession, tables_dir: str) -> str:
    """Store for the results of one input folder, the same in every session.

    It lies in the folder that ``spark.checkpoint.dir`` names, not in the
    subfolder that each session makes there for its own checkpoints, so a
    restarted job finds what an earlier one stored.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    place = tables_dir if ":/" in tables_dir else os.path.abspath(tables_dir)
    digest = hashlib.sha1(place.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{root.rstrip('/')}/ledgerlint-store/{digest}"
