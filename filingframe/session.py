"""Session settings and shared working folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints cut the lineage of iterative and streaming jobs; remove their
    # files once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "filingframe",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context).  When neither is set, a session with a ``local`` master gets a
    fresh local folder; on a cluster this fails, as executors share no disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local($|\[)", sc.master):
            raise ValueError("set spark.checkpoint.dir to storage that all executors share")
        configured = tempfile.mkdtemp(prefix="filingframe-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's intermediate tables under the checkpoint root.

    With ``fresh`` the folder name carries a unique suffix, so runs never
    share or clear each other's files.
    """
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{checkpoint_root(spark)}/{name}{suffix}"


def ship_by_value(*modules) -> None:
    """Send the given modules' functions to Python workers by value.

    Executor-side helpers (archive and header readers) then work even where
    the package is not importable on the workers; on a cluster the package can
    also be shipped with ``spark.submit.pyFiles``.
    """
    from pyspark import cloudpickle

    for module in modules:
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass
