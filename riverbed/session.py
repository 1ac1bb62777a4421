"""Session construction and shared-folder helpers.

Jobs that write intermediate or side results (text reports, catalog tables, stream checkpoints)
put them under the folder named by ``spark.checkpoint.dir``, which on a cluster must be a shared
file system. Only a local-mode session without that setting gets a temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # ordered scans checkpoint their range partitions; remove those files once unreferenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "riverbed",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with UTC time, adaptive execution and Arrow transfer enabled."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one up only for local sessions without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riverbed-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path below the checkpoint folder for one run's side outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "riverbed-runs", uuid.uuid4().hex, *parts])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python code in tests."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Operators that run Python in tasks (``mapInPandas``, pandas UDFs) call this. It zips the
    installed package on the driver and hands it to Spark, which distributes it to every executor.
    """
    import zipfile

    sc = spark.sparkContext
    ident = sc.applicationId
    if ident in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="riverbed-pkg-")
    target = os.path.join(folder, "riverbed.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(root):
            if "__pycache__" in dirpath:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.join("riverbed", os.path.relpath(full, root)))
    sc.addPyFile(target)
    _SHIPPED.add(ident)
