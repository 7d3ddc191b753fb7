"""Spark session helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "loglake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Session time is UTC (the jobs never depend on it, but printed timestamps do),
    adaptive execution is on so that joins against small control tables become
    broadcasts only once their real size is known, and skewed shuffle partitions
    are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their working tables and stream checkpoints below it, because
    every executor can reach it and it survives the loss of any executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        # A single-machine session has no shared folder; a fresh local one serves.
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loglake-run-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a folder every executor can reach")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/loglake-{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would).

    Operators that run Python inside tasks (``mapInArrow``) call this; it zips the
    package once per Spark application and adds it with ``addPyFile``.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="loglake-pyfiles-")
    archive = os.path.join(out_dir, "loglake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
