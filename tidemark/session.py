"""Session settings the jobs rely on, and the shared folder for state and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC session clock, adaptive execution with skew
# handling, and Arrow for the few pandas-backed operators.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming state and job outputs.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without that setting gets a private folder, and
    the setting is then filled in so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster run needs a shared folder for "
                "checkpoints and streaming state")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


_SHIPPED_FLAG = "tidemark.codeShipped"


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Pandas-backed operators run Python code of this package on the executors.
    When the package is not installed there, a zip of it is added to the
    session like ``--py-files``.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tidemark-code-")  # Spark serves the archive from here to the executors
    archive = shutil.make_archive(f"{folder}/tidemark-{uuid.uuid4().hex}", "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="tidemark")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
