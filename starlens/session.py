"""Session helpers: a configured local session for tests and tools, and the
shared folder that jobs write intermediate and published data to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "starlens") -> SparkSession:
    """A local session for tests and command-line runs, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", os.environ.get("STARLENS_DRIVER_MEMORY", "8g"))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor can reach. When the
    setting is absent and the master is local, a folder is created under the
    system temporary folder and recorded in the session, as tests need; on a
    cluster a missing setting is an error rather than a silent local path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    import tempfile

    # spark.checkpoint.dir can't change once the session runs; the context keeps the folder.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starlens-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/rdd")
    return base


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return "/".join([shared_dir(spark), "starlens", *parts, uuid.uuid4().hex[:12]])


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A fixed path under the shared folder, for state that a rerun resumes."""
    return "/".join([shared_dir(spark), "starlens", *parts])
