"""Session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; :func:`ensure_checkpoint_dir` only fills it in where it is unset.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "wardlens",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job expects (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and written tables."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        sc.setCheckpointDir(path)
        return (sc.getCheckpointDir() or path).rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs need a shared folder for checkpoints and written tables"
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that sessions share: Spark gives each session a folder of its own inside it."""
    return checkpoint_root(spark).rsplit("/", 1)[0]


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when the session names none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def new_version(path: str) -> str:
    """A new, never-used folder under ``path`` for one run's output."""
    return f"{path.rstrip('/')}/v{time.time_ns():020d}"


def child_dirs(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, modification time) of the folders directly under ``path``; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [(st.getPath().toString(), st.getModificationTime()) for st in fs.listStatus(hpath) if st.isDirectory()]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The most recently written folder under ``path``: the current one of a versioned output."""
    dirs = child_dirs(spark, path)
    return max(dirs, key=lambda d: (d[1], d[0]))[0] if dirs else None


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path that later sessions find again or, if ``fresh``, a new one for this run's own tables."""
    pieces = ["wardlens", *[p.strip("/") for p in parts]]
    if fresh:
        pieces.append(uuid.uuid4().hex)
    return (checkpoint_root(spark) if fresh else shared_folder(spark)) + "/" + "/".join(pieces)
