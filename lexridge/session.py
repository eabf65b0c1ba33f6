"""Session helpers: a sensible local session and a shared work folder.

Jobs that write intermediate tables (stored vectors, checkpoints of a training
run, streaming state) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster, so it
is read from the session. Only a local-mode session without the setting gets a
fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_APP_FOLDER = "lexridge"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lexridge") -> SparkSession:
    """A local session with the settings the jobs are written for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local-mode session without ``spark.checkpoint.dir`` gets a private folder,
    which is then registered as its checkpoint folder. A cluster session without
    the setting is an error: a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that store tables need a shared folder"
            )
        root = tempfile.mkdtemp(prefix="lexridge-checkpoint-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{_APP_FOLDER}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder, through Hadoop's file system API."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders in a folder, in order of their names; none if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(hpath) if status.isDirectory())


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small file (a coefficient line, a similarity) through Hadoop, overwriting it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read one small file back as text, from the same file system that it was written to."""
    rows = spark.read.text(path, wholetext=True).collect()
    return rows[0][0] if rows else ""
