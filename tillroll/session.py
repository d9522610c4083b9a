"""Spark session defaults and the shared folder for written tables."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Session settings the library is tuned for.  AQE re-plans joins and
# shuffle sizes at run time and splits skewed join partitions; RocksDB keeps
# streaming state on disk so exact deduplication state can outgrow memory.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tillroll",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    ``conf`` entries override the defaults.  On a cluster pass no ``master``
    and set ``spark.checkpoint.dir`` to a shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors can reach, where jobs write their tables.

    It is the folder that ``spark.checkpoint.dir`` names, so a later session
    with the same setting finds the tables, ledgers and stream checkpoints of
    this one.  Only on a local master is a missing setting filled in with a
    fresh temporary folder; on a cluster a missing setting is an error, since a
    machine-local folder would lose data when an executor goes away.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote session has no context here; the setting must be given.
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        return path.rstrip("/")
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not path:
            if not sc.master.startswith("local["):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
            path = tempfile.mkdtemp(prefix="tillroll-")
        sc.setCheckpointDir(path)
    return (path or sc.getCheckpointDir()).rstrip("/")


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def complete_subfolders(spark: SparkSession, path: str, key: str) -> list[int]:
    """Numbers N of the ``<key>=N`` folders under ``path`` that Spark finished writing."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{key}="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def location_key(path: str) -> str:
    """A short folder name for what belongs to one input location, whatever it holds."""
    return hashlib.sha256(path.encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


# Raised whenever a job changes what a kept table holds, so that no later
# session reads tables of an older version.
TABLES_VERSION = 3


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short digest of the given inputs' data files: names, sizes and change times.

    Folders are listed recursively, so a file added inside a partition
    folder changes the digest.  Jobs key their written tables by it, so a
    changed input never reuses a table built from the old one.
    """
    digest = hashlib.sha256(f"{TABLES_VERSION};".encode())
    for path in paths:
        fs, jpath = hadoop_fs(spark, path)
        entries = []
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()};")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:16]
