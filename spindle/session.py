"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects. Timestamps are UTC throughout; Arrow batches are kept
# small because one row of the scoring input holds a whole window of samples.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def make_session(master: str | None = None, app_name: str = "spindle",
                 shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or fetch) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    conf.setdefault("spark.ui.showConsoleProgress", "false")
    if master and master.startswith("local"):
        # Local mode runs every task inside the driver JVM.
        conf.setdefault("spark.driver.memory", "16g")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k in ("spark.sql.session.timeZone", "spark.sql.execution.arrow.maxRecordsPerBatch"):
        spark.conf.set(k, conf[k])
    ship_code(spark)
    return spark


def state_session(spark: SparkSession, partitions: int) -> SparkSession:
    """A session of the same application for one streaming job with the recommended settings, whose
    small groupings are dealt into ``partitions`` parts."""
    session = spark.newSession()
    for k, v in RECOMMENDED_CONF.items():
        session.conf.set(k, v)
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return session


def tasks_for(spark: SparkSession, rows: int, rows_per_task: int = 250_000) -> int:
    """How many tasks share a grouping of ``rows`` rows, so that a task's memory stays the same however many there are."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_task))


def task_count(table: DataFrame, rows_per_task: int = 250_000) -> int:
    """:func:`tasks_for` the rows of ``table``, which must be cheap to count (a stored table)."""
    return tasks_for(table.sparkSession, table.count(), rows_per_task)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a shared file system. Only when it is unset
    (a local session, a test) is a fresh local folder created and recorded in the
    session, so later calls in the same session agree. The context's checkpoint
    directory is set to the same folder, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="spindle-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path below the shared checkpoint folder for one job's output."""
    root = checkpoint_root(spark)
    token = uuid.uuid4().hex
    return "/".join([root, *parts, token]) if parts else f"{root}/{token}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path`` in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made in this same run."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def local_path(path: str) -> str:
    """Strip a file: scheme so local helpers can open the path."""
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_local_dir(path: str) -> None:
    p = local_path(path)
    if "://" not in p:
        os.makedirs(p, exist_ok=True)


_SHIPPED_KEY = "spark.spindle.codeShipped"


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a local session.

    Cluster deployments ship the package with ``--py-files`` (or install it on the
    executors); a local session started from another working directory gets a zip
    of the package added with ``addPyFile`` once per context.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.getConf().get(_SHIPPED_KEY, "") == "1":
        return
    if spark.conf.get(_SHIPPED_KEY, "") == "1":
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="spindle-code-")
    archive = os.path.join(out_dir, "spindle.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "1")
