"""Where jobs keep the state they write: master tables, histories, models, stream checkpoints.

The root is the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``), so every executor and a restarted driver see the same files.
Each job run gets its own sub-folder unless the caller passes an explicit one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be configured. Only a local-mode session without one gets a
    private folder, which is then also set as the session's checkpoint folder.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        return root
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{_CHECKPOINT_KEY} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="salescast-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under ``base`` or the checkpoint root."""
    root = base or checkpoint_root(spark)
    return os.path.join(root, "salescast", f"{job}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def finished_folders(spark: SparkSession, folder: str) -> list[str]:
    """Sub-folders of ``folder`` whose write ended, oldest name first.

    Spark writes ``_SUCCESS`` into a table's folder last, and ``mark_finished`` does so for
    folders of several writes; a version that a crash cut short has none and is passed over.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [str(s.getPath().toString()) for s in fs.listStatus(path) if s.isDirectory()]
    return sorted(p for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Declare ``folder`` complete; call it after the last write into it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True).close()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Operators that run Python on executors call this; it zips the installed package and
    adds it with ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="salescast-pkg-"), "salescast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
