"""Session-level helpers: the shared work folder, run-scoped scratch paths and
file-system checks that go through Hadoop's FileSystem API, so they behave the
same on a local disk, HDFS or an object store."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs use for checkpoints, staging and stream state.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without one (a test or a laptop run) gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="itemsim-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, run-scoped folder under the shared work folder."""
    return f"{work_root(spark)}/itemsim-{uuid.uuid4().hex[:12]}/{name}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """A table directory counts as written only when its job committed ``_SUCCESS``."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging output, scratch state)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def rename_folder(spark: SparkSession, old: str, new: str) -> None:
    """Rename a folder; an error if the file system refuses."""
    fs, source = _fs_and_path(spark, old)
    if not fs.rename(source, _fs_and_path(spark, new)[1]):
        raise OSError(f"could not rename {old} to {new}")


def folders_named(spark: SparkSession, start: str) -> list[str]:
    """Folders whose path begins with ``start`` (a parent and the start of a name), oldest first."""
    fs, hpath = _fs_and_path(spark, start)
    parent = hpath.getParent()
    found = [x for x in fs.listStatus(parent) if x.isDirectory()] if fs.exists(parent) else []
    found = [(x.getModificationTime(), x.getPath().toString()) for x in found if x.getPath().getName().startswith(hpath.getName())]
    return [path for _, path in sorted(found)]
