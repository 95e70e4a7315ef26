"""Table locations: the cluster's shared scratch folder and whole-table swaps."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must cut lineage or stage intermediate tables put them here,
    never in a machine-local folder.  Raises when the session names none.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; a shared folder is needed for this job")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one run's tables."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def forget_finished_plans() -> None:
    """Let the driver's JVM free the plans of steps that are over.

    A DataFrame's Python object keeps its plan alive in the JVM, and these
    objects refer to each other, so only a full collection ends them.  Python
    runs one by how many objects there are, not by the size of what they hold
    in the JVM.  Jobs of many rounds call this after each.
    """
    gc.collect()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def unfinished_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Completely written folders in ``path`` named ``prefix...`` that no run has marked finished."""
    fs, jpath = _fs(spark, path)
    named = [s.getPath() for s in fs.listStatus(jpath) if s.getPath().getName().startswith(prefix)]
    folders = [f.toString() for f in named]
    return [f for f in folders if path_exists(spark, f"{f}/_SUCCESS") and not path_exists(spark, f"{f}/_FINISHED")]


def mark_finished(spark: SparkSession, path: str) -> None:
    """Mark a folder's rows as taken over; the folder itself stays for its owner to remove."""
    fs, marker = _fs(spark, f"{path}/_FINISHED")
    fs.create(marker, True).close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created itself in this run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def recover_interrupted_replace(spark: SparkSession, path: str) -> bool:
    """Finish a replace that stopped between its two renames.

    If ``path`` is missing but a completed staging copy (one with Spark's
    ``_SUCCESS`` marker) lies beside it, the newest such copy is published
    as ``path``.  Returns True when it did so.
    """
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        return False
    parent = jpath.getParent()
    prefix = f"{jpath.getName()}.staging-"
    done = []
    for status in fs.listStatus(parent):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append((status.getModificationTime(), status.getPath()))
    if not done:
        return False
    newest = max(done, key=lambda item: item[0])[1]
    return bool(fs.rename(newest, jpath))


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Replace the table at ``path`` with ``df``, all or nothing.

    ``df`` may read ``path`` itself: it is first written completely to a
    staging folder beside the table, and only then are the folders swapped
    by two renames.  If the write fails, the table is untouched.  The
    replaced copy is kept, and its path returned, for the caller to remove.
    """
    recover_interrupted_replace(spark, path)
    tag = uuid.uuid4().hex
    staging = f"{path.rstrip('/')}.staging-{tag}"
    previous = f"{path.rstrip('/')}.replaced-{tag}"
    df.write.mode("errorifexists").parquet(staging)
    fs, jpath = _fs(spark, path)
    _, jstaging = _fs(spark, staging)
    _, jprevious = _fs(spark, previous)
    if not fs.rename(jpath, jprevious):
        raise RuntimeError(f"could not move {path} aside")
    if not fs.rename(jstaging, jpath):
        fs.rename(jprevious, jpath)
        raise RuntimeError(f"could not publish {staging} as {path}")
    return previous
