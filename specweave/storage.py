"""Locations: the shared work folder and versioned folders that replace without deleting.

A snapshot or table version is a new folder named ``v=<utc-stamp>-<random>``; it counts
once Spark has written its ``_SUCCESS`` marker at job commit.  Readers take the newest
finished version, so replacing a snapshot never deletes or rewrites earlier files, and a
failed write never becomes visible.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

VERSION_PREFIX = "v="
SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def finished(spark: SparkSession, path: str) -> bool:
    """True when a Spark job committed output at ``path`` (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def new_version(root: str) -> str:
    """A fresh version folder under ``root``; names sort by creation time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Newest finished version folder under ``root``, or None."""
    for name in reversed(list_dirs(spark, root)):
        if name.startswith(VERSION_PREFIX):
            path = f"{root.rstrip('/')}/{name}"
            if finished(spark, path):
                return path
    return None


def finished_versions(spark: SparkSession, root: str) -> list[str]:
    """All finished version folders under ``root``, oldest first."""
    names = [n for n in list_dirs(spark, root) if n.startswith(VERSION_PREFIX)]
    return [path for path in (f"{root.rstrip('/')}/{n}" for n in names) if finished(spark, path)]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for a job's outputs inside the shared checkpoint folder.

    The folder is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only in local mode, when neither is set, a temporary folder
    is created and set as the checkpoint directory; on a cluster the setting is required.
    """
    base = checkpoint_dir(spark)
    sub = "/".join(p.strip("/") for p in parts if p)
    return f"{base.rstrip('/')}/specweave/{sub + '/' if sub else ''}run-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller got from ``work_dir`` in this run."""
    fs, p = _fs(spark, folder)
    fs.delete(p, True)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from ``spark.checkpoint.dir`` if the
    context has none yet; a temporary folder only in local mode when neither is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="specweave-ckpt-"))
    return sc.getCheckpointDir()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session with the setting ``name`` at ``value``, and as it was afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
