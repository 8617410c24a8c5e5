"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that write (history files, the training file, the case model, the
predictions store, stream checkpoints) place their output under the folder
named by ``spark.checkpoint.dir``, which a cluster points at shared storage.
Executors can be lost at any time, so on a cluster nothing is kept on a machine-local disk.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session in a single local process that has none gets a new folder of its own; on a cluster a
    missing setting is an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master or ""):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="epiflow-"))
        d = spark.sparkContext.getCheckpointDir()
    return d


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, for small results that are read several times."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def dataset_dir(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A folder for outputs derived from the tables under ``base_dir``.

    Outputs of different input folders never collide: the folder name joins
    the input folder's name and a short digest of its full path.
    """
    norm = os.path.abspath(base_dir.rstrip("/"))
    key = f"{os.path.basename(norm)}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"
    return os.path.join(shared_dir(spark), "epiflow", key, *parts)


def file_system(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists, so that readers find it before anything is written there."""
    fs, p = file_system(spark, path)
    fs.mkdirs(p)


def inputs_key(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files under ``paths``."""
    found = []
    for path in paths:
        fs, p = file_system(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


_written: set[str] = set()


def note_written(path: str) -> None:
    """Remember a new folder that this process made, which ``remove_own`` may delete."""
    _written.add(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process made; leave any other alone."""
    if path in _written:
        _written.remove(path)
        fs, p = file_system(spark, path)
        fs.delete(p, True)
