"""Small file-system operations through the session's Hadoop configuration.

They run on the driver and touch only file metadata (existence, listing,
renames) and small text files of the library's own, never input data, so they
work the same on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the files that match a glob pattern, sorted."""
    fs, p = _fs(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or [] if s.isFile())


def make_dirs(spark: SparkSession, folder: str) -> None:
    fs, p = _fs(spark, folder)
    fs.mkdirs(p)


def move(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` (creating the parent folder); True when it moved."""
    fs, s = _fs(spark, src)
    d = spark._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def move_into(spark: SparkSession, paths: Iterable[str], folder: str) -> None:
    """Move files to ``<folder>/moved=<time>/<their folder's name>/``; raises when one stays behind.

    The folder of the time is new, so a file never takes the place of an earlier one of its name.
    """
    target = f"{folder.rstrip('/')}/moved={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"

    def one(path: str) -> None:
        if not move(spark, path, "/".join([target, *path.rsplit("/", 2)[1:]])):
            raise OSError(f"could not move {path} to {target}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(one, paths))


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Rename the file ``src`` to ``dst``, taking the place of a file there; raises when it fails."""
    fs, s = _fs(spark, src)
    hadoop = spark._jvm.org.apache.hadoop.fs
    d = hadoop.Path(dst)
    fs.mkdirs(d.getParent())
    how = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    how[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration()).rename(fs.makeQualified(s), fs.makeQualified(d), how)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder this run created itself (never an input path)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file, such as a header-only report file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file that ``write_text`` wrote."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
