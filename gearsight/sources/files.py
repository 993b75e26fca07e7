"""File-system helpers through Hadoop's FileSystem API, so they work on any cluster store."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the data files directly in a folder (hidden and marker files skipped)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith((".", "_")):
            out.append(status.getPath().toString())
    return sorted(out)


def data_size(spark: SparkSession, folder: str) -> int:
    """Bytes of everything below a folder."""
    fs, hpath = _fs(spark, folder)
    return int(fs.getContentSummary(hpath).getLength())


def exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists; False also for locations no file system can resolve."""
    try:
        fs, hpath = _fs(spark, path)
        return bool(fs.exists(hpath))
    except Py4JJavaError:
        return False


def same_location(spark: SparkSession, a: str, b: str) -> bool:
    """True when two paths name the same folder once qualified."""
    fs_a, pa = _fs(spark, a)
    fs_b, pb = _fs(spark, b)
    return fs_a.makeQualified(pa).toString().rstrip("/") == fs_b.makeQualified(pb).toString().rstrip("/")


def _plain(uri: str) -> str:
    return uri.replace(":///", ":/").rstrip("/") + "/"


def lies_below(spark: SparkSession, paths: list[str], folder: str) -> bool:
    """True when any of the paths is the folder or lies anywhere inside it."""
    fs, hpath = _fs(spark, folder)
    top = _plain(fs.makeQualified(hpath).toString())
    return any(_plain(path).startswith(top) for path in paths)


def file_versions(spark: SparkSession, folder: str) -> list[str]:
    """Every data file below a folder as path, length and modification time, sorted."""
    fs, hpath = _fs(spark, folder)
    found, out = fs.listFiles(hpath, True), []
    while found.hasNext():
        status = found.next()
        if not status.getPath().getName().startswith((".", "_")):
            out.append(f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}")
    return sorted(out)


def write_in_place(spark: SparkSession, path: str, write: Callable[[str], None], replace: bool) -> str | None:
    """Have ``write`` fill a new folder, then give it the name ``path``.

    An existing folder is refused unless ``replace`` is set. It then stays as
    it was until the new one is complete, and is kept under the returned name.
    """
    old = None
    if exists(spark, path) and not replace:
        raise ValueError(f"{path} exists; pass replace=True to put the new data in its place")
    suffix = uuid.uuid4().hex[:12]
    new = f"{path.rstrip('/')}__new-{suffix}"
    write(new)
    fs, target = _fs(spark, path)
    if exists(spark, path):
        old = f"{path.rstrip('/')}__before-{suffix}"
        if not fs.rename(target, _fs(spark, old)[1]):
            raise OSError(f"could not move {path} aside")
    if not fs.rename(_fs(spark, new)[1], target):
        raise OSError(f"could not move {new} to {path}")
    return old
