"""Small file-system queries through the session's Hadoop FileSystem.

Works against any store Spark can read (local disk, HDFS, object stores), so
state folders can live on the cluster's shared storage.
"""

from __future__ import annotations

import hashlib
import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names, free of commas, of all that lies directly in ``path``: one call however many there are."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(p))
    listed = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)  # {path,path}
    return sorted(re.findall(r"/([^/,]+)(?=[,}])", listed))


def child_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files directly in ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = (s.getPath().getName() for s in fs.listStatus(p) if s.isFile())
    return sorted(name for name in names if not name.startswith((".", "_")))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path`` (0 when it does not exist)."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def read_text(spark: SparkSession, path: str) -> str:
    """A small file's text."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file unless ``path`` exists; tells whether this call made it."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    try:
        stream = fs.create(p, False)
    except Py4JJavaError as error:
        if fs.exists(p):
            return False
        raise error
    stream.write(text.encode())
    stream.close()
    return True


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished its job commit (``_SUCCESS`` present)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def content_stamp(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of all files under ``path``: it changes whenever files do."""
    fs, p = _fs(spark, path)
    found, files = fs.listFiles(p, True), []
    while found.hasNext():
        f = found.next()
        files.append(f"{f.getPath().getName()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()
