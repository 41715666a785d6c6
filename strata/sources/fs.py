"""Small file-system helpers over the Hadoop FileSystem API.

Going through Hadoop rather than ``os`` keeps every path scheme the cluster
supports (HDFS, object stores, local files) usable by the same code.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it does not exist.

    They come from the JVM in one call: one call a name would cost more than a write once a table has thousands of batches.
    """
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    found = fs.listStatus(hpath)
    if not len(found):
        return []
    # "{folder/a,folder/b}": a name has no "/", so it cannot hold the text between two of them.
    folder = found[0].getPath().getParent().toString().rstrip("/")
    paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found))
    return paths[len(folder) + 2 : -1].split(f",{folder}/")


def total_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under a folder."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that is complete as soon as its name exists.

    It is written under another name in the same folder and then renamed, so a
    stop in between leaves nothing that a reader would take for the file.  The
    rename fails if the file already exists, so two writers cannot both commit.
    """
    fs, hpath = _fs_and_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    partial = hadoop.Path(hpath.getParent(), f"_partial-{uuid.uuid4().hex}")
    stream = fs.create(partial, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(partial), fs.makeQualified(hpath), options)


def read_file(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        length = fs.getFileStatus(hpath).getLen()
        buf = spark._jvm.java.io.ByteArrayOutputStream()
        spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, max(int(length), 1), False)
        return bytes(buf.toByteArray()).decode("utf-8")
    finally:
        stream.close()


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path, as Spark reports it in file metadata."""
    fs, hpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(hpath).toString())
