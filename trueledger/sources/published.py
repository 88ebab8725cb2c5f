"""Small text files that change in one step, on any file system that Spark reaches.

Tables whose files change as a whole keep such a file beside them. It names the files that count, so
a reader sees the state before a change or the one after it, and a run that stops leaves the old one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    jvm, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.Path(path)
    return jvm, target, target.getFileSystem(conf), conf


def published(spark: SparkSession, path: str) -> str | None:
    """The text last published at ``path``, or None."""
    _, target, files, _ = _hadoop(spark, path)
    if not files.exists(target):
        return None
    stream = files.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish(spark: SparkSession, path: str, text: str) -> None:
    """Replaces the text at ``path``: written beside it first, then renamed over it."""
    jvm, target, files, conf = _hadoop(spark, path)
    draft = jvm.Path(f"{path}.{uuid.uuid4().hex}")
    stream = files.create(draft)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename = getattr(jvm, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.FileContext.getFileContext(files.getUri(), conf).rename(files.makeQualified(draft), files.makeQualified(target), options)


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that a finished Spark write has left there."""
    jvm, target, files, _ = _hadoop(spark, path)
    found = files.listStatus(target) if files.exists(target) else []
    return sorted(f.getPath().getName() for f in found if f.isDirectory() and files.exists(jvm.Path(f.getPath(), "_SUCCESS")))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    _, target, files, _ = _hadoop(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(target) if f.isDirectory())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder; only for folders that the caller has written itself."""
    _, target, files, _ = _hadoop(spark, path)
    files.delete(target, True)
