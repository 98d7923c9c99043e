"""File operations using the Hadoop FileSystem API, which supports any path Spark can read."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return sorted(entries[index].getPath().getName() for index in range(len(entries)))


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the folders and non-empty files under `folder` whose names Spark's readers treat as hidden."""

    def glob_status(pattern: str):
        fs, hadoop_path = resolve_hadoop_path(spark, pattern)
        return fs.globStatus(hadoop_path) or []

    hidden_paths, glob_prefix = [], folder.rstrip("/")
    while len(glob_status(f"{glob_prefix}/*")):
        for entry in glob_status(f"{glob_prefix}/{{[_.]*,*._COPYING_}}"):
            is_partition = re.match(r"_.*=", entry.getPath().getName())
            if (entry.isDirectory() or entry.getLen()) and not is_partition:
                hidden_paths.append(entry.getPath().toString())
        glob_prefix += "/*"
    return sorted(set(hidden_paths))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if the path already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, destination: str) -> None:
    fs, source_path = resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"Could not rename {source} to {destination}")
