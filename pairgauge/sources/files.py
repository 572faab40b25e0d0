"""Hadoop FileSystem helpers for the stores. The file system is resolved from each path."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with scheme and host, so other libraries can resolve it."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _resolve(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted child names matching a glob, or an empty list if the folder does not exist."""
    file_system, glob_path = _resolve(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(glob_path) or []
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)


def remove(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.delete(hadoop_path, True)
