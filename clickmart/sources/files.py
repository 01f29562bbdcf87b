"""Hadoop file system helpers for operations that Spark's readers and writers don't provide."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def fill_empty_files(spark: SparkSession, pattern: str, text: str) -> None:
    """Write `text` to each empty file that matches a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    for status in file_system.globStatus(hadoop_path) or ():
        if status.getLen() == 0:
            with closing(file_system.create(status.getPath())) as stream:
                stream.write(text.encode())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, folder: str) -> int:
    """Return the number of components in a folder's absolute path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(hadoop_path).depth()
