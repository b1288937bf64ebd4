"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way everywhere."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Atomically create an empty file if it does not exist, and return whether this call created it.

    Exactly one concurrent caller succeeds on local and mounted disks, HDFS, and object stores with conditional writes.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.getUri().getScheme() == "file":
        # Hadoop's local create is a racy check-then-create, whereas Java's createNewFile is atomic at the OS level.
        file_system.mkdirs(hadoop_path.getParent())
        return spark._jvm.java.io.File(
            file_system.makeQualified(hadoop_path).toUri()
        ).createNewFile()
    try:
        create_empty_file(spark, path)
    except Py4JJavaError:
        if file_system.exists(hadoop_path):
            return False
        raise
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return file.readAllBytes().decode()
