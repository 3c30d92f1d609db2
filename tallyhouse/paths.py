"""Path utilities backed by the Hadoop FileSystem API that Spark uses for reads and writes."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if it does not exist and return its qualified path."""
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to ``path``. Fails if the file already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder matches ``path``, which may be a glob pattern."""
    file_system, hadoop_path = _resolve(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders, or an empty list if ``folder`` does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def list_nested_folders(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """Return the sorted relative paths of the folders exactly ``depth`` levels below ``folder``."""
    names = list_subfolders(spark, folder)
    if depth == 1:
        return names
    return [
        f"{name}/{path}"
        for name in names
        for path in list_nested_folders(spark, f"{folder}/{name}", depth - 1)
    ]


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
