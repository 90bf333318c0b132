"""Path utilities backed by the Hadoop file systems that Spark uses."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``(FileSystem, Path)`` pair for a path or URI."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, with mount points resolved so it is portable across programs."""
    file_system, jvm_path = hadoop_path(spark, path)
    ancestor = file_system.makeQualified(jvm_path)
    missing_segments = []
    while not (ancestor.isRoot() or file_system.exists(ancestor)):
        ancestor, missing_segments = ancestor.getParent(), [
            ancestor.getName(),
            *missing_segments,
        ]
    return "/".join(
        [file_system.resolvePath(ancestor).toString().rstrip("/"), *missing_segments]
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at the path."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small metadata folder, or an empty list if it is missing."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(jvm_path)
    )


def read_metadata_file(spark: SparkSession, path: str) -> str | None:
    """Read a small metadata file as text, or return None if it is missing."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_metadata_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small metadata file."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def require_outputs_outside_source(
    spark: SparkSession, source: str, *outputs: str
) -> None:
    """Raise ValueError if an output is inside the source folder, where the next run would read it as input."""
    source_prefix = qualify_path(spark, source) + "/"
    for output in outputs:
        if (qualify_path(spark, output) + "/").startswith(source_prefix):
            raise ValueError(f"output {output} must lie outside the input {source}")
