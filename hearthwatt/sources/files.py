"""Small-file I/O and directory listing helpers that use Spark's configured Hadoop file system."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise FileNotFoundError if `path` does not exist, using `description` in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(
            f"The {description} is missing: nothing was found at {path}"
        )


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if `path` is non-empty and has no Spark output files, to prevent accidental overwrites."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
        if not fs.globStatus(
            resolve_hadoop_path(spark, f"{path}/{{part-*,_SUCCESS,_temporary}}")[1]
        ):
            raise FileExistsError(
                f"{path} holds files that are not a table, so it will not be overwritten."
            )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, using Spark's default scheme if it has none."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, using a single listing call."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def find_common_folder(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return the deepest common directory of `paths`, qualified as in Spark's file listings, or '' if there is none."""
    split_dirs = []
    for fs, hadoop_path in (resolve_hadoop_path(spark, path) for path in paths):
        directory = fs.makeQualified(hadoop_path)
        while not (fs.isDirectory(directory) or directory.isRoot()):
            directory = directory.getParent()
        split_dirs.append(directory.toString().rstrip("/").split("/"))
    return "/".join(os.path.commonprefix(split_dirs))


def get_total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file. Raise FileExistsError if `path` already exists."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was already written by another job.")


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    write_text(spark, path, json.dumps(content, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> dict:
    require_exists(spark, path, f"file {path.rpartition('/')[2]}")
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
