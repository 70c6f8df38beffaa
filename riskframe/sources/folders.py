"""Utilities for folders and versioned outputs on any Hadoop file system.

No job overwrites or deletes an earlier output. Each write goes to ``<folder>/v000001``,
``v000002``, ... and is committed with a completion marker. Readers use the latest complete version,
so a rerun replaces the output atomically and a failed run leaves the previous version active.
Concurrent writers to the same folder are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from riskframe.session import new_scratch_path

_COMPLETE = "_COMPLETE"
_VERSION_PATTERN = re.compile(r"v(\d{6,})(?:-([\w.-]+))?", re.ASCII)


class Version(NamedTuple):
    """A numbered write to a folder, with a tag describing its contents."""

    number: int
    tag: str
    path: str


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new UTF-8 file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a UTF-8 file."""
    return spark.read.text(path, wholetext=True).first().value


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def hash_file_metadata(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the path, size and modification time of every file under the given paths."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder written by this library, or return an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the listing as one string to avoid a JVM call per entry, since a long-running stream writes many versions.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = (
        _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils")
        .toString(paths)
        .strip("{}")
    )
    return [path.rpartition("/")[2] for path in listing.split(",")]


def list_all_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List all versions, including incomplete ones, oldest first."""
    matches = map(_VERSION_PATTERN.fullmatch, list_entries(spark, folder))
    return sorted(
        Version(int(match[1]), match[2] or "", f"{folder}/{match[0]}")
        for match in matches
        if match
    )


def is_complete(spark: SparkSession, version: Version) -> bool:
    """Return whether a version has a completion marker."""
    return exists(spark, f"{version.path}/{_COMPLETE}")


def iter_complete_versions(
    spark: SparkSession, folder: str, tag: str | None = None
) -> Iterator[Version]:
    """Yield complete versions, newest first, optionally filtered by tag."""
    for version in reversed(list_all_versions(spark, folder)):
        if tag in (None, version.tag) and is_complete(spark, version):
            yield version


def get_latest_version(
    spark: SparkSession, folder: str, tag: str | None = None
) -> Version | None:
    """Return the latest complete version, or None if there is none."""
    return next(iter_complete_versions(spark, folder, tag), None)


def resolve_current_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete version, falling back to the folder itself."""
    version = get_latest_version(spark, folder)
    return version.path if version else folder


def get_next_version(spark: SparkSession, folder: str, tag: str = "") -> Version:
    """Return the next version, numbered after all existing versions, including incomplete ones."""
    number = 1 + max(
        (version.number for version in list_all_versions(spark, folder)), default=0
    )
    name = f"v{number:06d}-{tag}" if tag else f"v{number:06d}"
    if not _VERSION_PATTERN.fullmatch(name):
        raise ValueError(
            f"{tag!r} names a folder, so it may hold only letters, digits, '.', '_' and '-'"
        )
    return Version(number, tag, f"{folder}/{name}")


def mark_complete(spark: SparkSession, version: Version) -> None:
    """Write the completion marker that makes a version visible to readers."""
    file_system, marker_path = _get_filesystem_and_path(
        spark, f"{version.path}/{_COMPLETE}"
    )
    file_system.createNewFile(marker_path)


@contextmanager
def publish_version(
    spark: SparkSession, folder: str, tag: str = ""
) -> Iterator[Version]:
    """Yield the next version of a folder and mark it complete if the block exits without an error."""
    version = get_next_version(spark, folder, tag)
    yield version
    mark_complete(spark, version)


class ScratchFolder:
    """A temporary folder for intermediate data, deleted on context exit. The library deletes no other paths."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self.path = new_scratch_path(spark, purpose)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Recursively delete the folder."""
        file_system, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)
