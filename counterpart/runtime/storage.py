"""Path utilities for any file system Spark is configured to use. Caller-supplied paths are never deleted."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Backup folder for replaced output. Spark's readers ignore names that start with an underscore.
SUPERSEDED_FOLDER = "_superseded"
# Writer option that makes Spark add a ``_SUCCESS`` marker to the output folder on commit.
MARK_SUCCESS_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def stays_inside(relative: str) -> bool:
    """Return whether an untrusted relative path points inside its base folder, to prevent path traversal."""
    return all(part not in ("", ".", "..") for part in relative.split("/"))


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix appended."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(str(location)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
        return self._files.makeQualified(self._path(path)).toString()

    def find(
        self, folder: str, pattern: str, skip_empty_files: bool = False
    ) -> Iterator[str]:
        """Yield the paths under ``folder`` that match a glob pattern, sorted by name."""
        for status in (
            self._files.globStatus(self._path(join(escape_glob(folder), pattern))) or []
        ):
            if not (skip_empty_files and status.isFile() and status.getLen() == 0):
                yield status.getPath().toString()

    def make_folder(self, path: str) -> None:
        if not self._files.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder under ``parent`` and delete it on exit."""
        folder = join(parent, unique_name(prefix))
        if self.exists(folder):
            raise FileExistsError(folder)
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)

    def touch(self, path: str) -> None:
        """Create an empty file unless the path exists."""
        self._files.createNewFile(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        destination = self._path(target)
        if self._files.exists(destination):
            raise FileExistsError(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def set_aside(self, folder: str, name: str) -> None:
        """Move ``folder/name``, if it exists, to a backup under ``folder/_superseded``."""
        if self.exists(join(folder, name)):
            self.move(
                join(folder, name), join(folder, SUPERSEDED_FOLDER, unique_name(name))
            )
