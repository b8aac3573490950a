"""File operations missing from the DataFrame API, for any file system that Spark can access."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._hadoop.getFileStatus(self._path(path)).getLen()

    def data_files(self, path: str) -> set[str]:
        """Return the entry names in a directory, excluding hidden and Spark marker files.

        For a file, the result contains its own name. For a missing path, it is empty.
        """
        statuses = (
            self._hadoop.listStatus(self._path(path)) if self.exists(path) else []
        )
        return {
            name
            for status in statuses
            if (name := status.getPath().getName())[0] not in "_."
        }

    def count(self, pattern: str) -> int:
        """Count the files and directories that match a glob."""
        return len(self._hadoop.globStatus(self._path(pattern)) or [])

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all glob matches, in path order."""
        return [
            status.getPath().getName()
            for status in self._hadoop.globStatus(self._path(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last glob match, if any, without fetching the other names."""
        statuses = self._hadoop.globStatus(self._path(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if `path` already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.unfinished")
        with closing(self._hadoop.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._hadoop.mkdirs(self._path(folder))
        self._hadoop.deleteOnExit(self._path(folder))
        return folder

    def remove_file(self, path: str) -> None:
        """Delete a file created by this process."""
        self._hadoop.delete(self._path(path), False)

    def remove_folder(self, folder: str) -> None:
        """Recursively delete a directory created by this process."""
        self._hadoop.delete(self._path(folder), True)
