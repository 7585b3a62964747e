"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Join path segments onto a base path or URI."""
    return "/".join([base_path.rstrip("/"), *parts])


class FileSystemClient:
    """A thin wrapper around the Hadoop `FileSystem` for `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """List the names of the files and subdirectories in a directory, non-recursively."""
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to `target`, which must not already exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"Another writer has already created {target}")

    def make_folder(self, path: str) -> None:
        """Create the directory and any missing parents, if it does not already exist."""
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, which must not already exist."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Allocate a unique directory name under `parent`."""
        return OwnFolder(
            self._system, self._path, parent, f"{prefix}-{uuid.uuid4().hex[:12]}"
        )


class OwnFolder:
    """A uniquely named directory owned by this run. The library never deletes anything else."""

    def __init__(self, file_system, path_class, parent: str, name: str) -> None:
        self.name = name
        self.path = join(parent, name)
        self._system = file_system
        self._location = path_class(self.path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
