"""Directory operations on any file system Spark is configured for."""

import copy
import json

from pyspark.sql import SparkSession

# Spark's readers skip names that begin with an underscore.
METADATA_FILE = "_note.json"


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def below(self, relative_path: str) -> "Folder":
        """Return the subdirectory at ``relative_path``."""
        child = copy.copy(self)
        child._path = self._path_type(self._path, relative_path)
        return child

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively. Callers only delete directories they created in the current run."""
        self._file_system.delete(self._path, True)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def write_note(self, metadata: object) -> None:
        """Write a small JSON metadata file alongside the directory's data."""
        stream = self._file_system.create(
            self._path_type(self._path, METADATA_FILE), False
        )
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()

    def read_note(self) -> object:
        """Read the metadata written by ``write_note``."""
        stream = self._file_system.open(self._path_type(self._path, METADATA_FILE))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._file_system.exists(self._path):
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def holds(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at ``relative_path``."""
        return self._file_system.exists(self._path_type(self._path, relative_path))

    def parents_of(self, pattern: str) -> list[str]:
        """Return the sorted parent directory names of paths matching a glob such as ``part-*/_SUCCESS``."""
        matches = (
            self._file_system.globStatus(self._path_type(self._path, pattern)) or []
        )
        return sorted(
            matches[index].getPath().getParent().getName()
            for index in range(len(matches))
        )
