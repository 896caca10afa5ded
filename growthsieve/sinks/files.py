"""Basic file operations on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystemClient:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size of a file in bytes."""
        return self._system.getFileStatus(self._path(path)).getLen()

    def children(self, directory: str) -> list[str]:
        """List the entry names in a directory, or none if it is missing. Fetches all names in one JVM call."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        if not len(paths):
            return []
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return f",{joined_paths[1:-1]}".split(f",{paths[0].getParent().toString()}/")[
            1:
        ]

    def make_folder(self, directory: str) -> None:
        """Create a directory if it does not exist."""
        self._system.mkdirs(self._path(directory))

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, path: str, content: bytes) -> None:
        """Create or overwrite a small file."""
        with closing(self._system.create(self._path(path))) as stream:
            stream.write(content)

    def rename(self, source: str, target: str) -> None:
        """Rename a file. The target directory must already exist."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, directory: str) -> None:
        """Recursively delete a directory created by this run."""
        if not self._system.delete(self._path(directory), True) and self.exists(
            directory
        ):
            raise OSError(f"could not remove {directory}")
