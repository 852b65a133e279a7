"""A minimal wrapper around the Hadoop FileSystem API, for any file system that Spark supports."""

import hashlib
from contextlib import closing

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._store.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._store.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._store.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def fingerprint(self) -> str:
        """Hash the paths, sizes and modification times of all files under this path."""
        files = []
        listing = self._store.listFiles(self._path, True)
        while listing.hasNext():
            status = listing.next()
            files.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()[:32]

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._store.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file and its parent folders; fails if the file exists."""
        with closing(self._store.create(self._path, False)) as stream:
            stream.write(text.encode())

    def rename(self, target: "StoragePath") -> bool:
        """Rename this path to ``target`` in a single operation; return False if ``target`` exists."""
        return not target.exists() and self._store.rename(self._path, target._path)

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by this process."""
        self._store.delete(self._path, True)

    def make_folder(self) -> None:
        """Create a folder at this path if it doesn't already exist."""
        self._store.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a new folder at this path that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._store.deleteOnExit(self._path)
