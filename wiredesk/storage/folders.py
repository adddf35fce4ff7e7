"""Hadoop FileSystem operations that DataFrame readers and writers don't provide."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _fs(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    @property
    def local_path(self) -> str:
        """The absolute path without the URI scheme. Only meaningful when ``is_local`` is true."""
        return self._fs.makeQualified(self._resolve("")).toUri().getPath()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._resolve(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        if not (statuses := self._fs.globStatus(self._resolve(pattern))):
            return []
        # Join the paths in the JVM to fetch them all in a single Py4J call.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\n")
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or subfolder."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        self.move_path(f"{self.path}/{name}", f"{self.path}/{new_name}")

    def move_path(self, source: str, target: str) -> None:
        """Rename any path on this folder's file system, creating the target's parent if needed."""
        destination = self._hadoop_path(target)
        if not self._fs.exists(parent := destination.getParent()):
            self._fs.mkdirs(parent)
        if not self._fs.rename(self._hadoop_path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def set_modified(self, name: str, epoch_seconds: int) -> None:
        """Set a file's modification time and verify it, since object stores silently ignore the update."""
        file = self._resolve(name)
        self._fs.setTimes(file, epoch_seconds * 1000, -1)
        if self._fs.getFileStatus(file).getModificationTime() != epoch_seconds * 1000:
            raise OSError(
                f"the file system of {self.path} does not let modification times be set"
            )


class OwnedFolder(Folder):
    """A uniquely named folder owned by this process. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._resolve(""), True)
