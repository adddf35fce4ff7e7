"""Output at fixed paths, for external readers that don't use this library.

New files are staged in a hidden subfolder and renamed into place once all of them are complete.
A failed write therefore changes nothing, and readers can see incomplete data only during the renames.
"""

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wiredesk.storage.folders import Folder, OwnedFolder
from wiredesk.storage.tables import read_parquet

# Hadoop readers ignore names that start with an underscore.
SUPERSEDED = "_superseded"

# Writes data files to the given path.
WriteFn = Callable[[str], None]


class PlainFolder:
    """Manages the ``part-*<suffix>`` data files in a folder or its partitions. Other files are never touched.

    Replaced files are deleted if this instance wrote them. Files from earlier runs are archived to ``set_aside``
    (by default the ``_superseded`` subfolder), where cleanup is left to the storage system's retention policy.
    """

    def __init__(
        self, spark: SparkSession, path: str, suffix: str, set_aside: str | None = None
    ):
        self.folder = Folder(spark, path)
        self._suffix = suffix
        self._set_aside = set_aside or f"{self.folder.path}/{SUPERSEDED}"
        self._own: set[str] = set()

    def files(self, partition_glob: str = "") -> list[str]:
        """List the data files in the folder itself, or in the partitions that match ``partition_glob``."""
        return self.folder.glob(f"{partition_glob}/part-*{self._suffix}".lstrip("/"))

    def replace(self, write_fn: WriteFn, partitions: Collection[str] = ("",)) -> None:
        """Overwrite the folder, or only the given partitions, with the output of ``write_fn``."""
        with self.staged(write_fn) as new_files:
            self.swap(
                [name for partition in partitions for name in self.files(partition)],
                new_files,
            )

    def hold(self, writers: Mapping[str, WriteFn]) -> None:
        """Sync the folder to exactly the given labeled file sets. Sets that are already complete aren't rewritten."""
        stale_files, new_files = set(self.files()), {}
        with ExitStack() as stack:
            for label, write_fn in writers.items():
                existing_files = sorted(
                    name for name in stale_files if name.startswith(f"part-{label}-")
                )
                if existing_files and existing_files == self._names(
                    label, len(existing_files)
                ):
                    stale_files.difference_update(existing_files)
                else:
                    paths = stack.enter_context(self.staged(write_fn)).values()
                    new_files.update(zip(self._names(label, len(paths)), paths))
            self.swap(stale_files, new_files)

    def _names(self, label: str, count: int) -> list[str]:
        return [
            f"part-{label}-{index:06d}-of-{count:06d}{self._suffix}"
            for index in range(count)
        ]

    @contextmanager
    def staged(self, write_fn: WriteFn) -> Iterator[dict[str, str]]:
        """Write to a staging folder and yield the data file paths by name. The folder is deleted on exit."""
        staging_dir = OwnedFolder(self.folder.spark, self.folder.path, "_staged")
        output = PlainFolder(
            self.folder.spark, f"{staging_dir.path}/files", self._suffix
        )
        try:
            write_fn(output.folder.path)
            yield {
                name: f"{output.folder.path}/{name}"
                for name in output.files() or output.files("*=*")
            }
        finally:
            staging_dir.remove()

    def swap(self, old_files: Collection[str], new_files: Mapping[str, str]) -> None:
        """Replace ``old_files`` with ``new_files`` (target name to staged path), rolling back on failure."""
        spark, path = self.folder.spark, self.folder.path
        trash = OwnedFolder(spark, path, "_replaced")
        archive = OwnedFolder(spark, self._set_aside, "files")
        moves = [
            (
                f"{path}/{name}",
                f"{(trash if name in self._own else archive).path}/{name}",
            )
            for name in old_files
        ]
        moves += [
            (staged_path, f"{path}/{name}") for name, staged_path in new_files.items()
        ]
        with ExitStack() as rollback:
            for source, target in moves:
                self.folder.move_path(source, target)
                rollback.callback(self.folder.move_path, target, source)
            rollback.pop_all()
        trash.remove()
        self._own = self._own.difference(old_files).union(new_files)


class PlainTable:
    """A standard Parquet table at a fixed path, overwritten by each run of a batch job."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._files = PlainFolder(spark, path, ".parquet")
        self._schema = schema

    def replace(self, df: DataFrame) -> None:
        self._files.replace(df.write.parquet)

    def read(self) -> DataFrame:
        folder = self._files.folder
        return read_parquet(
            folder.spark, self._schema, [folder.path] if folder.exists() else []
        )
