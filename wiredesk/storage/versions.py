"""Atomic, versioned writes.

Overwriting a folder in place exposes incomplete data to readers and loses the old data if the write fails.
Instead, each write goes to a new numbered subfolder that becomes visible once it has a commit marker.
Streams use the batch ID as the version number, so replaying a batch after a crash is idempotent.
"""

import time
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from wiredesk.storage.folders import Folder, OwnedFolder

COMMIT_MARKER = "_COMMITTED"

# How long a superseded version is retained, so that in-flight queries can finish.
GRACE_SECONDS = 600
# Above this many superseded versions, the oldest expire early so that a burst of batches doesn't slow down listings.
MAX_REPLACED = 128


class Version(NamedTuple):
    number: int
    kind: str
    name: str

    @property
    def first(self) -> int:
        """The earliest version number this one covers. Compacted versions encode it in the kind ``from<number>``."""
        if self.kind.startswith("from"):
            return int(self.kind.removeprefix("from"))
        return 0 if self.kind == "full" else self.number


class VersionStore:
    """Manages the version subfolders of one dataset. Supports a single writer and any number of readers."""

    def __init__(
        self, spark: SparkSession, path: str, grace_seconds: float = GRACE_SECONDS
    ):
        self.folder = Folder(spark, path)
        self._grace_seconds = grace_seconds
        self._last_written: int | None = None
        self._own: dict[str, OwnedFolder] = {}
        self._replaced_at: dict[str, float] = {}

    def committed(self) -> list[Version]:
        """List the committed versions, oldest first. Partial output from interrupted writes is ignored."""
        versions = []
        for marker in self.folder.glob(f"v[0-9]*-*-*/{COMMIT_MARKER}"):
            name = marker.split("/")[0]
            number, kind, _ = name.removeprefix("v").split("-", 2)
            versions.append(Version(int(number), kind, name))
        return sorted(versions)

    def path_of(self, version: Version) -> str:
        return f"{self.folder.path}/{version.name}"

    def last_number(self) -> int:
        """Return the latest version number, or -1 if there is none."""
        if self._last_written is not None:
            return self._last_written
        return max((version.number for version in self.committed()), default=-1)

    def has(self, number: int | None) -> bool:
        """Return whether this version number is already committed.

        Only the latest write is ever replayed. An earlier number raises an error: it means that a stream has
        lost its checkpoint, and skipping its batches as replays would silently drop new rows.
        """
        if number is None:
            return False
        if number < (latest := self.last_number()):
            raise ValueError(
                f"{self.folder.path} is at version {latest} and cannot take version {number}"
            )
        return number == latest

    @contextmanager
    def writing(self, kind: str, number: int | None = None) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without an error."""
        number = self.last_number() + 1 if number is None else number
        folder = OwnedFolder(
            self.folder.spark, self.folder.path, f"v{number:09d}-{kind}"
        )
        try:
            yield folder.path
        except Exception:
            folder.remove()
            raise
        folder.write_text(COMMIT_MARKER)
        self._own[folder.name] = folder
        self._last_written = number

    def retire_all_but(self, active_names: Collection[str]) -> None:
        """Delete inactive versions written by this instance, after the grace period or beyond ``MAX_REPLACED``."""
        now = time.monotonic()
        for num_newer, name in enumerate(
            sorted(self._own.keys() - set(active_names), reverse=True)
        ):
            if (
                now - self._replaced_at.setdefault(name, now) >= self._grace_seconds
                or num_newer >= MAX_REPLACED
            ):
                self._own.pop(name).remove()
                del self._replaced_at[name]
