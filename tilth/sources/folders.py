"""Folder utilities and atomic, incremental writes for any file system that Spark supports.

Each part is staged under a hidden name and committed by renaming it, so readers never see partial
writes and a failed run leaves earlier output intact. Like Spark's streaming checkpoints, this
requires a file system with atomic renames. Each folder supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

_NUMBER_DIGITS = 10
_PART_NAME = re.compile(r"part=(\d+)-(.+)")


class HadoopPath:
    """A path accessed through the Hadoop FileSystem API, which PySpark does not wrap."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._files.getContentSummary(self._root).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this folder that match a glob pattern."""
        entries = self._files.globStatus(self._child(pattern)) or []
        return [entry.getPath().getName() for entry in entries]

    def move_to(self, path: str) -> None:
        """Move this folder or file to ``path``, which must not already exist."""
        target = self._to_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._root, target):
            raise OSError(f"could not publish {path}")

    def _child(self, name: str):
        return self._to_path(self._root, name)


class TempFolder(HadoopPath):
    """A temporary folder with a unique random name, so it never contains another writer's files."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._files.delete(self._root, True)


@dataclass(frozen=True)
class Part:
    """A committed write, such as a streaming micro-batch, identified by its ``tag``."""

    number: int
    tag: str
    path: str


class PartitionedFolder(HadoopPath):
    """A folder of numbered parts. The writer lists it once, then tracks parts in memory."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.all_parts_pattern = f"{self.path}/part=*"
        self._own: set[Part] = set()
        self._by_tag: dict[str, Part] | None = None

    def parts(self) -> Iterator[Part]:
        """Yield the committed parts, newest first."""
        if self._by_tag is not None:
            yield from reversed(self._by_tag.values())
            return
        entries = (
            self._files.globStatus(self._child(f"part={'?' * _NUMBER_DIGITS}-*")) or []
        )
        for entry in reversed(entries):
            if match := _PART_NAME.fullmatch(entry.getPath().getName()):
                yield Part(int(match[1]), match[2], f"{self.path}/{match[0]}")

    def newest(self) -> Part | None:
        """Return the latest committed part, or None if there are no parts."""
        return next(self.parts(), None)

    def current_path(self) -> str:
        """Return the latest part's path, for outputs where each part is a full snapshot."""
        if part := self.newest():
            return part.path
        raise FileNotFoundError(f"nothing has been published in {self.path}")

    def add(self, write_fn: Callable[[str], object], tag: str | None = None) -> str:
        """Write a part with ``write_fn`` and return its path. Skip the write if ``tag`` exists."""
        if self._by_tag is None:
            self._by_tag = {part.tag: part for part in reversed(list(self.parts()))}
        if existing_part := self._by_tag.get(tag):
            return existing_part.path
        staging_name = f"_draft-{uuid.uuid4().hex}"
        try:
            write_fn(f"{self.path}/{staging_name}")
        except Exception:
            self._files.delete(self._child(staging_name), True)
            raise
        latest_part = self.newest()
        number = latest_part.number + 1 if latest_part else 0
        tag = tag or staging_name[-16:]
        name = f"part={number:0{_NUMBER_DIGITS}d}-{tag}"
        if not self._files.rename(self._child(staging_name), self._child(name)):
            raise OSError(f"could not publish {self.path}/{name}")
        self._by_tag[tag] = part = Part(number, tag, f"{self.path}/{name}")
        self._own.add(part)
        return part.path

    def discard_own_parts(self, keep: Iterable[Part]) -> None:
        """Delete the parts written by this instance, except those in ``keep``."""
        for part in self._own - set(keep):
            self._files.delete(self._to_path(part.path), True)
            self._own.remove(self._by_tag.pop(part.tag))
