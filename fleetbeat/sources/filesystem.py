"""File operations for table storage, on any Hadoop file system that Spark is configured for."""

import re
import time
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class AtomicFolder:
    """A folder whose subfolders are published atomically.

    This relies on atomic renames, as Structured Streaming checkpoints do.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._apache = spark._jvm.org.apache
        self._hadoop_path = self._apache.hadoop.fs.Path
        root = self._hadoop_path(self.path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._files.mkdirs(root)
        self._published: set[str] = set()
        self._unused_since: dict[str, float] = {}

    def is_mounted(self) -> bool:
        """Return whether the folder is on a locally mounted file system, such as a disk or NFS."""
        return self._files.getUri().getScheme() == "file"

    def children(self, pattern: str, subfolder: str = "") -> Iterator[str]:
        """List the names in the folder, or a subfolder, that match a glob such as `version=*`."""
        glob_filter = self._apache.hadoop.fs.GlobFilter(pattern)
        statuses = self._files.listStatus(self._child(subfolder), glob_filter)
        return (status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, for example in the staging folder provided by `publish`."""
        with closing(self._files.create(self._hadoop_path(path))) as stream:
            stream.write(text.encode())

    def publish(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Run `write_fn` on a staging folder and rename it to `name`.

        Return False if `name` already exists.
        """
        with self._staged(write_fn) as staging_dir:
            return self._reveal(staging_dir, name)

    def publish_each(self, pattern: str, write_fn: Callable[[str], None]) -> None:
        """Like `publish`, but publish each matching staged subfolder under its own name."""
        with self._staged(write_fn) as staging_dir:
            for name in sorted(self.children(pattern, staging_dir)):
                self._reveal(f"{staging_dir}/{name}", name)

    def withdraw(self, name: str) -> None:
        """Delete a subfolder only if this instance published it."""
        if name in self._published:
            self._files.delete(self._child(name), True)
            self._published.remove(name)

    def retire_all_but(self, in_use: Collection[str], grace_seconds: float) -> None:
        """Delete this instance's published subfolders once unused for `grace_seconds`."""
        now = time.monotonic()
        for name in self._published.difference(in_use):
            if now - self._unused_since.setdefault(name, now) >= grace_seconds:
                self.withdraw(name)
                del self._unused_since[name]

    @contextmanager
    def _staged(self, write_fn: Callable[[str], None]) -> Iterator[str]:
        """Run `write_fn` on a new hidden staging folder, yield its name and clean it up on exit."""
        staging_dir = f"_staged-{uuid.uuid4().hex}"
        try:
            write_fn(f"{self.path}/{staging_dir}")
            yield staging_dir
        finally:
            self._files.delete(self._child(staging_dir), True)

    def _reveal(self, staging_dir: str, name: str) -> bool:
        if self._files.exists(self._child(name)):
            return False
        if not self._files.rename(self._child(staging_dir), self._child(name)):
            raise OSError(f"could not publish {self.path}/{name}")
        self._published.add(name)
        return True

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
