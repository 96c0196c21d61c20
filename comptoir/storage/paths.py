"""Basic file operations for any file system that Spark supports.

Only uniquely named directories created by this process can be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_made_here: set[str] = set()


def unique_name(prefix: str) -> str:
    """Return a directory or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


class StoragePath:
    """A fully qualified Hadoop path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._text.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of this directory, including subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = StoragePath(self._spark, f"{self}.{unique_name('draft')}")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(
                f"{target} already exists; is another job writing there?"
            )
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")
        _made_here.discard(self._text)

    def new_folder(self, prefix: str) -> StoragePath:
        """Return a unique subdirectory path that :meth:`discard` is allowed to delete."""
        path = self / unique_name(prefix)
        _made_here.add(path._text)
        return path

    def discard(self) -> None:
        """Delete this directory if it came from :meth:`new_folder` in this process; otherwise do nothing."""
        if self._text in _made_here:
            _made_here.discard(self._text)
            self._files.delete(self._path, True)
