"""File operations missing from the DataFrame API, for any file system that Spark can access."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file's full `path`, `name` relative to the listed folder, `size` and `modified` time in microseconds."""

    path: str
    name: str
    size: int
    modified: int


class Folder:
    """A folder on a Hadoop file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """List a folder's non-hidden entries, sorted. A missing path returns an empty list; a file returns itself."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._resolve(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def files(self, name: str = "") -> list[FileInfo]:
        """Recursively list non-hidden files, sorted by path. A missing path returns none; a file returns itself."""
        file_infos = []
        stack = [(self._resolve(name), "")] if self.exists(name) else []
        while stack:
            folder, prefix = stack.pop()
            for status in self._files.listStatus(folder):
                path = status.getPath()
                if (entry := path.getName()).startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    stack.append((path, f"{prefix}{entry}/"))
                else:
                    modified_micros = status.getModificationTime() * 1000
                    file_infos.append(
                        FileInfo(
                            path.toString(),
                            prefix + entry,
                            status.getLen(),
                            modified_micros,
                        )
                    )
        return sorted(file_infos)

    def read_start(self, file: FileInfo, num_bytes: int) -> bytes:
        """Read up to `num_bytes` from the start of a file."""
        stream = self._files.open(self._hadoop_path(file.path))
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def set_modified(self, file: FileInfo, modified_micros: int) -> None:
        """Set a file's modification time, truncated to milliseconds."""
        self._files.setTimes(self._hadoop_path(file.path), modified_micros // 1000, -1)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or folder. Raises if the destination already exists."""
        self._files.mkdirs(self._resolve(new_name).getParent())
        if self.exists(new_name) or not self._files.rename(
            self._resolve(name), self._resolve(new_name)
        ):
            raise FileExistsError(f"Could not move {self.path}/{name} to {new_name}.")

    def read_text(self, name: str = "") -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Raises if it already exists."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._resolve(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another writer.")

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
