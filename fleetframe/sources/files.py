"""File operations using the Hadoop FileSystem API, so that paths resolve the same way as in Spark."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _hadoop(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def has_matches(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches anything."""
        fs, path = self._hadoop()
        return bool(fs.globStatus(path))

    def is_file(self) -> bool:
        fs, path = self._hadoop()
        return fs.isFile(path)

    def is_posix(self) -> bool:
        fs, _ = self._hadoop()
        return fs.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the path is not a directory."""
        fs, path = self._hadoop()
        if not fs.isDirectory(path):
            return []
        entries = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        if not entries:
            return []
        # Format the listing in the JVM as "{dir/a,dir/b}" to avoid a Py4J call per entry.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(entries)
        prefix = entries[0].toString().removesuffix(entries[0].getName())
        return sorted(listing[1:-1].removeprefix(prefix).split(f",{prefix}"))

    def numbered(self, label: str) -> list[int]:
        """Return the numbers of entries named ``label=<number>``, in ascending order."""
        matches = (re.fullmatch(rf"{label}=(-?\d+)", name) for name in self.names())
        return sorted(int(match[1]) for match in matches if match)

    def next_numbered(self, label: str) -> "Location":
        return self / f"{label}={max(self.numbered(label), default=-1) + 1}"

    def hidden_child(self) -> "Location":
        """Return a unique staging location in this directory that Spark readers ignore."""
        return self / f"_pending-{uuid4().hex}"

    def make_folder(self) -> "Location":
        fs, path = self._hadoop()
        fs.mkdirs(path)
        return self

    def publish_as(self, target: "Location") -> None:
        """Publish a staged file or directory to ``target`` with a single rename."""
        fs, path = self._hadoop()
        _, target_path = target._hadoop()
        if fs.exists(target_path):
            raise FileExistsError(f"another writer has already published {target.path}")
        if not fs.rename(path, target_path):
            raise OSError(f"could not publish {self.path} as {target.path}")

    def discard(self) -> None:
        """Delete the directory immediately. Use only for directories the caller created in the same run."""
        fs, path = self._hadoop()
        fs.delete(path, True)

    def discard_at_exit(self) -> None:
        """Delete the directory on application exit. Use only for directories this application created."""
        fs, path = self._hadoop()
        fs.deleteOnExit(path)

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file to the directory, staging it first so that readers never see a partial write."""
        staging = self.hidden_child()
        fs, path = staging._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging.publish_as(self / name)

    def read_text(self) -> str:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
