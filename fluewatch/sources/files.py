"""Read and write small metadata files on any file system available to the Spark session."""

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know the session's default file system."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    @property
    def location(self) -> str:
        """Like `uri`, but without percent-encoding, as Spark expects for paths."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def claim(self) -> None:
        """Create the directory for a new output. Raise FileExistsError if it exists and is not empty."""
        if self.children(""):
            raise FileExistsError(f"{self.path} is not empty")
        self.make_folder("")

    def exists(self, relative_path: str) -> bool:
        return self._fs.exists(self._at(relative_path))

    def size(self, relative_path: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._fs.getContentSummary(self._at(relative_path)).getLength()

    def children(self, relative_path: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(relative_path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._at(relative_path))
        )

    def make_folder(self, relative_path: str) -> None:
        self._fs.mkdirs(self._at(relative_path))

    def read_text(self, relative_path: str) -> str:
        stream = self._fs.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        self.create_file(relative_path, text.encode())

    def create_file(self, relative_path: str, content: bytes | Iterable[bytes]) -> None:
        """Atomically create a file from bytes or an iterable of chunks. Existing files are never overwritten."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        target_path = self._at(relative_path)
        stream = self._fs.create(temp_path, False)
        try:
            for chunk in [content] if isinstance(content, bytes) else content:
                stream.write(chunk)
        finally:
            stream.close()
        self._fs.mkdirs(target_path.getParent())
        try:
            self._publish(temp_path, target_path)
        finally:
            self._fs.delete(temp_path, False)

    def _publish(self, temp_path, target_path) -> None:
        """Publish a temporary file at `target_path`. If writers race for the same path, only one may succeed."""
        if self._fs.getUri().getScheme() == "file":
            # A hard link fails if the target exists, whereas a local rename would overwrite it.
            os.link(
                *(
                    self._fs.makeQualified(path).toUri().getPath()
                    for path in (temp_path, target_path)
                )
            )
        elif self._fs.exists(target_path) or not self._fs.rename(
            temp_path, target_path
        ):
            raise (FileExistsError if self._fs.exists(target_path) else OSError)(
                f"cannot create {target_path.toString()}"
            )

    def remove(self, relative_path: str) -> None:
        self._fs.delete(self._at(relative_path), True)
