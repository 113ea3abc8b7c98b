"""Folder and small-file utilities for any file system configured in the Spark session."""

from contextlib import closing
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

# A local rename overwrites an existing file, so serialize publishing across this process's threads.
_PUBLISH_LOCK = Lock()


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    @property
    def location(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def is_empty(self) -> bool:
        """Return whether the folder is empty or does not exist."""
        return not self.exists() or len(self._files.listStatus(self._path)) == 0

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this location."""
        return self._files.getContentSummary(self._path).getLength()

    def partitions(self) -> list[str]:
        """Return the sorted names of the top-level ``column=value`` partition folders."""
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if "=" in name)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._child(f".draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _PUBLISH_LOCK:
            published = not self._files.exists(target_path) and self._files.rename(
                temp_path, target_path
            )
        if not published:
            self._files.delete(temp_path, False)
        return published

    def _child(self, name: str):
        return self._new_path(self._path, name)


class TemporaryFolder(Folder):
    """A uniquely named folder that is deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def read_first_line(spark: SparkSession, uri: str) -> str:
    """Return the text before a file's first LF, decompressing it as Spark's readers do."""
    jvm = spark._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(uri))
    codec_streams = getattr(jvm, "org.apache.spark.io.HadoopCodecStreams")
    line = getattr(jvm, "org.apache.hadoop.io.Text")()
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    with closing(codec_streams.createInputStream(hadoop_conf, path)) as stream:
        getattr(jvm, "org.apache.hadoop.util.LineReader")(stream, b"\n").readLine(line)
    return line.toString()
