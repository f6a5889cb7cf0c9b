"""File system operations using the Spark session's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from signtally.session import scoped_settings

# Maximum concurrent file writers per task before Spark falls back to a sort-based write.
OPEN_FILES_PER_TASK = 48

_WRITE_OPTIONS = {
    # Row groups are buffered per open file, and are the unit for splitting a file across readers.
    "parquet.block.size": 16 << 20,
    # A staged folder is complete once visible, so a _SUCCESS marker would only add a small file.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to ``path`` as Parquet, partitioned by the ``partition_by`` columns."""
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK)}
    with scoped_settings(df.sparkSession, writer_conf if partition_by else {}):
        writer = df.write.options(**_WRITE_OPTIONS)
        writer.parquet(path, mode="append", partitionBy=list(partition_by))


class FileStore:
    """Lists and creates folders under ``root``, and deletes only those that it staged itself."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = hadoop.Path
        self._paths_of = hadoop.FileUtil.stat2Paths
        self._as_sequence = spark._jvm.scala.Predef.genericWrapArray
        self._system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    @property
    def is_mounted(self) -> bool:
        """Whether ``root`` is on a locally mounted file system, not HDFS or an object store."""
        return self._system.getUri().getScheme() == "file"

    def path(self, name: str) -> str:
        """Return the full path of an entry, for use with Spark readers and writers."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return a folder's sorted non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        paths = self._paths_of(self._system.listStatus(self._locate(name)))
        # Fetch all paths as a single string, since one Py4J call per path would be slow.
        listing = self._as_sequence(paths).mkString("\0")
        entries = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the total size of a folder in bytes, including subfolders."""
        return self._system.getContentSummary(self._locate(name)).getLength()

    def make(self, name: str = "") -> None:
        """Create a folder if it does not exist."""
        if not self.exists(name):
            self._system.mkdirs(self._locate(name))

    @contextmanager
    def staged(self, name: str) -> Iterator[str]:
        """Yield a hidden staging folder and rename it to ``name`` if the block succeeds."""
        staging_name = f"_staging-{uuid.uuid4().hex}"
        self.make(staging_name)
        self._made.add(staging_name)
        try:
            yield self.path(staging_name)
            self.move(staging_name, name)
            self._made.add(name)
        finally:
            self.discard(staging_name)

    def move(self, name: str, target: str) -> None:
        """Rename a folder, raising ``FileExistsError`` if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(self.path(target))
        if not self._system.rename(self._locate(name), self._locate(target)):
            raise OSError(f"could not rename {self.path(name)} to {self.path(target)}")

    def write_text(self, name: str, text: str, epoch_millis: int | None = None) -> None:
        """Create a small text file, optionally setting its modification time."""
        with closing(self._system.create(self._locate(name), False)) as file:
            file.write(text.encode())
        if epoch_millis is not None:
            self._system.setTimes(self._locate(name), epoch_millis, -1)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._system.open(self._locate(name))) as file:
            return file.readAllBytes().decode()

    def first_note(self, name: str, text: str) -> str:
        """Store ``text`` under ``name`` if absent and return the stored text (first write wins)."""
        if not self.exists(name):
            with self.staged(name) as path:
                self.write_text(f"{path.removeprefix(self.path(''))}/note.txt", text)
        return self.read_text(f"{name}/note.txt")

    def discard(self, name: str) -> None:
        """Delete a folder if this instance staged it; otherwise do nothing."""
        if name in self._made:
            self._system.delete(self._locate(name), True)
            self._made.remove(name)

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
