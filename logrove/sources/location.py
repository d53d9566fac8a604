"""Path operations on the cluster's file system, using Spark's Hadoop FileSystem client."""

from collections.abc import Iterator
from contextlib import closing
from copy import copy
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

_DIR_RENAME_LOCK = Lock()


class Location:
    """A file or directory path. Deletion is left to ``Workspace``, which only deletes paths it owns."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, str(path)
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child.path = f"{self.path.rstrip('/')}/{name}"
        return child

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def hadoop_path(self):
        """The Hadoop ``Path`` to pass to the ``file_system`` client."""
        return self._to_hadoop(self.path)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.file_system.isFile(self.hadoop_path)

    def is_empty(self) -> bool:
        """Return whether the directory has no ``children``."""
        return next(self._entries(), None) is None

    def children(self) -> list["Location"]:
        """List the directory's entries sorted by name, excluding those that Spark treats as hidden."""
        return [self / name for name in sorted(self._entries())]

    def total_bytes(self) -> int:
        """Return the total size of the directory's contents, or 0 if it does not exist."""
        return (
            self.file_system.getContentSummary(self.hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def make_folder(self) -> "Location":
        """Create the directory and any missing parents."""
        if not self.file_system.mkdirs(self.hadoop_path):
            raise OSError(f"could not create {self.path}")
        return self

    def move_to(self, target: "Location") -> None:
        """Move to ``target``, whose parent must exist. A directory merges into an existing one; a file never overwrites."""
        if self.is_file():
            if not self._rename(target):
                raise OSError(f"could not move {self.path} to {target.path}")
            return
        with _DIR_RENAME_LOCK:
            # If another process creates the target concurrently, the rename nests this directory inside it.
            unmerged_dir = target / self.name if self._rename(target) else self
        if unmerged_dir is self or unmerged_dir.exists():
            unmerged_dir._merge_into(target)

    def set_modified(self, epoch_millis: int) -> None:
        """Set the modification time, which file streams use to order their input."""
        self.file_system.setTimes(self.hadoop_path, epoch_millis, -1)

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        with closing(self.file_system.create(temp_file.hadoop_path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _rename(self, target: "Location") -> bool:
        return not target.exists() and self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        )

    def _merge_into(self, target: "Location") -> None:
        """Move all files in a single call by committing them as task output with ``FileOutputCommitter``."""
        jvm = self.spark._jvm
        mapreduce_package = "org.apache.hadoop.mapreduce"
        hadoop_conf = getattr(jvm, "org.apache.hadoop.conf.Configuration")(
            self.spark._jsc.hadoopConfiguration()
        )
        hadoop_conf.set("mapreduce.fileoutputcommitter.algorithm.version", "2")
        attempt_id = getattr(jvm, f"{mapreduce_package}.TaskAttemptID")()
        task_context = getattr(jvm, f"{mapreduce_package}.task.TaskAttemptContextImpl")(
            hadoop_conf, attempt_id
        )
        committer = getattr(jvm, f"{mapreduce_package}.lib.output.FileOutputCommitter")(
            target.hadoop_path, task_context
        )
        committer.commitTask(task_context, self.hadoop_path)

    def _entries(self) -> Iterator[str]:
        for status in (
            self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        ):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name
