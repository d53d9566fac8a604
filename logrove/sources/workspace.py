"""Working directories owned by the current run. The library never deletes files anywhere else."""

import atexit
import contextlib
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from logrove.session import get_shared_dir
from logrove.sources.location import Location

# Set to "true" to keep scratch data for inspection after the process exits.
KEEP_SCRATCH_KEY = "spark.logrove.keepScratch"


class Workspace:
    """A new, uniquely named directory under ``parent`` whose contents are owned by the current run."""

    def __init__(self, parent: Location, label: str) -> None:
        self.root = (parent / f"{label}-{uuid4().hex}").make_folder()

    def __truediv__(self, name: str) -> Location:
        return self.root / name

    def owns(self, location: Location) -> bool:
        """Return whether the location is the workspace root or a path under it."""
        is_under_root = f"{location.path}/".startswith(f"{self.root.path}/")
        return is_under_root and ".." not in location.path[len(self.root.path) :].split(
            "/"
        )

    def remove(self, location: Location) -> None:
        """Delete a file or directory in this workspace. Raise ``PermissionError`` for any other path."""
        if not self.owns(location):
            raise PermissionError(f"{location.path} was not made by this run")
        self.root.file_system.delete(location.hadoop_path, True)

    def discard(self) -> None:
        """Delete the whole workspace."""
        self.remove(self.root)


def create_scratch_workspace(spark: SparkSession, label: str) -> Workspace:
    """Create a workspace in the shared directory. It is kept until process exit because results read it lazily."""
    workspace = Workspace(Location(spark, get_shared_dir(spark)), f"logrove-{label}")
    if spark.conf.get(KEEP_SCRATCH_KEY, "false") != "true":
        atexit.register(_discard_if_reachable, workspace)
    return workspace


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to Parquet in a scratch workspace and read it back.

    Unlike a checkpoint, the result is compressed, supports column pruning and gives the planner accurate size statistics.
    """
    path = (create_scratch_workspace(df.sparkSession, label) / "rows").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _discard_if_reachable(workspace: Workspace) -> None:
    with contextlib.suppress(Py4JError, OSError):
        workspace.discard()
