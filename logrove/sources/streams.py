"""File-based streaming sources. The streaming jobs accept any streaming DataFrame, so other sources also work."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from logrove.session import configure
from logrove.sources.location import Location

# By default, a JSON line containing a string longer than 20 million characters is parsed as an all-null row.
READ_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def read_stream(
    source: Location,
    schema: StructType,
    file_format: str = "parquet",
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream a directory or single file from the beginning, oldest files first, with optional per-trigger limits."""
    reader = (
        configure(source.spark)
        .readStream.format(file_format)
        .schema(schema)
        .options(**READ_OPTIONS)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # Spark treats a plain path as a directory, so a single file must be given as a glob pattern.
    return reader.load(
        f"{source.path[:-1]}[{source.path[-1]}]" if source.is_file() else source.path
    )
