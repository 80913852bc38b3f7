"""Tables arriving as streams of Parquet files.

A table's stream is the folder new files land in.  ``file_pattern`` limits
the stream to one table's files when several tables share a folder.  The
schema is the declared one, so nothing is inferred from the first file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.model import SCHEMAS
from marketlens.sources.tables import conform


# Files per micro-batch: a large backlog is drained in bounded batches
# (with the availableNow trigger, all of them, one batch after another).
DEFAULT_FILES_PER_TRIGGER = 1000


def table_stream(spark: SparkSession, location: str, name: str,
                 max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Stream table ``name`` of a location.

    A table stored as a folder streams its folder; a table stored as a
    single file streams the location, limited to that file name.
    """
    path = f"{location.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return read_table_stream(spark, path, name, max_files_per_trigger=max_files_per_trigger)
    return read_table_stream(spark, location, name, file_pattern=f"{name}.parquet",
                             max_files_per_trigger=max_files_per_trigger)


def read_table_stream(spark: SparkSession, folder: str, name: str, file_pattern: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(folder), name)
