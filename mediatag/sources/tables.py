"""Reading the stored tables, as batch DataFrames or as streams.

A table is ``{folder}/{name}.parquet``: one Parquet file or a folder of them.
Streams always use the declared schema in ``mediatag.schemas``; nothing is
inferred from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mediatag.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table as a batch DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.getFileStatus(hpath).isFile()
    except Exception:
        return False


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The stream source wants a folder; a single file is named through a
    one-file glob (its last letter as a character class) instead.
    """
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a stream with its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, table_path(folder, name)))
