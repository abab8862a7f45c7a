"""Listing the landing area where hourly feed files are stored byte for byte."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.session import configure
from eventlake.sources.feed_files import range_glob
from eventlake.sources.lake import glob_matches, path_exists


def _qualified(spark: SparkSession, uri: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def list_landing(spark: SparkSession, landing_uri: str, start=None, end=None) -> DataFrame:
    """One row per object in the landing folder: ``object_key``, ``size_bytes``, ``last_modified``.

    Keys are paths relative to the landing folder, so an object in a subfolder
    never looks like a top-level hourly file.  File contents are not read.  With
    ``start`` and ``end`` only the top-level objects whose names start with a
    date of the range are returned, from one glob over the range.  A landing folder that does not
    exist yet lists as empty; every other listing error is raised.
    """
    configure(spark)
    if not path_exists(spark, landing_uri):
        return spark.createDataFrame([], schemas.LANDING_OBJECT)
    root = _qualified(spark, landing_uri) + "/"
    reader = spark.read.format("binaryFile")
    if start is not None and end is not None:
        pattern = range_glob(landing_uri, start, end, suffix="*")
        if not glob_matches(spark, pattern):
            return spark.createDataFrame([], schemas.LANDING_OBJECT)
        files = reader.load(pattern)
    else:
        files = reader.option("recursiveFileLookup", "true").load(landing_uri)
    return files.select(
        F.when(F.col("path").startswith(root), F.expr(f"substring(path, {len(root) + 1})"))
        .otherwise(F.col("path")).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )
