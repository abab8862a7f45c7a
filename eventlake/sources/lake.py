"""Date-partitioned Parquet layers (silver events, quarantine, gold counts, served facts).

Writes replace only the date partitions present in the written data, so a rerun
of a day replaces that day and leaves every other day intact.  Reads take a
date range that Spark turns into partition filters.

Small tables that readers must never see half changed (gold, served) are written
whole with ``publish``: each write is a new version folder, and readers take the
newest one that Spark has marked complete.  A write that stops leaves the table as
it was.  Older versions stay until somebody deletes them (see ``versions``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake import schemas
from eventlake.functions.feed_keys import file_date
from eventlake.operators.clean import in_file_days
from eventlake.session import configure


def write_days(df: DataFrame, path: str, partition_col: str = "date",
               mode: str = "overwrite") -> int:
    """Write ``df`` partitioned by ``partition_col`` and return the number of rows written.

    ``overwrite`` replaces only the partitions that receive rows; ``append``
    adds files.  The count is observed during the write, so the data is not
    computed a second time to count it.
    """
    configure(df.sparkSession)
    obs = Observation(f"write_{partition_col}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        observed.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    return int(obs.get.get("rows", 0))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing directory (a metadata call)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether a Hadoop glob matches at least one path (a metadata call, no Spark job)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that a Hadoop glob matches, in order."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath().toString()) for s in fs.globStatus(hpath) or [])


def stored_at(spark: SparkSession, path: str) -> str | None:
    """The folder that holds a table's rows now: its newest complete version, or ``path`` itself."""
    complete = matches(spark, f"{path}/version-*/_SUCCESS")
    if complete:
        return complete[-1].rpartition("/")[0]
    if not glob_matches(spark, f"{path}/version-*"):
        return path if path_exists(spark, path) else None
    files = f"{path}/*.parquet"  # a plain table whose first version is not complete
    return files if glob_matches(spark, files) else None


def next_version(spark: SparkSession, path: str) -> str:
    """A new folder for the next version of a table."""
    last = max((int(p.rpartition("/version-")[2].split("-")[0]) for p in matches(spark, f"{path}/version-*")), default=0)
    return f"{path}/version-{last + 1:08d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, path: str, partition_col: str = "date", made: list[str] | None = None) -> int:
    """Make ``df`` the whole content of a small table in one step; returns its rows.

    ``df`` may read the table's present version.  One writer at a time.  The new
    version's folder is added to ``made``, for ``versions.clean_up``.
    """
    version = next_version(df.sparkSession, path)
    if made is not None:
        made.append(version)
    return write_days(df.repartition(partition_col), version, partition_col, mode="append")


def dated(df: DataFrame, days: list[dt.date], partition_col: str = "date") -> DataFrame:
    """Rows dated one of ``days``; Spark reads only these partitions."""
    return df.where(F.col(partition_col).isin(days))


def outside(df: DataFrame, days: list[dt.date], partition_col: str = "date") -> DataFrame:
    """Rows that are dated none of ``days``."""
    return df.where(~F.coalesce(F.col(partition_col).isin(days), F.lit(False)))


def all_days(spark: SparkSession, path: str, partition_col: str = "date") -> list[dt.date]:
    """Days that have a partition in a layer (a metadata call)."""
    values = (p.rpartition("=")[2] for p in matches(spark, f"{path}/{partition_col}=*"))
    return sorted(dt.date.fromisoformat(v) for v in values if not v.startswith("__"))


def stored_days(spark: SparkSession, path: str, days: list[dt.date], partition_col: str = "date") -> list[dt.date]:
    """Which of ``days`` have a partition in a layer."""
    held = set(all_days(spark, path, partition_col))
    return [d for d in days if d in held]


def replace_days(df: DataFrame, path: str, schema: T.StructType, without_rows: list[dt.date],
                 partition_col: str = "date") -> int:
    """Replace the days of a layer with ``df``, and empty those of ``without_rows``, on which it has none."""
    n = write_days(df, path, partition_col)
    empty_days(df.sparkSession, path, schema, stored_days(df.sparkSession, path, without_rows, partition_col), partition_col)
    return n


def read_days(spark: SparkSession, path: str, schema: T.StructType,
              start: dt.date | str | None = None, end: dt.date | str | None = None,
              partition_col: str = "date") -> DataFrame:
    """Rows of a partitioned layer, optionally limited to an inclusive date range.

    A layer that does not exist yet reads as empty.
    """
    configure(spark)
    stored = stored_at(spark, path)
    if stored is None:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(stored)
    if start is not None:
        df = df.where(F.col(partition_col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(partition_col) <= F.lit(end).cast("date"))
    return df.select(schema.fieldNames())  # without the batch folders of a stream


def empty_days(spark: SparkSession, path: str, schema: T.StructType, days: list[dt.date],
               partition_col: str = "date") -> None:
    """Leave the given date partitions of a layer without rows.

    Uses Spark's static-partition overwrite (an ``INSERT OVERWRITE ... PARTITION``
    with no rows) through a temporary unmanaged catalog table over ``path``;
    dropping that table keeps the data.
    """
    if not days:
        return
    name = f"eventlake_layer_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    data_cols = [f for f in schema.fields if f.name != partition_col]
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in data_cols)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{partition_col}`) "
              f"LOCATION '{location}'")
    try:
        for day in days:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = DATE'{day}') "
                      f"SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def archive_raw(raw: DataFrame, path: str, start: dt.date | str, end: dt.date | str) -> int:
    """Store the raw rows of the files dated ``start`` to ``end`` as Parquet, by file date.

    Landed gzip JSON is parsed once; later runs read the archive, where a date
    range prunes whole ``file_date`` partitions.  Reruns replace the range's
    partitions.  Returns the rows written.
    """
    rows = in_file_days(raw, start, end).withColumn("file_date", file_date("source_file"))
    if dt.date.fromisoformat(str(start)) != dt.date.fromisoformat(str(end)):
        rows = rows.hint("rebalance", "file_date")
    return write_days(rows, path, "file_date")


def read_archive(spark: SparkSession, path: str, start: dt.date | str | None = None,
                 end: dt.date | str | None = None) -> DataFrame:
    """Raw rows (``schemas.RAW``) from an archive written by ``archive_raw``."""
    archived = T.StructType([*schemas.RAW.fields, T.StructField("file_date", T.DateType())])
    rows = read_days(spark, path, archived, start, end, partition_col="file_date")
    return rows.select(*[f.name for f in schemas.RAW.fields])
