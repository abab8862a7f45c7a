"""Session settings the pipeline depends on.

``configure`` is idempotent and only touches runtime SQL settings, so it can be
applied to a session someone else built.  Object-store settings are static
Hadoop options; ``s3a_settings`` returns them for the session builder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Every date in the pipeline is a UTC date.  Column functions compute UTC
    # dates and hours from epoch microseconds, so results do not depend on this,
    # but displayed timestamps and JDBC/Parquet conversions do.
    "spark.sql.session.timeZone": "UTC",
    # Reruns replace only the date partitions present in the data written.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Runtime re-planning: coalesce small shuffle partitions, split skewed ones,
    # switch to broadcast joins when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the pipeline relies on and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def cluster_settings(total_cores: int, partition_mb: int = 128) -> dict[str, str]:
    """Sizing for a large cluster: settings to pass to the session builder.

    * ``spark.sql.shuffle.partitions`` starts at three waves of tasks; adaptive
      execution coalesces it down to ``partition_mb`` per partition at run time
      and splits skewed partitions, so the same setting serves a day and a backfill.
    * ``spark.sql.files.maxPartitionBytes`` keeps Parquet scan splits at
      ``partition_mb``; gzip feed files cannot be split and are one task each.
    """
    size = f"{partition_mb}m"
    return {
        "spark.sql.shuffle.partitions": str(max(8, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{4 * partition_mb}m",
        **RUNTIME_SETTINGS,
    }


def s3a_settings(endpoint: str, access_key: str, secret_key: str, tls: bool = True,
                 path_style: bool = True) -> dict[str, str]:
    """Hadoop S3A options for an object store holding the landing area and lake.

    Pass them to ``SparkSession.builder.config`` before the session starts.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(tls).lower(),
    }


def shared_scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that need intermediate tables write them here, never to a machine-local
    temporary folder.  Raises when the session names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared scratch root for one run of a job."""
    return f"{shared_scratch_root(spark)}/eventlake-runs/{name}-{uuid.uuid4().hex}"
