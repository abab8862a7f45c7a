"""Downloading pending hourly files from the public feed into the landing area.

The pending hours are spread over a bounded number of tasks (``parallelism``
caps the load on the feed).  Each task copies its files byte for byte and in small
pieces, so only one small status row per file comes back to Spark's driver.

* A download is tried up to five times; waits grow exponentially, clamped to
  2-30 seconds; any error (an HTTP 404 or a body cut short included) is retried.  An hour that
  exhausts its attempts fails the task, and so the job.
* A file is written under a hidden temporary name and then moved to its key,
  so a listing never sees half a file.  A file that is already there is
  skipped, so task retries and reruns do not fetch it again.

``fetch`` and ``sleep`` are injectable for tests and for other transports.
"""

from __future__ import annotations

import shutil
import time
import urllib.request
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUS_SCHEMA = "key string, size_bytes bigint, attempts int, status string"


@dataclass(frozen=True)
class RetryPolicy:
    attempts: int = 5
    min_wait: float = 2.0
    max_wait: float = 30.0
    timeout: float = 60.0

    def wait(self, failed_attempts: int) -> float:
        return min(max(2.0 ** failed_attempts, self.min_wait), self.max_wait)


def open_url(url: str, timeout: float) -> BinaryIO:
    """Open a URL (http, https or file) for reading."""
    return urllib.request.urlopen(url, timeout=timeout)


def _copy(body: BinaryIO, out) -> int:
    """Copy a body in pieces; returns its size, which must be the announced one."""
    shutil.copyfileobj(body, out, 1 << 20)
    announced = getattr(body, "headers", {}).get("Content-Length")
    if announced is not None and int(announced) != out.tell():
        raise OSError(f"body ended after {out.tell()} of {announced} bytes")
    return out.tell()


def default_filesystem(landing_uri: str):
    """``(pyarrow filesystem, root path)`` for a landing URI (``s3a://`` is read as ``s3://``).

    Object-store credentials then come from pyarrow's own defaults; pass a
    ``filesystem`` factory to ``fetch_hours`` to supply them explicitly.
    """
    from pyarrow import fs

    uri = landing_uri.replace("s3a://", "s3://", 1)
    return fs.FileSystem.from_uri(uri)


def download_with_retries(url: str, open_target: Callable, policy: RetryPolicy, fetch: Callable,
                          sleep: Callable) -> tuple[int, int]:
    """Copy a URL to a target that each attempt opens anew; returns the size and the attempts."""
    last: Exception | None = None
    for attempt in range(1, policy.attempts + 1):
        try:
            with fetch(url, policy.timeout) as body, open_target() as out:
                return _copy(body, out), attempt
        except Exception as err:
            last = err
            if attempt < policy.attempts:
                sleep(policy.wait(attempt))
    raise RuntimeError(f"giving up on {url} after {policy.attempts} attempts") from last


def _fetch_partition(landing_uri: str, base_url: str | None, policy: RetryPolicy,
                     fetch: Callable, sleep: Callable, filesystem_factory: Callable):
    def run(batches):
        filesystem, root = filesystem_factory(landing_uri)
        from pyarrow import fs as pafs

        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                key = row.key
                url = getattr(row, "url", None) or f"{base_url.rstrip('/')}/{key}"
                final = f"{root.rstrip('/')}/{key}"
                info = filesystem.get_file_info(final)
                if info.type == pafs.FileType.File:
                    out.append((key, info.size, 0, "already_landed"))
                    continue
                filesystem.create_dir(root, recursive=True)
                temp = f"{root.rstrip('/')}/.{key}.{uuid.uuid4().hex}.tmp"
                size, attempts = download_with_retries(
                    url, lambda: filesystem.open_output_stream(temp), policy, fetch, sleep)
                filesystem.move(temp, final)
                out.append((key, size, attempts, "landed"))
            yield pd.DataFrame(out, columns=["key", "size_bytes", "attempts", "status"])

    return run


def fetch_hours(pending: DataFrame, landing_uri: str, base_url: str | None = None,
                parallelism: int = 8, policy: RetryPolicy = RetryPolicy(),
                fetch: Callable = open_url, sleep: Callable = time.sleep,
                filesystem: Callable = default_filesystem) -> DataFrame:
    """Land every pending hour (``key`` and optionally ``url`` columns).

    Runs the downloads once and returns their status rows
    ``(key, size_bytes, attempts, status)`` as a small DataFrame.  ``filesystem``
    maps the landing URI to ``(pyarrow filesystem, root path)`` on the executors.
    """
    spark = pending.sparkSession
    cols = ["key"] + (["url"] if "url" in pending.columns else [])
    work = pending.select(*cols).repartition(parallelism, F.col("key"))
    statuses = work.mapInPandas(
        _fetch_partition(landing_uri, base_url, policy, fetch, sleep, filesystem), STATUS_SCHEMA
    ).collect()
    return spark.createDataFrame(statuses, STATUS_SCHEMA)
