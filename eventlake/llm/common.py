"""Helpers that the text operators share: stored steps, size-checked joins, Arrow text access."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import configure, new_run_dir

#: Largest side, in bytes, that a join may broadcast.
BROADCAST_BYTES = 32 << 20
#: Spark's switch for deleting the shuffle files of a query when it ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def _shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Queries that run meanwhile leave no shuffle files behind."""
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared scratch folder and read it back.

    Later steps start from these files, so a lost executor costs no recomputation
    of what came before.  The shuffle files behind them go at once; jobs of many steps
    would otherwise gather them on the executors' disks until the driver collects garbage.
    """
    path = new_run_dir(df.sparkSession, name)
    with _shuffles_deleted(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_checked(large: DataFrame, stored: DataFrame, on, how: str, row_bytes: int = 16) -> DataFrame:
    """Join, broadcasting ``stored`` only if its counted rows fit ``BROADCAST_BYTES``.

    ``stored`` should come from ``store``, so that counting it reads file footers only.
    A larger side is shuffled instead; the result is the same.
    """
    if stored.count() * row_bytes <= BROADCAST_BYTES:
        stored = F.broadcast(stored)
    return large.join(stored, on, how)


def drawn(share: float, *columns: str) -> Column:
    """Whether the hash of ``columns`` is among the lowest ``share`` of all 64-bit values, however small the share."""
    return F.xxhash64(*columns) < F.lit(round(share * 2**64) - 2**63) if share < 1 else F.lit(True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where lambdas in ``body`` use it."""
    return F.transform(F.array(value), body).getItem(0)


def byte_slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Cut a string column into runs of rows of about ``max_bytes``; a longer text is its own run."""
    if not len(column):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(column):
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield column.slice(row, stop - row)
        row = stop


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column as one array of code points, and where each text begins.

    The second array has one entry more than the column; a null is an empty text.
    """
    texts = ["" if t is None else t for t in column.to_pylist()]
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), bounds


def mix64(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Parts:
    """The parts of texts by their ids, kept within a task so that a text in many pairs is split once.

    ``split`` takes a string column and returns the parts of each text.  When more than
    ``limit`` parts are kept, all are dropped and collected anew.
    """

    def __init__(self, split: Callable[[pa.Array], list], size: Callable[[object], int], limit: int = 4_000_000):
        self.split, self.size, self.limit, self.kept, self.n = split, size, limit, {}, 0

    def of(self, ids: list, texts: pa.Array) -> list:
        if self.n > self.limit:
            self.kept, self.n = {}, 0
        new = {key: row for row, key in enumerate(ids) if key not in self.kept}
        if new:
            for key, part in zip(new, self.split(texts.take(pa.array(list(new.values()))))):
                self.kept[key] = part
                self.n += self.size(part)
        return [self.kept[key] for key in ids]
