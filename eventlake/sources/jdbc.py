"""Publishing hourly counts to a relational serving database over JDBC, and reading it back.

* ``jdbc_append`` appends rows with Spark's JDBC writer (one connection per task).
* ``jdbc_replace_days`` makes a reload of a date range atomic: executors first
  write the new rows into a staging table; then one transaction on Spark's
  driver deletes the range's rows from the target, copies the staging rows in,
  and commits.  Any failure rolls the transaction back, so the target keeps
  its old rows.  The staging table is dropped afterwards.
* ``jdbc_read`` reads a table split into ``num_partitions`` date ranges, so a
  large fact table is read by many tasks in parallel.

The connection string, credentials and driver class come from the caller;
nothing here reads the environment.  The transaction uses the JVM's
``java.sql.DriverManager`` through the session's gateway, which exists only in
classic (non-Connect) sessions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventlake import schemas

FACT_COLUMNS = [f.name for f in schemas.FACT.fields]


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    table: str
    properties: dict[str, str]

    def writer_options(self, table: str | None = None) -> dict[str, str]:
        return {"url": self.url, "dbtable": table or self.table, **self.properties}


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def delete_range_sql(table: str, column: str = "date") -> str:
    """Parameterised delete of an inclusive date range."""
    return f"DELETE FROM {table} WHERE {_quote(column)} BETWEEN CAST(? AS DATE) AND CAST(? AS DATE)"


def copy_sql(table: str, staging: str, columns: list[str] = FACT_COLUMNS) -> str:
    cols = ", ".join(_quote(c) for c in columns)
    return f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}"


def jdbc_append(df: DataFrame, target: JdbcTarget) -> None:
    """Append ``df`` to the target table."""
    df.select(*FACT_COLUMNS).write.format("jdbc").options(**target.writer_options()).mode(
        "append").save()


def _write_staging(rows: DataFrame, target: JdbcTarget, staging: str) -> None:
    rows.select(*FACT_COLUMNS).write.format("jdbc").options(
        **target.writer_options(staging)).mode("overwrite").save()


def _jvm_connection(spark: SparkSession, target: JdbcTarget):
    """A ``java.sql.Connection`` opened on Spark's driver through the session's gateway."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in target.properties.items():
        if key != "driver":
            props.setProperty(key, value)
    if "driver" in target.properties:
        jvm.java.lang.Class.forName(target.properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(target.url, props)


def jdbc_replace_days(spark: SparkSession, rows: DataFrame, target: JdbcTarget,
                      start: dt.date | str, end: dt.date | str,
                      connect: Callable[[], object] | None = None,
                      write_staging: Callable[[DataFrame, JdbcTarget, str], None] = _write_staging
                      ) -> int:
    """Replace the target's rows of ``start`` to ``end`` with ``rows`` in one transaction.

    Returns how many old rows were deleted.  ``rows`` must already have passed
    the load checks (see ``eventlake.plans.batch``).  ``connect`` and
    ``write_staging`` default to a JDBC connection on Spark's driver and Spark's
    JDBC writer.
    """
    staging = f"{target.table}_staging_{uuid.uuid4().hex[:12]}"
    write_staging(rows, target, staging)
    conn = connect() if connect is not None else _jvm_connection(spark, target)
    try:
        conn.setAutoCommit(False)
        try:
            stmt = conn.prepareStatement(delete_range_sql(target.table))
            stmt.setString(1, str(start))
            stmt.setString(2, str(end))
            deleted = stmt.executeUpdate()
            stmt.close()
            copy = conn.createStatement()
            copy.executeUpdate(copy_sql(target.table, staging))
            copy.close()
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.setAutoCommit(True)
            drop = conn.createStatement()
            drop.executeUpdate(f"DROP TABLE {staging}")
            drop.close()
    finally:
        conn.close()
    return int(deleted)


def jdbc_read(spark: SparkSession, target: JdbcTarget, lower: dt.date | str | None = None,
              upper: dt.date | str | None = None, num_partitions: int = 1,
              column: str = "date") -> DataFrame:
    """Read the target table; with bounds, split into ``num_partitions`` ranges of ``column``."""
    reader = spark.read.format("jdbc").options(**target.writer_options())
    if lower is not None and upper is not None and num_partitions > 1:
        reader = (reader.option("partitionColumn", column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    return reader.load()
