"""Continuous clean: append typed events by date and quarantine refused lines.

One query reads the source once and writes both outputs of each micro-batch, each to
a folder named for the query and the batch.  After a stop Spark repeats the unfinished
batch with the same files; it then replaces the folders that it had written.  So
each output has every row exactly once, also when the stop came between the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.bots import BOT_SUFFIX
from eventlake.operators.clean import accepted_events, refused_rows

#: What the clean step reads of a raw row.
COLUMNS = ["source_file", "corrupt_record", "id", "type", "created_at", "actor", "repo"]


def _write_batch(rows: DataFrame, path: str, name: str, partition_col: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(partition_col).parquet(f"{path}/batch={name}"))


def start_clean_stream(raw_stream: DataFrame, events_path: str, quarantine_path: str,
                       checkpoint_path: str, available_now: bool = True,
                       bot_suffix: str = BOT_SUFFIX) -> StreamingQuery:
    """Start the query that writes events and quarantine."""

    def store(batch: DataFrame, batch_id: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        rows = batch.persist()  # no larger than one micro-batch without its payloads
        try:
            _write_batch(accepted_events(rows, bot_suffix), events_path, f"{query}-{batch_id}", "date")
            _write_batch(refused_rows(rows), quarantine_path, f"{query}-{batch_id}", "file_date")
        finally:
            rows.unpersist()

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (raw_stream.select(*COLUMNS).writeStream.option("checkpointLocation", checkpoint_path)
            .foreachBatch(store).trigger(**trigger).start())
