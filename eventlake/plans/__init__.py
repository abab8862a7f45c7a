"""Runnable jobs and reports.

Each public function here takes a ``SparkSession`` and the folder that holds
the pipeline's tables (see ``eventlake.sources.tables``), runs one job or
report end to end, and returns its result as a DataFrame.  Jobs that write
(clean, aggregate, load) write into a fresh folder under the shared scratch
root (``spark.checkpoint.dir``) and return what they stored, read back.
"""
