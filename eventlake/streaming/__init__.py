"""Continuous variants of the batch jobs, as Structured Streaming queries.

Raw feed rows arrive as files (Parquet rows of the raw layout, or landed gzip
JSON files) in any batching and order.  Every query keeps its progress in a
checkpoint folder, so a stopped query restarts where it left off and neither
loses nor repeats a row.
"""
