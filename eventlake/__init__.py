"""eventlake: a Spark-native pipeline and report layer for developer-activity event feeds.

The feed publishes one gzip JSON-lines file per UTC hour.  eventlake lands those
files, cleans them into typed, date-partitioned events, rolls the events up into
hourly counts per event type and bot flag, publishes the counts into a served
fact table with a rerunnable day replacement, and answers the weekday/weekend
questions over either the served table or the raw feed.

Every step is a function from DataFrames to DataFrames; reading and writing
happen at the edges (``eventlake.sources``), composite jobs live in
``eventlake.plans`` and the continuous variants in ``eventlake.streaming``.
"""

__version__ = "0.1.0"

__all__ = ["schemas", "session", "__version__"]
