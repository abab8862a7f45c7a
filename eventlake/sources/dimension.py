"""The event-type dimension: its seed rows, and where a lake stores it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake import schemas
from eventlake.sources.lake import stored_at

# Seed rows of the event-type dimension: (event_type, category, label).  Three
# "mechanical" types and twelve "human-social" ones.
SEED_EVENT_TYPES = [
    ("PushEvent", "mechanical", "Push"),
    ("CreateEvent", "mechanical", "Create (branch/tag/repo)"),
    ("DeleteEvent", "mechanical", "Delete (branch/tag)"),
    ("PullRequestEvent", "human-social", "Pull Request"),
    ("PullRequestReviewEvent", "human-social", "PR Review"),
    ("PullRequestReviewCommentEvent", "human-social", "PR Review Comment"),
    ("IssuesEvent", "human-social", "Issue"),
    ("IssueCommentEvent", "human-social", "Issue Comment"),
    ("CommitCommentEvent", "human-social", "Commit Comment"),
    ("WatchEvent", "human-social", "Star"),
    ("ForkEvent", "human-social", "Fork"),
    ("ReleaseEvent", "human-social", "Release"),
    ("PublicEvent", "human-social", "Made Public"),
    ("MemberEvent", "human-social", "Member Added"),
    ("GollumEvent", "human-social", "Wiki Edit"),
]


def event_type_dim(spark: SparkSession) -> DataFrame:
    """The seed dimension as a DataFrame (15 rows)."""
    return spark.createDataFrame(SEED_EVENT_TYPES, schemas.DIM)


def read_dimension(spark: SparkSession, path: str) -> DataFrame:
    """The dimension stored at ``path``; the seed rows if none is stored there."""
    stored = stored_at(spark, path)
    return spark.read.schema(schemas.DIM).parquet(stored) if stored else event_type_dim(spark)
