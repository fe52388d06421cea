"""Readers, ingest jobs and sinks.

Ingest never drops a line: each query applies its own validity rules, so the
typed tables keep the raw line and every column that can be derived from it.
"""

from flockstat.sources.tables import line_table, read_lines, read_table
from flockstat.sources.tweets import ingest_tweets, tweet_fields
from flockstat.sources.users import ingest_users, user_fields
from flockstat.sources.posts import ingest_post_history, post_fields

__all__ = ["line_table", "read_lines", "read_table", "ingest_tweets",
           "tweet_fields", "ingest_users", "user_fields",
           "ingest_post_history", "post_fields"]
