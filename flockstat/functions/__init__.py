"""Column expressions shared by the ingest jobs and queries.

Every function here takes and returns :class:`pyspark.sql.Column` objects built
from built-in Spark functions, so they run inside whole-stage code generation
on the executors and never call back into Python.
"""

from flockstat.functions.escapes import normalize_location, unescape_backslashes
from flockstat.functions.fields import (
    comma_fields, first_field, location_raw, parse_int32, tweet_favs_raw,
    tweet_text)
from flockstat.functions.text import (
    LETTERS, WIDE, count_words, mentions, sanitize_for_bin, tokens,
    word_runs)
from flockstat.functions.times import parse_post_time, utc_wall_clock
from flockstat.functions.xml import with_xml_attributes, xml_attributes

__all__ = [
    "comma_fields", "first_field", "location_raw", "parse_int32",
    "tweet_favs_raw", "tweet_text", "unescape_backslashes",
    "normalize_location", "LETTERS", "WIDE", "count_words", "mentions",
    "sanitize_for_bin", "tokens", "word_runs", "parse_post_time",
    "utc_wall_clock", "with_xml_attributes", "xml_attributes",
]
