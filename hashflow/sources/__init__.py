"""Readers for the feed tables, landed files and line streams, with declared schemas."""

from hashflow.sources.tables import (
    BOARD_POSTS_SCHEMA,
    FEED_LINES_SCHEMA,
    LEXICON_SCHEMA,
    MESSAGE_LABELS_SCHEMA,
    SOCKET_LINES_SCHEMA,
    TRACK_RULES_SCHEMA,
    read_table,
)
from hashflow.sources.lines import read_lines, read_feed, stream_table

__all__ = [
    "BOARD_POSTS_SCHEMA",
    "FEED_LINES_SCHEMA",
    "LEXICON_SCHEMA",
    "MESSAGE_LABELS_SCHEMA",
    "SOCKET_LINES_SCHEMA",
    "TRACK_RULES_SCHEMA",
    "read_table",
    "read_lines",
    "read_feed",
    "stream_table",
]
