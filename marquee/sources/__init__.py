"""Readers: the rating tables, delimited and JSON exports, and the message topic."""

from marquee.sources.files import read_delimited, read_json_records
from marquee.sources.messages import read_messages, stream_messages
from marquee.sources.tables import read_table

__all__ = [
    "read_delimited",
    "read_json_records",
    "read_messages",
    "read_table",
    "stream_messages",
]
