"""Column expressions shared by batch and streaming jobs."""

from marquee.functions.columns import (
    dmy_text,
    genre_list,
    is_blank,
    message_fields,
    newest,
    parse_dmy_date,
    unix_day,
    utc_iso_text,
)

__all__ = [
    "dmy_text",
    "genre_list",
    "is_blank",
    "message_fields",
    "newest",
    "parse_dmy_date",
    "unix_day",
    "utc_iso_text",
]
