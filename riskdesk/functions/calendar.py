"""Parsing of the free-form creation time text into calendar parts.

Accepted: ``YYYY-MM-DD`` then ``T`` or one space, then ``HH:MM:SS``, optionally
followed by ``Z`` or a ``+HH:MM`` / ``-HH:MM`` offset. The wall-clock value is
kept and the offset ignored. Anything else, or an impossible date or time,
gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CREATED_AT_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})?\z"


def parse_created_at(text: Column) -> Column:
    """timestamp_ntz of the written wall-clock time, or null when it does not parse."""
    matched = text.rlike(CREATED_AT_PATTERN)
    part = lambda i: F.regexp_extract(text, CREATED_AT_PATTERN, i).cast("int")
    hour, minute, second = part(4), part(5), part(6)
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    stamp = F.try_make_timestamp_ntz(part(1), part(2), part(3), hour, minute, second)
    return F.when(matched & in_range, stamp)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Date, year, month, English month name and weekday (Monday 0) of a timestamp."""
    return {
        "created_date": F.to_date(ts),
        "created_year": F.year(ts).cast("int"),
        "created_month": F.month(ts).cast("int"),
        "month_name": F.date_format(ts, "MMMM"),
        "weekday_num": F.weekday(ts).cast("int"),
    }
