"""Reading-time parsing.

``lastUpdated`` stays text in keys and outputs; these expressions derive the
instant it names only where a time is needed (partitioning, hourly buckets,
newest reading).  All arithmetic is on microseconds since the epoch, so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time with Z or a numeric offset, optional fraction.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$"
# 'YYYY-MM-DD HH:MM:SS', read as UTC.
PLAIN_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def reading_instant(text: Column | str) -> Column:
    """The instant a ``lastUpdated`` text names, or NULL for other spellings."""
    col = F.col(text) if isinstance(text, str) else text
    iso = F.regexp_replace(col, r"([+-]\d{2})(\d{2})$", "$1:$2")
    return (F.when(col.rlike(ISO_WITH_ZONE), F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")))
            .when(col.rlike(PLAIN_UTC),
                  F.try_to_timestamp(F.concat(col, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
