"""Text to typed values and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign, then digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A full date and time; the zone is optional.
DATE_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]+)?)?"
WITHOUT_ZONE = DATE_TIME + r"\z"
WITH_ZONE = DATE_TIME + r" ?(Z|UTC|[+-][0-9]{1,2}(:?[0-9]{2})?)\z"


def integer_text(text: Column) -> Column:
    """Int value of text holding an integer; NULL otherwise (or on overflow)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_utc_timestamp(text: Column) -> Column:
    """ISO-8601 text to a timestamp; NULL when unreadable or not a full date and time.

    Text without a zone is UTC wall time, whatever the session's zone.
    """
    zoned = F.when(text.rlike(WITHOUT_ZONE), F.concat(text, F.lit("Z"))).when(
        text.rlike(WITH_ZONE), text)
    return zoned.try_cast("timestamp")

