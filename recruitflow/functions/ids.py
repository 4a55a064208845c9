"""Candidate id rules.

A candidate id is a UUID: 32 hex digits in either case, written either
plainly or hyphenated in the 8-4-4-4-12 layout.  Ids are compared ignoring
case and hyphen layout, and stored lower-case and hyphenated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a UUID: 32 bare hex digits, or 8-4-4-4-12 with hyphens.
UUID_PATTERN = (r"^([0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}"
                r"-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})\z")


def is_uuid_text(text: Column) -> Column:
    """True for a well-formed id; NULL for NULL input."""
    return text.rlike(UUID_PATTERN)


def uuid_match_key(text: Column) -> Column:
    """Comparison key: lower-case hex digits with hyphens removed."""
    return F.lower(F.regexp_replace(text, "-", ""))


def normalize_uuid(text: Column) -> Column:
    """Stored form of a well-formed id: lower-case, hyphenated 8-4-4-4-12."""
    hex32 = uuid_match_key(text)
    return F.concat_ws("-", F.substring(hex32, 1, 8), F.substring(hex32, 9, 4),
                       F.substring(hex32, 13, 4), F.substring(hex32, 17, 4),
                       F.substring(hex32, 21, 12))
