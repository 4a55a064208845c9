"""Score and experience bands.

A band is ``trunc((x - origin) / width) * width + origin``.  Division
truncates toward zero, not toward minus infinity, so scores 21 to 39 all
fall in band 30 and experience -1 falls in band 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score bands start at the lowest possible score and are ten points wide.
SCORE_BAND_ORIGIN = 30
SCORE_BAND_WIDTH = 10
# Experience bands are two years wide, starting at zero.
EXPERIENCE_BAND_ORIGIN = 0
EXPERIENCE_BAND_WIDTH = 2


def band(value: Column, origin: int, width: int) -> Column:
    """Truncating band of an integer column; NULL stays NULL.

    ``trunc(a / w) * w`` equals ``a - (a % w)`` because ``%`` keeps the sign
    of the dividend.  The arithmetic is in bigint so no int input overflows.
    """
    shifted = value.cast("bigint") - F.lit(origin).cast("bigint")
    return (shifted - shifted % F.lit(width) + F.lit(origin)).cast("int")


def score_band(score: Column, origin: int = SCORE_BAND_ORIGIN,
               width: int = SCORE_BAND_WIDTH) -> Column:
    return band(score, origin, width)


def experience_band(experience_years: Column, origin: int = EXPERIENCE_BAND_ORIGIN,
                    width: int = EXPERIENCE_BAND_WIDTH) -> Column:
    return band(experience_years, origin, width)
