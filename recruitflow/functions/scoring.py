"""Application score.

Eight points per year of experience, ten more when the candidate is 25 to
35 inclusive, plus the applicant's noise, clamped to 30..100.  Experience
outside 0..10 is used as given; the clamp bounds the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POINTS_PER_YEAR = 8
AGE_BONUS = 10
BONUS_AGE_LOW = 25
BONUS_AGE_HIGH = 35
MIN_SCORE = 30
MAX_SCORE = 100


def application_score(age: Column, experience_years: Column,
                      noise: Column | None = None) -> Column:
    """Score as int; NULL when age or experience is unknown.

    A NULL noise counts as 0.  ``greatest`` and ``least`` skip NULLs, so the
    NULL case is handled before clamping instead of turning into 30.
    """
    noise = F.coalesce(noise, F.lit(0)) if noise is not None else F.lit(0)
    bonus = F.when(age.between(BONUS_AGE_LOW, BONUS_AGE_HIGH), F.lit(AGE_BONUS)).otherwise(0)
    raw = (experience_years.cast("bigint") * POINTS_PER_YEAR
           + bonus.cast("bigint") + noise.cast("bigint"))
    clamped = F.least(F.greatest(raw, F.lit(MIN_SCORE).cast("bigint")),
                      F.lit(MAX_SCORE).cast("bigint"))
    return F.when(age.isNull() | experience_years.isNull(), F.lit(None)) \
        .otherwise(clamped).cast("int")
