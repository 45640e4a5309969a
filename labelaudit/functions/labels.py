"""Label, band and range rules of the review screens as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelaudit import schemas


def is_irrelevant(relevancy: Column) -> Column:
    """Irrelevant when the lower-cased relevancy mentions irrelevant or
    nonsense (the review-screen rule)."""
    low = F.lower(relevancy)
    return low.contains("irrelevant") | low.contains("nonsense")


def is_not_useful(relevancy: Column) -> Column:
    """True unless the relevancy is exactly ``useful`` (the recommendation
    rule; null gives true)."""
    return ~relevancy.eqNullSafe(F.lit("useful"))


def relevancy_label(irrelevant: Column, profane: Column) -> Column:
    """Relevancy text stored with a human evaluation; null flags are false."""
    return (F.when(F.coalesce(irrelevant, F.lit(False)),
                   F.lit("nonsense or irrelevant"))
            .when(F.coalesce(profane, F.lit(False)),
                  F.lit("profane but useful"))
            .otherwise(F.lit("useful")))


def is_extreme(score: Column, threshold: float = 0.5) -> Column:
    """Score strictly beyond +-threshold; null is not extreme."""
    return F.coalesce((score > threshold) | (score < -threshold), F.lit(False))


def band(score: Column, threshold: float = 0.5, none_value=None) -> Column:
    """positive above threshold, negative below -threshold, else neutral;
    a null score gives ``none_value``."""
    return (F.when(score.isNull(), F.lit(none_value))
            .when(score > threshold, F.lit("positive"))
            .when(score < -threshold, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def round_half_up(x: Column) -> Column:
    """Whole-number rounding with halves going up (toward +infinity)."""
    return F.floor(x + F.lit(0.5))


def score_label(score: Column) -> Column:
    """Overall score to label after rounding halves up: >=4 Positive,
    <=2 Negative, else Neutral; null stays null."""
    r = round_half_up(score.cast("double"))
    return (F.when(r.isNull(), F.lit(None).cast("string"))
            .when(r >= 4, F.lit("Positive"))
            .when(r <= 2, F.lit("Negative"))
            .otherwise(F.lit("Neutral")))


def step_clamp(score: Column, lo: float = -1.0, hi: float = 1.0) -> Column:
    """Value a slider holds: limited to [lo, hi], one decimal, halves away
    from zero."""
    return F.round(F.least(F.greatest(score, F.lit(lo)), F.lit(hi)), 1)


def in_set(c: Column, values) -> Column:
    """Exact membership; null is never a member."""
    return F.coalesce(c.isin(list(values)), F.lit(False))


def is_sentiment_label(c: Column) -> Column:
    return in_set(c, schemas.SENTIMENT_LABELS)


def is_relevancy_label(c: Column) -> Column:
    return in_set(c, schemas.RELEVANCY_LABELS)


def tenths(x: Column) -> Column:
    """A number of at least 0 in whole tenths.  Its exact binary value is rounded,
    halves up, so 0.25 gives 3 and 0.35 (stored slightly below) gives 3 too."""
    near = F.floor(x * 10 + 0.5)

    def reaches(k: Column) -> Column:
        # The sign of 20x - (2k - 1); near zero, each of these steps is exact.
        return (x * 16 - (k * 2 - 1)) + x * 4 >= 0

    return F.when(reaches(near + 1), near + 1).when(reaches(near), near).otherwise(near - 1)


def signed_one_decimal(score: Column) -> Column:
    """'(+0.7)', '(-0.3)' or '(0.0)' as the dashboard prints a score;
    null stays null."""
    sign = F.when(score > 0, F.lit("+")).when(score < 0, F.lit("-")).otherwise(F.lit(""))
    n = tenths(F.abs(score))
    return F.concat(F.lit("("), sign, F.floor(n / 10).cast("string"), F.lit("."), (n % 10).cast("string"), F.lit(")"))
