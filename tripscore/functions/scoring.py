"""Flight scores as integer hundredths, and exact ordering of mean scores.

Lower is better. With null delays read as 0:

    causes    = 1.3*weather + 0.3*late_aircraft + 0.7*airline + 0.55*security + 0.95*air_system
    score     = departure_delay + causes
    proximity = (departure_delay + 50) * (1 + 0.3*distance_days) - 50 + causes
    cancelled flights score 4000 instead.

All weights are whole hundredths, so scores are kept as exact ``BIGINT`` hundredths and every
mean is one division of two exact integers. Equal means are therefore equal doubles, and
rankings compare means as exact fractions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delay-cause weights in hundredths: weather 1.3, late aircraft 0.3, airline 0.7,
# security 0.55, air system 0.95.
CAUSE_WEIGHTS = (
    ("weather_delay", 130),
    ("late_aircraft_delay", 30),
    ("airline_delay", 70),
    ("security_delay", 55),
    ("air_system_delay", 95),
)
# Score of a cancelled flight.
CANCEL_PENALTY = 4000
# Offset added to the departure delay before the distance factor, and removed after it.
DELAY_OFFSET = 50
# Growth of the distance factor per day away from the anchor, in hundredths (0.3).
DISTANCE_SLOPE_HUNDREDTHS = 30
# Days on either side of an anchor date that a single-date search covers.
WINDOW_RADIUS = 10


@dataclass(frozen=True)
class ScoreOptions:
    """Scoring switches. ``cancel_penalty=None`` scores a cancelled flight by its delays."""

    cancel_penalty: int | None = CANCEL_PENALTY
    radius: int = WINDOW_RADIUS


def _zero_if_null(name: str) -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(0).cast("long"))


def causes_hundredths() -> Column:
    """Weighted sum of the five delay causes, in hundredths of a minute."""
    total = F.lit(0).cast("long")
    for name, weight in CAUSE_WEIGHTS:
        total = total + _zero_if_null(name) * F.lit(weight)
    return total


def departure_delay_or_zero() -> Column:
    return _zero_if_null("departure_delay")


def score_hundredths(distance: Column | None = None,
                     options: ScoreOptions = ScoreOptions()) -> Column:
    """Score of each flight row in hundredths.

    Without ``distance`` it is the plain score; with it, the proximity score for that many days
    from the anchor. A null distance counts as 0.
    """
    dep = departure_delay_or_zero()
    if distance is None:
        score = dep * 100 + causes_hundredths()
    else:
        factor = F.lit(100) + F.lit(DISTANCE_SLOPE_HUNDREDTHS) * F.coalesce(distance.cast("long"), F.lit(0))
        score = (dep + DELAY_OFFSET) * factor - DELAY_OFFSET * 100 + causes_hundredths()
    if options.cancel_penalty is not None:
        score = F.when(F.col("cancelled") == 1, F.lit(options.cancel_penalty * 100).cast("long")).otherwise(score)
    return score.cast("long")


def to_score(hundredths: Column) -> Column:
    """Hundredths back to a score as DOUBLE."""
    return hundredths.cast("double") / F.lit(100.0)


def mean_score(total_hundredths: str, count: str) -> Column:
    """Mean score from a sum of hundredths and a row count: one exact division."""
    return F.col(total_hundredths).cast("double") / (F.col(count).cast("double") * F.lit(100.0))


def exact_mean_order(total: str, count: str) -> list[Column]:
    """Sort keys that order ``total / count`` exactly, for positive counts.

    The quotient is split into its floor and three 8-digit chunks of the remaining fraction, all
    in exact 38-digit arithmetic. Distinct fractions whose counts stay below 1e12 differ within
    those 24 digits, so rows tie only when their means are equal fractions; the arithmetic holds
    for counts up to 1e29.
    """
    t, n = f"cast(`{total}` AS DECIMAL(38, 0))", f"cast(`{count}` AS DECIMAL(38, 0))"
    remainder = f"pmod({t}, {n})"
    keys = [F.expr(f"({t} - {remainder}) div {n}")]
    for _ in range(3):
        shifted = f"cast({remainder} * 100000000 AS DECIMAL(38, 0))"
        keys.append(F.expr(f"{shifted} div {n}"))
        remainder = f"pmod({shifted}, {n})"
    return keys
