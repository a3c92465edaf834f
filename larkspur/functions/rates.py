"""Rate thresholds, decided on integer counts so that every engine agrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def classify_rate(success: Column, total: Column, threshold: float = 0.1) -> Column:
    """``critical``, ``alert`` or ``quiet`` for the rate ``success / total``.

    The rate is first rounded half-even to four places: a rounded rate of 0 is
    critical, one below ``threshold`` an alert. Both tests are done on the
    integer counts: the rounded rate is 0 exactly when ``20000 * success <=
    total``; it is below ``k / 10000`` exactly when ``20000 * success <
    (2k - 1) * total``, or ``<=`` when ``k`` is odd (the tie rounds down to even).
    """
    k = int(round(threshold * 10000))
    bound = F.lit(2 * k - 1).cast("long") * total
    scaled = F.lit(20000).cast("long") * success
    below = scaled < bound if k % 2 == 0 else scaled <= bound
    return (F.when(scaled <= total, F.lit("critical"))
            .when(below, F.lit("alert"))
            .otherwise(F.lit("quiet")))


def percent_text(rate: Column) -> Column:
    """A rate shown as a percentage with two decimals: 0.0512 gives ``5.12%``."""
    return F.concat(F.format_string("%.2f", rate * 100), F.lit("%"))
