"""The exact binomial test as a Spark SQL expression."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_tail(events: Column, trials: Column, rate: float) -> Column:
    """Return the binomial CDF ``P(X <= events)``, or 1 if ``events`` is at least the mean.

    Terms are summed in descending order. They decay faster than a Gaussian with variance
    ``events``, so terms beyond 12 standard deviations are negligible in double precision.
    """
    log_max_term = (
        _log_factorial(trials)
        - _log_factorial(events)
        - _log_factorial(trials - events)
        + events * math.log(rate)
        + (trials - events) * math.log1p(-rate)
    )

    def add_next_term(acc: Column, k: Column) -> Column:
        term = acc.term * k * (1 - rate) / ((trials - k + 1) * rate)
        return F.struct(term.alias("term"), (acc.total + term).alias("total"))

    lower_bound = F.greatest(F.lit(0), events - F.ceil(12 * F.sqrt(events)))
    initial = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    scaled_sum = F.aggregate(
        F.sequence(events, lower_bound), initial, add_next_term
    ).total
    return F.when(events < trials * rate, F.exp(log_max_term) * scaled_sum).otherwise(
        1.0
    )


def _log_factorial(count: Column) -> Column:
    """Return ``log(count!)``.

    Factorials overflow above 20, so larger counts use Stirling's series, accurate to 12 places.
    """
    n = count.cast("double")
    correction = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    stirling = n * F.log(n) - n + F.log(2 * math.pi * n) / 2 + correction
    return F.when(count <= 20, F.log(F.factorial(count.cast("int")))).otherwise(
        stirling
    )
