"""Column expressions for the standard normal distribution, which Spark does not provide."""

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants from Abramowitz and Stegun, formula 26.2.17.
TAIL_SCALE = 0.2316419
TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def normal_cdf(x: Column) -> Column:
    """Approximate the standard normal CDF at ``x`` to within 1e-7."""
    t = 1 / (1 + TAIL_SCALE * F.abs(x))
    polynomial = reduce(
        lambda acc, coefficient: (acc + coefficient) * t, reversed(TAIL_COEFFICIENTS), 0
    )
    tail = F.exp(-x * x / 2) / math.sqrt(2 * math.pi) * polynomial
    return F.when(x < 0, tail).otherwise(1 - tail)


def normal_quantile(probability: Column) -> Column:
    """Invert ``normal_cdf`` by bisection over [-8, 8]."""
    steps = F.lit([4 / 2**i for i in range(40)])
    return F.aggregate(
        steps,
        F.lit(0.0),
        lambda x, step: x + F.signum(probability - normal_cdf(x)) * step,
    )
