"""Column expressions for the standard normal distribution."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    least,
    lit,
    log,
    sequence,
    signum,
    sqrt,
    when,
)

# Numerator and denominator coefficients of the quantile function, lowest power first, from
# Wichura (1988), "Algorithm AS 241: The percentage points of the normal distribution".
_CENTRAL_COEFFICIENTS = (
    (
        3.3871328727963666080,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.18700749205790830,
        5394.1960214247511077,
        21213.794301586595867,
        39307.895800092710610,
        28729.085735721942674,
        5226.4952788528545610,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        1.42343711074968357734,
        4.63033784615654529590,
        5.76949722146069140550,
        3.64784832476320460504,
        1.27045825245236838258,
        0.241780725177450611770,
        0.0227238449892691845833,
        7.74545014278341407640e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.67638483018380384940,
        0.689767334985100004550,
        0.148103976427480074590,
        0.0151986665636164571966,
        5.47593808499534494600e-4,
        1.05075007164441684324e-9,
    ),
)

# Enough terms for both tail expansions to reach double precision at the crossover point.
_N_EXPANSION_TERMS = 80
_SERIES_LIMIT = 2.5


def evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    """Evaluate a polynomial at `x` with Horner's method. Coefficients are ordered lowest power first."""
    value = lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        value = value * x + coefficient
    return value


def normal_quantile(p: Column) -> Column:
    """Return the inverse CDF at `p`, accurate to double precision for p from 1e-11 to 1 - 1e-11."""
    centered_p = p - 0.5
    central_arg = 0.180625 - centered_p * centered_p
    tail_arg = sqrt(-log(least(p, 1 - p))) - 1.6
    central_z = (
        centered_p
        * evaluate_polynomial(_CENTRAL_COEFFICIENTS[0], central_arg)
        / evaluate_polynomial(_CENTRAL_COEFFICIENTS[1], central_arg)
    )
    tail_z = (
        signum(centered_p)
        * evaluate_polynomial(_TAIL_COEFFICIENTS[0], tail_arg)
        / evaluate_polynomial(_TAIL_COEFFICIENTS[1], tail_arg)
    )
    return when(F.abs(centered_p) <= 0.425, central_z).otherwise(tail_z)


def normal_upper_tail(z: Column) -> Column:
    """Return P(Z > z), using a power series near 0 and Laplace's continued fraction in the tails."""
    x = F.abs(z)
    density = exp(-x * x / 2) / math.sqrt(2 * math.pi)
    descending_indices = sequence(lit(_N_EXPANSION_TERMS), lit(1))
    series = aggregate(
        descending_indices, lit(1.0), lambda acc, k: 1 + acc * x * x / (2 * k + 1)
    )
    continued_fraction = aggregate(descending_indices, x, lambda acc, k: x + k / acc)
    tail_probability = when(x < _SERIES_LIMIT, 0.5 - density * x * series).otherwise(
        density / continued_fraction
    )
    return when(z < 0, 1 - tail_probability).otherwise(tail_probability)
