"""SQL expressions for the standard normal distribution, which has no Spark SQL built-ins."""

import math
from collections.abc import Sequence

from foldwise.functions.columns import number

# Numerator and denominator coefficients of the quantile function's three rational approximations,
# lowest degree first (Wichura 1988, algorithm AS 241).
_CENTRAL_COEFFS = (
    (
        3.387132872796366608,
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
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
_INTERMEDIATE_COEFFS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691845,
        7.745450142783414e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164572,
        5.475938084995345e-4,
        1.0507500716444168e-9,
    ),
)
_TAIL_COEFFS = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        0.026532189526576123,
        0.0012426609473880784,
        2.7115555687434876e-5,
        2.0103343992922881e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        0.0148753612908506149,
        7.868691311456133e-4,
        1.8463183175100547e-5,
        1.421511758316446e-7,
        2.0442631033899398e-15,
    ),
)

_NUM_TERMS = 40


def polynomial(coefficients: Sequence[float], x: str) -> str:
    """Build a polynomial in `x` in Horner form, from coefficients ordered lowest degree first."""
    *lower_coeffs, leading_coeff = coefficients
    result = number(leading_coeff)
    for coefficient in reversed(lower_coeffs):
        result = f"({result} * {x} + {number(coefficient)})"
    return result


def normal_density(z: str) -> str:
    """Return the probability density (PDF) at `z`."""
    return f"(exp(-({z}) * ({z}) / 2) / {number(math.sqrt(math.tau))})"


def quantile_argument(p: str) -> str:
    """Return the polynomial argument for `normal_quantile`, to be computed as a separate column.

    The polynomials reference it 42 times, so inlining it would make the generated code too large
    for the JVM to compile.
    """
    tail_arg = f"sqrt(-ln(least({p}, 1 - {p})))"
    return f"""coalesce(CASE WHEN {_in_central_region(p)} THEN 0.180625D - pow({p} - 0.5D, 2)
        WHEN {_in_intermediate_region(p)} THEN {tail_arg} - 1.6D ELSE {tail_arg} - 5 END, 0D)"""


def normal_quantile(p: str, argument: str) -> str:
    """Return the inverse CDF at `p`, for 0 < p < 1, accurate to about 15 digits."""
    return f"""CASE WHEN {_in_central_region(p)} THEN ({p} - 0.5D) * {_rational(_CENTRAL_COEFFS, argument)}
        WHEN {_in_intermediate_region(p)} THEN sign({p} - 0.5D) * {_rational(_INTERMEDIATE_COEFFS, argument)}
        ELSE sign({p} - 0.5D) * {_rational(_TAIL_COEFFS, argument)} END"""


def normal_upper_tail(z: str) -> str:
    """Return P(Z > z), using a power series near 0 and Laplace's continued fraction elsewhere."""
    term_indices = f"sequence({_NUM_TERMS}, 1)"
    series = f"aggregate({term_indices}, 1D, (rest, k) -> 1 + rest * {z} * {z} / (2 * k + 1))"
    fraction = f"aggregate({term_indices}, {z}, (rest, k) -> {z} + k / rest)"
    return f"""IF(abs({z}) < 3, 0.5D - {normal_density(z)} * {z} * {series},
        IF({z} < 0, 1, 0) + {normal_density(z)} / {fraction})"""


def _in_central_region(p: str) -> str:
    return f"abs({p} - 0.5D) <= 0.425D"


def _in_intermediate_region(p: str) -> str:
    return f"least({p}, 1 - {p}) >= exp(-25)"


def _rational(coefficients: tuple[Sequence[float], Sequence[float]], x: str) -> str:
    numerator, denominator = coefficients
    return f"{polynomial(numerator, x)} / {polynomial(denominator, x)}"
