"""Expressions for rounding, error metrics and the normal distribution."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's rational approximation of the normal tail (Computer Approximations, 1968), highest power first.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)


def nearest_integer(value: Column) -> Column:
    """Round half to even, after rounding to nine decimals so that floating-point noise cannot break a tie."""
    return F.rint(F.rint(value * 1e9) / 1e9).cast("int")


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return the ratio of two integers, rounded half to even. Scaling before dividing keeps ties exact."""
    scale = float(10**decimals)
    return F.rint(F.try_divide(numerator * scale, denominator)) / scale


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def stddev_from_sums(total: Column, sum_of_squares: Column, count: Column) -> Column:
    """Compute the population standard deviation from the sum, sum of squares and count."""
    mean = F.try_divide(total, count)
    return F.sqrt(F.abs(F.try_divide(sum_of_squares, count) - mean * mean))


def error_metrics(error: Column) -> list[Column]:
    """Return the `mae`, `rmse` and `sigma` aggregates of integer errors, ignoring nulls."""
    error = error.cast("double")
    return [
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        stddev_from_sums(F.sum(error), F.sum(error * error), F.count(error)).alias(
            "sigma"
        ),
    ]


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array."""
    size = F.size(values)
    return (
        F.get(values, ((size - 1) / 2).cast("int"))
        + F.get(values, (size / 2).cast("int"))
    ) / 2


def double_array(values: Sequence[float]) -> Column:
    """Build an array column of double literals."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def normal_cdf(z: Column) -> Column:
    """Compute the standard normal CDF, accurate to about 1e-15."""
    abs_z = F.when(F.abs(z) > 37, 37.0).otherwise(F.abs(z))

    def eval_polynomial(coefficients: Sequence[float]) -> Column:
        return reduce(
            lambda acc, coef: acc * abs_z + coef,
            coefficients[1:],
            F.lit(coefficients[0]),
        )

    tail = (
        F.exp(abs_z * abs_z / -2)
        * eval_polynomial(_TAIL_NUMERATOR)
        / eval_polynomial(_TAIL_DENOMINATOR)
    )
    return F.when(z >= 0, 1 - tail).otherwise(tail)
