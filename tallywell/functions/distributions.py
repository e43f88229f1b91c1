"""P-values, computed in the JVM by the Apache Commons Math library that ships with Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywell.functions.columns import ColumnOrName
from tallywell.functions.numeric import as_double

# Smaller p-values are reported as 0 because they are dominated by rounding error.
MIN_P_VALUE = 1e-12

# Above this, the corrected normal approximation is more accurate than the incomplete beta function.
_NORMAL_APPROX_DOF = 1e7


def _call_special_function(function_name: str, *args: Column) -> Column:
    class_name, method = function_name.split(".")
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    return F.try_reflect(java_class, F.lit(method), *args).cast("double")


def _finalize_p_value(p_value: Column, *inputs: Column) -> Column:
    is_defined = sum(inputs[1:], inputs[0]).isNotNull()
    return F.when(is_defined, F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value))


def _normal_two_tailed_prob(z: Column) -> Column:
    return _call_special_function("Erf.erfc", F.abs(z) / math.sqrt(2))


def normal_p_value(z: ColumnOrName) -> Column:
    """Return the two-sided p-value of a standard normal statistic."""
    z = as_double(z)
    return _finalize_p_value(_normal_two_tailed_prob(z), z)


def student_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of Student's t. The degrees of freedom may be fractional."""
    t, dof = as_double(t), as_double(dof)
    t_sq, half = t * t, F.lit(0.5)
    normal_approx = _normal_two_tailed_prob(
        t * (1 - 1 / (4 * dof)) / F.sqrt(1 + t_sq / (2 * dof))
    )
    central_prob = _call_special_function(
        "Beta.regularizedBeta", t_sq / (dof + t_sq), half, dof / 2
    )
    tail_prob = _call_special_function(
        "Beta.regularizedBeta", dof / (dof + t_sq), dof / 2, half
    )
    p_value = (
        F.when(dof > _NORMAL_APPROX_DOF, normal_approx)
        .when(t_sq < 1, 1 - central_prob)
        .otherwise(tail_prob)
    )
    return _finalize_p_value(p_value, t, dof)


def chi2_p_value(chi2: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail probability of the chi-squared distribution."""
    chi2, dof = as_double(chi2), as_double(dof)
    return _finalize_p_value(
        _call_special_function("Gamma.regularizedGammaQ", dof / 2, chi2 / 2), chi2, dof
    )


def chi2_quantile(probability: float, dof: int) -> float:
    """Compute the chi-squared quantile (inverse CDF) by bisection."""

    def upper_tail(value: float) -> float:
        half = value / 2
        powers = (n / 2 for n in range(dof % 2, dof, 2))
        terms = (
            math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers
        )
        return sum(terms, dof % 2 * math.erfc(math.sqrt(half)))

    low, high = 0.0, 100.0 + 10 * dof
    while low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if upper_tail(mid) > 1 - probability else (low, mid)
    return mid
