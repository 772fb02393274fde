"""Correlation and significance expressions that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: str, y: str) -> Column:
    """Aggregate: Pearson r of two columns over non-NULL pairs.

    NULL below two pairs or when either column is constant (checked exactly
    with min = max, since Spark's ``corr`` divides by zero there). The value is
    clamped to [-1, 1] so rounding cannot push it outside.
    """
    pair = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(pair, F.col(x))
    ys = F.when(pair, F.col(y))
    varies = (F.count(xs) >= 2) & (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    r = F.covar_samp(xs, ys) / (F.stddev_samp(xs) * F.stddev_samp(ys))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def t_test_p_value(r: Column, n: Column) -> Column:
    """Two-sided p of t = r sqrt((n - 2) / (1 - r^2)) with n - 2 degrees of freedom.

    Uses p = I(1 - r^2; (n - 2) / 2, 1/2), the regularised incomplete beta
    function from the commons-math library that ships with Spark. 0 when
    |r| = 1; NULL when r is NULL or n < 3.
    """
    x = (F.lit(1.0) - r * r).cast("double")
    a = ((n - 2) / 2.0).cast("double")
    beta = F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        a,
        F.lit(0.5),
    ).cast("double")
    return (
        F.when(r.isNull() | n.isNull() | (n < 3), F.lit(None).cast("double"))
        .when(F.abs(r) >= 1.0, F.lit(0.0))
        .otherwise(beta)
    )


def strength_words(r: Column) -> Column:
    """'Weak/Moderate/Strong positive/negative correlation between ...'; NULL r gives NULL."""
    strength = F.when(F.abs(r) < 0.3, "weak").when(F.abs(r) < 0.7, "moderate").otherwise("strong")
    sign = F.when(r >= 0, "positive").otherwise("negative")
    text = F.concat_ws(" ", strength, sign, F.lit("correlation between temperature and precipitation"))
    return F.when(r.isNotNull(), F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 20)))
