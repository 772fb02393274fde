"""Baseline statistics and anomaly classes from integer moments.

Readings are integers in tenths. A calendar-day baseline keeps, per key, the
count ``n``, the sum ``s`` and the sum of squares ``q`` of its raw values, all
exact. From them

    mean      = s / (10 n)
    deviation = sqrt(V / (n (n - 1))) / 10,   V = n q - s^2
    z         = D / sqrt(n V / (n - 1)),      D = n x - s

so ``|z| > k`` holds exactly when ``V > 0`` and ``D^2 (n - 1) > k^2 n V``.
Readings often land exactly on z = +-1 or +-2, where floating-point noise would
pick the class, so rows whose floating z is within a hair of a threshold are
decided by that integer test in DECIMAL(38, 0); all other rows use the double.

As readings are integers, each class of a key is also a range of them:
:func:`with_class_limits` finds its ends by the same exact test once per key, and
:func:`class_within` then only compares each reading with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import EXTREME_Z, MILD_Z

# Floating z closer than this to a threshold is re-decided exactly.
TIE_MARGIN = 1e-7

_EXACT = "decimal(38,0)"


def mean_tenths(n: Column, s: Column) -> Column:
    """Mean of the raw values in units (tenths / 10); NULL without values."""
    return F.when(n > 0, s.cast("double") / (n.cast("double") * 10.0))


def spread(n: Column, s: Column, q: Column) -> Column:
    """``n q - s^2`` exactly, as DECIMAL(38, 0)."""
    return n.cast(_EXACT) * q.cast(_EXACT) - s.cast(_EXACT) * s.cast(_EXACT)


def stddev_tenths(n: Column, s: Column, q: Column) -> Column:
    """Sample standard deviation (n - 1) in units; NULL below two values."""
    v = spread(n, s, q).cast("double")
    return F.when(n >= 2, F.sqrt(v / (n.cast("double") * (n - 1).cast("double"))) / 10.0)


def z_score(anomaly: Column, deviation: Column) -> Column:
    """anomaly / deviation, NULL when either is NULL or the deviation is 0."""
    return F.when(deviation != 0, anomaly / deviation)


def tie_scale(n: Column, s: Column, q: Column) -> Column:
    """``n V = n (n q - s^2)`` exactly, the right-hand side of the tie test for k = 1."""
    return n.cast(_EXACT) * spread(n, s, q)


# Where each class begins, in deviations from the mean.
_LIMITS = {"extreme_cold": -EXTREME_Z, "cold": -MILD_Z, "heat": MILD_Z, "extreme_heat": EXTREME_Z}


def with_class_limits(df: DataFrame, out: str = "limits") -> DataFrame:
    """Add a STRUCT of the raw readings at which the classes of a key begin, from its ``n``, ``s`` and exact ``nv``.

    NULL fields where no reading has a z-score: below two values, or when all are
    equal. Each step is a projection of its own, so that generated code stays small
    enough to be compiled.
    """
    n, s, nv = F.col("n"), F.col("s"), F.col("nv")
    df = df.withColumn("_unit", F.when((n >= 2) & (nv > 0), F.sqrt(nv.cast("double") / (n - 1))))
    df = df.withColumns({f"_at_{c}": (s + k * F.col("_unit")) / n for c, k in _LIMITS.items()})
    df = df.withColumns({f"_near_{c}": F.rint(f"_at_{c}").cast("int") for c in _LIMITS})
    limits = []
    for c, k in _LIMITS.items():
        at, near, side = F.col(f"_at_{c}"), F.col(f"_near_{c}"), 1 if k > 0 else -1
        # Whether a reading within a hair of the limit is beyond it takes the exact test.
        d = n.cast(_EXACT) * near.cast(_EXACT) - s.cast(_EXACT)
        exact = d * d * (n - 1).cast(_EXACT) > nv * (k * k)
        beyond = F.when(F.abs(at - near) < TIE_MARGIN, exact).otherwise(near > at if k > 0 else near < at)
        limits.append((near + F.when(beyond, 0).otherwise(side)).alias(c))
    return df.withColumn(out, F.struct(*limits)).drop("_unit", *(f"_{x}_{c}" for c in _LIMITS for x in ("at", "near")))


def class_within(x: Column, limits: Column) -> Column:
    """The class of raw reading ``x`` by the limits of its key (:func:`with_class_limits`); normal where these are NULL."""
    return (
        F.when(x.between(limits["cold"] + 1, limits["heat"] - 1), "normal")
        .when(x >= limits["extreme_heat"], "extreme_heat")
        .when(x >= limits["heat"], "heat")
        .when(x <= limits["extreme_cold"], "extreme_cold")
        .when(x <= limits["cold"], "cold")
        .otherwise("normal")
    )


def with_anomaly_class(
    df: DataFrame, x: str, n: str, s: str, nv: str | Column, z: str, out: str = "anomaly_type"
) -> DataFrame:
    """Add the class of raw reading ``x`` given its double z and per-key ``n``, ``s``, ``nv``.

    ``nv`` is a column name or an expression; it is evaluated only for rows
    near a threshold.

    z > 2 extreme_heat; 1 < z <= 2 heat; z < -2 extreme_cold; -2 <= z < -1
    cold; anything else, a NULL z included, normal. Rows whose z lies within
    a hair of a threshold are decided exactly: ``D = n x - s`` is computed
    in DECIMAL(38, 0) only for them, in a projection of its own, so generated
    code stays small and other rows never touch decimals.
    """
    zc = F.col(z)

    def near(k: int) -> Column:
        return F.abs(F.abs(zc) - k) < TIE_MARGIN

    tie = zc.isNotNull() & (near(MILD_Z) | near(EXTREME_Z))
    d_exact = F.col(n).cast(_EXACT) * F.col(x).cast(_EXACT) - F.col(s).cast(_EXACT)
    df = df.withColumn("_tie_d", F.when(tie, d_exact))
    d = F.col("_tie_d")
    nvc = F.col(nv) if isinstance(nv, str) else nv
    lhs = d * d * (F.col(n) - 1).cast(_EXACT)
    level = F.when(lhs > nvc * (EXTREME_Z * EXTREME_Z), 2).when(lhs > nvc * (MILD_Z * MILD_Z), 1)
    df = df.withColumn("_tie_level", F.when(d.isNotNull(), F.coalesce(level, F.lit(0)) * F.signum(d).cast("int")))
    t = F.col("_tie_level")
    cls = (
        F.when(zc.isNull(), "normal")
        .when(t.isNotNull(), F.element_at(F.array(*[F.lit(c) for c in _LEVEL_NAMES]), t + 3))
        .when(zc > EXTREME_Z, "extreme_heat")
        .when(zc > MILD_Z, "heat")
        .when(zc < -EXTREME_Z, "extreme_cold")
        .when(zc < -MILD_Z, "cold")
        .otherwise("normal")
    )
    return df.withColumn(out, cls).drop("_tie_d", "_tie_level")


# Class names by exact level -2..2.
_LEVEL_NAMES = ("extreme_cold", "cold", "normal", "heat", "extreme_heat")
