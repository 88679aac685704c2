"""Distribution tails and test statistics as Spark expressions.

The p-values come from the regularised incomplete beta and gamma functions of
Apache Commons Math, which ships with Spark; ``reflect`` calls them on the
JVM.  They are applied to one aggregated row per group, never per input row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"

# Standard normal quantiles for a two-sided 5% test and 80% power.
Z_975 = 1.959964
Z_80 = 0.841621


def _d(x) -> Column:
    return (F.lit(x) if not isinstance(x, Column) else x).cast("double")


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b); NULL when any argument is NULL."""
    x, a, b = _d(x), _d(a), _d(b)
    call = F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, a, b).cast("double")
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call)


def upper_gamma_q(a, x) -> Column:
    """Q(a, x), the regularised upper incomplete gamma function."""
    a, x = _d(a), _d(x)
    call = F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), a, x).cast("double")
    return F.when(a.isNotNull() & x.isNotNull(), call)


def t_two_sided_p(t, df) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    t, df = _d(t), _d(df)
    x = df / (df + t * t)
    return F.when(df > 0, regularized_beta(x, df / 2.0, F.lit(0.5)))


def chi2_upper_p(stat, dof) -> Column:
    """Upper tail of the chi-square distribution."""
    stat, dof = _d(stat), _d(dof)
    return F.when(dof > 0, upper_gamma_q(dof / 2.0, stat / 2.0))


def pearson_columns(n, sxy, sxx, syy):
    """r and its two-sided p from co-moment sums (``regr_sxy`` and friends).

    r is NULL when n < 3 or a column is constant; p is 0 when |r| is 1.
    """
    n = col_long(n)
    ok = (n >= 3) & (sxx > 0) & (syy > 0)
    r = F.when(ok, sxy / F.sqrt(sxx * syy))
    # Guard rounding that pushes |r| a hair past 1.
    r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    p = F.when(F.abs(r) >= 1.0, F.lit(0.0)).otherwise(
        t_two_sided_p(r * F.sqrt((n - 2) / (1 - r * r)), n - 2)
    )
    return r, F.when(r.isNotNull(), p)


def normal_two_sided_p(z) -> Column:
    """Two-sided p-value of a standard normal ``z``."""
    z = _d(z)
    return upper_gamma_q(F.lit(0.5), z * z / 2.0)


def col_long(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("long")


def required_n(r) -> Column:
    """Sample size to detect correlation ``r`` at 5% two-sided and 80% power (Fisher z)."""
    r = _d(r)
    z = F.atanh(F.abs(r))
    return F.when((r != 0) & (F.abs(r) < 1), F.ceil(F.pow((Z_975 + Z_80) / z, 2) + 3)).cast("long")
