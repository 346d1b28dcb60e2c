"""Statistical column expressions.

``pearson`` is an aggregate expression: it plugs into ``groupBy().agg()`` and is
computed from partial moments (covariance and standard deviations), so Spark
combines it map-side like any other declarative aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strength labels for a popularity-revenue correlation, checked in this order
# with strict ">" comparisons; anything at or below the last bound is negligible.
CORRELATION_THRESHOLDS = (("strong", 0.7), ("moderate", 0.4), ("weak", 0.1))
NEGLIGIBLE = "negligible"
NOT_COMPUTABLE = "not computable"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation of two columns, NULL when it is undefined.

    Only rows where both values are present take part. The result is NULL when
    fewer than two such rows exist or when either side holds a single distinct
    value; it is never NaN or infinite. ``F.corr`` is not used because it
    divides by zero on constant input, and a bare ``try_divide`` is not enough:
    a constant column can still give a standard deviation of 1e-18.
    """
    xd, yd = _col(x).cast("double"), _col(y).cast("double")
    px = F.when(yd.isNotNull(), xd)
    py = F.when(xd.isNotNull(), yd)
    varied = (F.min(px) < F.max(px)) & (F.min(py) < F.max(py))
    r = F.try_divide(F.covar_pop(px, py), F.stddev_pop(px) * F.stddev_pop(py))
    return F.when(varied & ~F.isnan(r), r)


def correlation_strength(c: str | Column) -> Column:
    """Label a correlation as strong, moderate, weak, negligible or not computable.

    Comparisons are signed and strict: exactly 0.1 and -0.9 are negligible. NULL
    and NaN are not computable.
    """
    r = _col(c)
    label = F.when(r.isNull() | F.isnan(r), F.lit(NOT_COMPUTABLE))
    for name, bound in CORRELATION_THRESHOLDS:
        label = label.when(r > F.lit(bound), F.lit(name))
    return label.otherwise(F.lit(NEGLIGIBLE))


def revenue_per_popularity(revenue: str | Column, popularity: str | Column) -> Column:
    """Revenue divided by popularity, NULL unless popularity is strictly positive."""
    p = _col(popularity)
    return F.when(p > 0, _col(revenue).cast("double") / p)
