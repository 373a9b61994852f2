"""Tail probabilities of the F and Student t distributions.

Spark SQL has no beta or gamma function, so p-values are evaluated on the
already aggregated statistics only: a handful of rows, never the data.  The
regularised incomplete beta function is computed with the modified Lentz
continued fraction, vectorised over a pandas batch.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300
_MAX_TERMS = 10_000


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of I_x(a, b), valid for x < (a + 1) / (a + b + 2)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = _TINY if abs(d) < _TINY else d
    d = 1.0 / d
    h = d
    for m in range(1, _MAX_TERMS + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc_regularized(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in (a, b, x)):
        return float("nan")
    if a <= 0 or b <= 0 or x < 0 or x > 1:
        return float("nan")
    if x == 0.0 or x == 1.0:
        return float(x)
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_continued_fraction(a, b, x) / a
    return 1.0 - front * _beta_continued_fraction(b, a, 1.0 - x) / b


def f_upper_tail(w: float, d1: float, d2: float) -> float:
    """P(F(d1, d2) > w)."""
    if w is None or d1 is None or d2 is None or d1 <= 0 or d2 <= 0:
        return float("nan")
    if math.isnan(w):
        return float("nan")
    if math.isinf(w):
        return 0.0
    if w <= 0:
        return 1.0
    return betainc_regularized(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * w))


def t_two_sided(t: float, df: float) -> float:
    """P(|T| > |t|) for Student t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t) or math.isnan(df):
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc_regularized(df / 2.0, 0.5, df / (df + t * t))


def _as_pvalues(values: list[float]) -> pd.Series:
    arr = np.array(values, dtype="float64")
    out = pd.Series(arr)
    out[np.isnan(arr)] = None
    return out


@F.pandas_udf(DoubleType())
def _f_upper_tail_udf(w: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _as_pvalues(
        [f_upper_tail(_num(a), _num(b), _num(c)) for a, b, c in zip(w, d1, d2)]
    )


@F.pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _as_pvalues([t_two_sided(_num(a), _num(b)) for a, b in zip(t, df)])


def _num(v) -> float | None:
    if v is None or pd.isna(v):
        return None
    return float(v)


def f_pvalue(w: Column, d1: Column, d2: Column) -> Column:
    """Upper tail of F(d1, d2) at w as a column; NULL when undefined."""
    return _f_upper_tail_udf(w.cast("double"), d1.cast("double"), d2.cast("double"))


def t_pvalue(t: Column, df: Column) -> Column:
    """Two-sided Student t p-value as a column; NULL when undefined."""
    return _t_two_sided_udf(t.cast("double"), df.cast("double"))
