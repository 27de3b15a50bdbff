"""Value cleaning: usable prices, half-up ratios, normalised codes, complete rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_price(price="price") -> Column:
    """The price when it is neither null nor NaN, else null (so sums and means skip it)."""
    c = _col(price)
    return F.when(c.isNotNull() & ~F.isnan(c), c)


def half_up(value, scale: int) -> Column:
    """Round half up at ``scale`` decimals (Spark's ``round``, not banker's ``bround``)."""
    return F.round(_col(value), scale)


def ratio_half_up(num, den, scale: int = 4) -> Column:
    """num / den as a double rounded half up; null when den is 0."""
    return F.round(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), scale)


def normalise_country(country="country") -> Column:
    """Trimmed, upper-case country code; null when empty."""
    c = F.upper(F.trim(_col(country)))
    return F.when(c != "", c)


def normalise_category(category="ad_category") -> Column:
    """Trimmed, lower-case ad category."""
    return F.lower(F.trim(_col(category)))


def complete_row(df: DataFrame, subset=None) -> Column:
    """True when no column (of ``subset``) is null and no floating column is NaN."""
    names = list(subset) if subset else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for name in names:
        c = F.col(name)
        term = c.isNotNull()
        if isinstance(types[name], (DoubleType, FloatType)):
            term = term & ~F.isnan(c)
        cond = cond & term
    return cond
