"""Column expressions shared by the operators (all JVM-side built-ins)."""

from filingframe.functions.columns import (
    industry_code,
    latest_order,
    metric_of_tag,
    period_date,
    period_year,
    ratio,
    real_date,
    strip_space,
)

__all__ = [
    "industry_code",
    "latest_order",
    "metric_of_tag",
    "period_date",
    "period_year",
    "ratio",
    "real_date",
    "strip_space",
]
