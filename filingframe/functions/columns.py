"""Scalar column expressions.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingframe.schemas import METRIC_CATALOGUE

_SURROUNDING_SPACE = r"^\s+|\s+$"
# Optional sign, digits, optional fraction.
_PLAIN_DECIMAL = r"^([+-]?)([0-9]+)(\.([0-9]*))?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, carriage returns)."""
    return F.regexp_replace(_col(c), _SURROUNDING_SPACE, "")


def industry_code(text: Column | str) -> Column:
    """Industry code from its released text, or null.

    The stripped text must be a plain decimal number whose value is a whole
    number inside the INT range: ``'0100'`` is 100, ``'3571.0'`` is 3571,
    ``' 3571'`` is 3571; ``''``, ``'N/A'`` and ``'35.5'`` are null.
    """
    s = strip_space(text)
    sign = F.regexp_extract(s, _PLAIN_DECIMAL, 1)
    digits = F.regexp_extract(s, _PLAIN_DECIMAL, 2)
    fraction = F.regexp_extract(s, _PLAIN_DECIMAL, 4)
    whole = s.rlike(_PLAIN_DECIMAL) & fraction.rlike("^0*$")
    return F.when(whole, F.concat(sign, digits).try_cast("int"))


def real_date(yyyymmdd: Column | str) -> Column:
    """Calendar date of a ``yyyyMMdd`` integer; null when it is not a real date."""
    return F.try_to_date(_col(yyyymmdd).cast("string"), "yyyyMMdd")


def period_date(ddate: Column | str = "ddate") -> Column:
    return real_date(ddate)


def period_year(ddate: Column | str = "ddate") -> Column:
    """Year text: the first four characters of the period integer."""
    return F.substring(_col(ddate).cast("string"), 1, 4)


def latest_order(*extra: str) -> Column:
    """Sort key of fact versions: filed, then adsh, value and code.

    The greatest key is the latest version.  Struct ordering puts nulls first,
    so a null code ranks lowest.
    """
    return F.struct("filed", "adsh", "value", "sic", *extra)


def metric_of_tag(tag: Column | str = "tag", catalogue: dict[str, str] | None = None) -> Column:
    """Array of metric labels a tag feeds (two labels may share one tag)."""
    catalogue = METRIC_CATALOGUE if catalogue is None else catalogue
    by_tag: dict[str, list[str]] = {}
    for label, t in catalogue.items():
        by_tag.setdefault(t, []).append(label)
    pairs = []
    for t, labels in by_tag.items():
        pairs += [F.lit(t), F.array(*[F.lit(x) for x in labels])]
    return F.try_element_at(F.create_map(*pairs), _col(tag))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null for a null side or a zero divisor."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double"))
