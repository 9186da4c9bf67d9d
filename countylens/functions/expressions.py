"""Scalar column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den, per: float = 1.0) -> Column:
    """``num / den * per`` in doubles; a null part or a zero denominator gives null."""
    n = col(num).cast("double")
    d = col(den).cast("double")
    return F.when(d != 0, n / d * F.lit(float(per)))


def scaled_ratio(num, den, scale: float) -> Column:
    """``num * scale / den`` in doubles, multiplying first; zero or null denominator gives null."""
    n = col(num).cast("double")
    d = col(den).cast("double")
    return F.when(d != 0, n * F.lit(float(scale)) / d)


def round_half_even(x, digits: int = 0) -> Column:
    """``rint(x * 10^d) / 10^d``: scale, round halves to even, scale back.

    This differs from ``bround(x, d)``, which rounds the decimal value: for
    1.015 to 2 places this form gives 1.01 (1.015 * 100 is 101.49999...).
    """
    c = col(x).cast("double")
    if digits == 0:
        return F.rint(c)
    p = float(10 ** digits)
    return F.rint(c * F.lit(p)) / F.lit(p)


def allocate_by_share(need, pop, parent_pop, per: float = 100000.0) -> Column:
    """State rate of ``need`` per ``per`` people times the county's share of the state.

    ``need * per / parent_pop * (pop / parent_pop)``; zero or null parent gives null.
    """
    sp = col(parent_pop).cast("double")
    return F.when(sp != 0, col(need).cast("double") * F.lit(per) / sp
                  * (col(pop).cast("double") / sp))


def composite_mean(cols: Iterable) -> Column:
    """Equal-weight mean of the columns; null if any part is null."""
    parts = [col(c).cast("double") for c in cols]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total / F.lit(float(len(parts)))


# Upper bounds and labels of the five preparedness levels.
LEVEL_BANDS = [(20, "Very Low"), (40, "Low"), (60, "Medium"), (80, "High")]
TOP_LEVEL = "Very High"


def label_bands(score, bands=LEVEL_BANDS, top: str = TOP_LEVEL) -> Column:
    """Label a score by upper bounds (inclusive); above the last bound gets ``top``; null stays null."""
    s = col(score)
    expr = None
    for bound, label in bands:
        expr = F.when(s <= bound, label) if expr is None else expr.when(s <= bound, label)
    return expr.when(s.isNotNull(), top)


def parse_date(c, fmt: str) -> Column:
    """Text to date with pattern ``fmt``; text that does not parse gives null."""
    return F.try_to_date(col(c), fmt)


def report_date_from_file(c) -> Column:
    """The date of a daily case file named ``MM-dd-yyyy.csv``; null if unreadable."""
    token = F.regexp_extract(col(c), r"^(\d{2}-\d{2}-\d{4})\.csv$", 1)
    return F.try_to_date(F.nullif(token, F.lit("")), "MM-dd-yyyy")


def release_date_from_path(c) -> Column:
    """Release date of a forecast archive member: the first ``digits_digits_digits``
    in the path read as ``yyyy_MM_dd``; null when absent or unreadable."""
    token = F.regexp_extract(col(c), r"(\d+_\d+_\d+)", 1)
    return F.try_to_date(F.nullif(token, F.lit("")), "yyyy_MM_dd")


def usable_coordinates(lon, lat) -> Column:
    """True when both coordinates are known and neither rounds to 0 at whole degrees.

    Rounding is half to even, so 0.5 and -0.5 round to 0 and are not usable.
    """
    x, y = col(lon), col(lat)
    return (x.isNotNull() & y.isNotNull()
            & (F.rint(x) != 0) & (F.rint(y) != 0))


def all_or_null(agg: Column, c) -> Column:
    """Null guard for aggregates: the aggregate only if no input in the group is null."""
    return F.when(F.count(col(c)) == F.count(F.lit(1)), agg)


def try_double(c) -> Column:
    """Text to double; empty or malformed text gives null."""
    return F.expr(f"try_cast(nullif(trim(`{c}`), '') AS DOUBLE)") if isinstance(c, str) \
        else col(c).try_cast("double")


_CAMEL_1 = re.compile(r"(.)([A-Z][a-z]+)")
_CAMEL_2 = re.compile(r"([a-z0-9])([A-Z])")


def clean_name(name: str) -> str:
    """Snake case: ``InvVen_max_date`` -> ``inv_ven_max_date``, hyphens to underscores."""
    s = re.sub(r"[^0-9A-Za-z_]+", "_", name)
    s = _CAMEL_1.sub(r"\1_\2", s)
    s = _CAMEL_2.sub(r"\1_\2", s)
    s = re.sub(r"_+", "_", s).strip("_").lower()
    return s or "x"


def clean_names(names: list[str]) -> list[str]:
    """Snake-case names, made unique by the first free suffix from ``_2`` on."""
    out = []
    for name in map(clean_name, names):
        free = (f"{name}_{k}" for k in count(2))
        out.append(name if name not in out else next(n for n in free if n not in out))
    return out
