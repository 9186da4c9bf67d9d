"""Column selection, cleaning, lookups and set operations on DataFrames.

Small operators with a defined meaning that the jobs share: selecting by
name patterns, snake-casing names, filling or replacing missing values,
null-safe left lookups, keeping regions that have a fact, appending rows by
name and skipping work already done.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.functions.expressions import clean_names


def select_columns(df: DataFrame, keep: Sequence[str] = (), rename: dict[str, str] | None = None,
                   drop: Sequence[str] = (), rest: bool = True) -> DataFrame:
    """``keep`` columns first (renamed by ``rename``), then the others unless ``rest`` is off.

    Columns in ``drop`` (geometry included) never appear.
    """
    rename = rename or {}
    first = [c for c in keep if c not in drop]
    others = [c for c in df.columns if c not in first and c not in drop] if rest else []
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in first + others])


def select_matching(df: DataFrame, keep: Sequence[str] = (), prefixes: Sequence[str] = (),
                    suffixes: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, then columns matching each prefix, then each suffix, in pattern order.

    Matching ignores case; a column is selected once, at its first match.
    """
    chosen = list(keep)
    for p in prefixes:
        chosen += [c for c in df.columns if c.lower().startswith(p.lower()) and c not in chosen]
    for s in suffixes:
        chosen += [c for c in df.columns if c.lower().endswith(s.lower()) and c not in chosen]
    return df.select(*chosen)


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to unique snake case (``InvVen_max_date`` -> ``inv_ven_max_date``)."""
    return df.toDF(*clean_names(df.columns))


def filter_categories(df: DataFrame, allowed: dict[str, Iterable]) -> DataFrame:
    """Rows whose every named column is one of its allowed values; null never passes."""
    cond = reduce(lambda a, b: a & b,
                  [F.col(c).isin(list(v)) for c, v in allowed.items()], F.lit(True))
    return df.where(cond)


def fill_missing(df: DataFrame, cols: Sequence[str], value=0, sentinel=None) -> DataFrame:
    """Replace nulls by ``value``; with ``sentinel``, replace that value instead and keep nulls."""
    if sentinel is None:
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})
    return df.withColumns({c: F.when(F.col(c) == sentinel, F.lit(value)).otherwise(F.col(c))
                           for c in cols})


def left_lookup(left: DataFrame, right: DataFrame, on: dict[str, str] | Sequence[str],
                suffix: str = "_y") -> DataFrame:
    """Left join where keys may be renamed or composite and null matches null.

    ``on`` maps left key to right key (or lists keys named alike). Right
    columns that clash with left ones get ``suffix``; the right keys are
    dropped. Repeated right keys fan out, as in any left join.
    """
    pairs = on if isinstance(on, dict) else {k: k for k in on}
    tmp = {rk: f"__rk_{i}" for i, rk in enumerate(pairs.values())}
    clashes = {c: c + suffix for c in right.columns if c in left.columns and c not in tmp}
    r = right.withColumnsRenamed({**tmp, **clashes})
    cond = reduce(lambda a, b: a & b,
                  [F.col(lk).eqNullSafe(F.col(tmp[rk])) for lk, rk in pairs.items()])
    return left.join(r, cond, "left").drop(*tmp.values())


def append_rows(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def pending(origins: DataFrame, done: DataFrame, key: str) -> DataFrame:
    """Origins whose ``key`` is not yet in ``done``, so an interrupted job can resume."""
    return origins.join(done.select(key).distinct(), key, "left_anti")
