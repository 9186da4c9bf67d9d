"""Aggregate builders and grouped operators.

The builders return lists of named aggregate columns so that many of them can
share one ``groupBy().agg()`` -- one scan, one partial aggregation on the map
side and one shuffle of the partial results. They follow SQL: nulls are
skipped, a sum over no qualifying value is null and a count over none is 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylens.functions.expressions import all_or_null, col


def count_where(name: str, cond: Column, counted: str | Column | None = None) -> Column:
    """Rows where ``cond`` holds and ``counted`` (if given) is not null."""
    return F.count(F.when(cond, F.lit(1) if counted is None else col(counted))).alias(name)


def sum_where(name: str, measure, cond: Column) -> Column:
    """Sum of ``measure`` over rows where ``cond`` holds; null when none has a value."""
    return F.sum(F.when(cond, col(measure))).alias(name)


def split_sums(measure, rural: Column, non_rural: Column, rural_name: str,
               non_rural_name: str) -> list[Column]:
    """Two sums of one measure: rows meeting ``rural`` and rows meeting ``non_rural``.

    A row whose flag is null meets neither condition and counts on neither side.
    """
    return [sum_where(rural_name, measure, rural), sum_where(non_rural_name, measure, non_rural)]


def count_present(name: str, c) -> Column:
    """Number of non-null values."""
    return F.count(col(c)).alias(name)


def max_of(name: str, c) -> Column:
    return F.max(col(c)).alias(name)


def min_positive(name: str, c) -> Column:
    """Smallest value above zero; null if there is none."""
    return F.min(F.when(col(c) > 0, col(c))).alias(name)


def threshold_coverage(value, weight, thresholds: Sequence[float],
                       name_of) -> list[Column]:
    """Sums of ``weight`` over rows with ``value`` at or above each threshold."""
    return [sum_where(name_of(t), weight, col(value) >= t) for t in thresholds]


def weighted_sum(name: str, value, weight) -> Column:
    """Sum of value times weight with nulls taken as 0, never divided."""
    return F.sum(F.coalesce(col(value).cast("double"), F.lit(0.0))
                 * F.coalesce(col(weight).cast("double"), F.lit(0.0))).alias(name)


def distinct_counts(df: DataFrame, keys: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """Exact distinct counts of several columns per key, without an ``Expand``.

    ``columns`` maps output name to input column. Several ``count(DISTINCT)``
    in one aggregate make Spark copy every (wide) row once per distinct
    column. Here the rows are first narrowed to ``(keys, which, value)`` -- one
    row per id column -- then deduplicated (partial deduplication on the map
    side, shuffle spread by the value itself, so a hot key is not one task)
    and counted per key. Nulls are not counted; a key whose values are all
    null gets 0.
    """
    outs = list(columns)
    tagged = F.explode(F.array(*[
        F.struct(F.lit(i).alias("which"), F.col(columns[o]).cast("string").alias("value"))
        for i, o in enumerate(outs)])).alias("item")
    narrow = (df.select(*keys, tagged)
              .select(*keys, "item.which", "item.value")
              .dropDuplicates([*keys, "which", "value"]))
    return narrow.groupBy(*keys).agg(*[
        F.count(F.when(F.col("which") == i, F.col("value"))).alias(o)
        for i, o in enumerate(outs)])


def approx_distinct_counts(df: DataFrame, keys: Sequence[str], columns: dict[str, str],
                           rsd: float = 0.01) -> DataFrame:
    """Distinct counts per key from HyperLogLog sketches (relative error ``rsd``).

    No value is shuffled, only sketches. A sketch of few values is as small as
    these and exact, and tasks with many keys sort them and keep the sketches
    of one at a time. So memory doesn't grow with the number of keys.
    """
    bits = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    # Sketches leave out empty text; with a mark before it, it counts like any other value.
    return df.groupBy(*keys).agg(*[
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), bits)),
                   F.lit(0)).cast("long").alias(o) for o, c in columns.items()])


def peak_by_group(df: DataFrame, keys: Sequence[str], date_col: str,
                  measures: dict[str, tuple[str, str]]) -> DataFrame:
    """Peak value of each measure and the latest date having it, per group.

    ``measures`` maps an input column to ``(value_name, date_name)``. Null
    values are skipped; an all-null group gives null for both. The peak is
    ``max(struct(value, date))``: the struct orders by value first and then
    date, so tied peaks resolve to the latest date. One aggregate, so the
    work is partially aggregated before the shuffle.
    """
    aggs = []
    for m in measures:
        aggs.append(F.max(F.when(F.col(m).isNotNull(),
                                 F.struct(F.col(m).alias("v"), F.col(date_col).alias("d"))))
                    .alias(f"__peak_{m}"))
    out = df.groupBy(*keys).agg(*aggs)
    sel = [F.col(k) for k in keys]
    for m, (value_name, date_name) in measures.items():
        sel.append(F.col(f"__peak_{m}.d").alias(date_name))
    for m, (value_name, date_name) in measures.items():
        sel.append(F.col(f"__peak_{m}.v").alias(value_name))
    return out.select(*sel)


def mark_group_peaks(df: DataFrame, keys: Sequence[str], date_col: str,
                     measures: dict[str, tuple[str, str]]) -> DataFrame:
    """Keep every row; fill value and date only where the row equals its group's maximum.

    The maxima are aggregated before any shuffle and joined back, so the rows of
    a large group need not meet in one task.
    """
    greatest = df.groupBy(*[F.col(k).alias(f"__key_{k}") for k in keys]).agg(
        *[F.max(m).alias(f"__max_{m}") for m in measures])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__key_{k}"))
    out = df.join(greatest, same)
    dates, values = [], []
    for m, (value_name, date_name) in measures.items():
        hit = F.col(m).isNotNull() & (F.col(m) == F.col(f"__max_{m}"))
        dates.append(F.when(hit, F.col(date_col)).alias(date_name))
        values.append(F.when(hit, F.col(m)).alias(value_name))
    return out.select(*[c for c in df.columns], *dates, *values)


def concat_ordered(c, order_by, sep: str = ", ") -> Column:
    """Join the group's values of ``c`` in ``order_by`` order, keeping repeats.

    Null if any value in the group is null. The values are gathered with
    their sort key and sorted inside the aggregate, so the result does not
    depend on row order.
    """
    gathered = F.array_sort(F.collect_list(F.struct(col(order_by).alias("k"),
                                                    col(c).alias("v"))))
    joined = F.array_join(F.transform(gathered, lambda s: s["v"]), sep)
    return all_or_null(joined, c)


def strict_sum(c) -> Column:
    """Sum that is null if any input in the group is null."""
    return all_or_null(F.sum(col(c)), c)


def strict_median(c) -> Column:
    """Exact median (mean of the two middle values for an even count); null if any input is."""
    return all_or_null(F.percentile(col(c).cast("double"), F.lit(0.5)), c)


def collapse_max(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                 names: dict[str, str] | None = None) -> DataFrame:
    """One row per key, each column's maximum taken on its own, nulls skipped."""
    names = names or {}
    return df.groupBy(*keys).agg(*[F.max(c).alias(names.get(c, c)) for c in cols])