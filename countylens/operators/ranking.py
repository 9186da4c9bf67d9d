"""Whole-table percentile buckets and min-max rescaling.

``ntile`` over an unpartitioned window would move every row to one task.
Here several scores are ranked at once in a long ``(score, value, key)``
frame. Rows are assigned to ranges of the total order ``(value, key)`` whose
boundaries come from a bounded sample; each range is numbered by a window
partitioned by ``(score, range)`` and shifted by the row counts of earlier
ranges. Because the key breaks ties, a value held by a third of all rows is
spread over many ranges instead of landing in one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Ranges (window tasks) that each score's rows are dealt to, whatever their number.
RANGES = 16
# Sample rows drawn per range to place the range boundaries.
SAMPLES_PER_RANGE = 64


@dataclass(frozen=True)
class Rank:
    """A percentile score: ``value`` ranked ascending, or descending (negated)."""
    value: str | Column
    descending: bool = False


def _value(spec: Rank) -> Column:
    v = F.col(spec.value) if isinstance(spec.value, str) else spec.value
    v = F.nanvl(v.cast("double"), F.lit(None).cast("double"))
    return -v if spec.descending else v


def bucket_sql(r: Column, n_rows: Column, buckets: int) -> Column:
    """``ntile`` bucket of 1-based rank ``r`` among ``n_rows``: larger buckets first."""
    q = F.floor(n_rows / F.lit(buckets))
    m = n_rows - q * F.lit(buckets)
    head = m * (q + 1)
    return (F.when(r <= head, F.floor((r - 1) / (q + 1)) + 1)
            .otherwise(m + F.floor((r - 1 - head) / q) + 1)).cast("int")


def bucket_spread(r: Column, n_rows: Column, buckets: int) -> Column:
    """Older bucket rule spreading ties and remainders evenly: ``n*(r-1) div N + 1``."""
    return (F.floor(F.lit(buckets) * (r - 1) / n_rows) + 1).cast("int")


def _range_of(score_ix: int, bounds: list[tuple], v: Column, k: Column) -> Column:
    """Number of boundaries at or below ``(v, k)`` for one score."""
    if not bounds:
        return F.lit(0)
    lits = F.array(*[F.struct(F.lit(bv).cast("double").alias("v"), F.lit(bk).cast("string")
                              .alias("k")) for bv, bk in bounds])
    me = F.struct(v.alias("v"), k.cast("string").alias("k"))
    return F.size(F.filter(lits, lambda b: b <= me))


def percentile_scores(df: DataFrame, key: str, specs: dict[str, Rank], buckets: int = 100,
                      method: str = "sql", ranges: int = RANGES,
                      seed: int = 17) -> DataFrame:
    """Add one ``int`` percentile column per spec; null values get null.

    Rows are ordered by value and then ``key`` ascending (also for descending
    scores, whose values are negated). ``method='sql'`` is ``ntile``;
    ``'spread'`` is the older rule ``buckets*(r-1) div N + 1``. ``key`` must
    be unique in ``df``.
    """
    names = list(specs)
    items = F.explode(F.array(*[
        F.struct(F.lit(i).alias("score"), _value(specs[n]).alias("v"))
        for i, n in enumerate(names)])).alias("item")
    long = (df.select(F.col(key).alias("__k"), items)
            .select("__k", "item.score", "item.v")
            .where(F.col("v").isNotNull()))
    counts = {r["score"]: r["n"] for r in
              long.groupBy("score").agg(F.count(F.lit(1)).alias("n")).collect()}
    bounds = _sample_bounds(long, counts, ranges, seed)

    range_expr = F.lit(0)
    if any(bounds.values()):
        range_expr = None
        for i, b in bounds.items():
            e = _range_of(i, b, F.col("v"), F.col("__k"))
            range_expr = (F.when(F.col("score") == i, e) if range_expr is None
                          else range_expr.when(F.col("score") == i, e))
    ranged = long.withColumn("range", range_expr)

    offsets_df = None
    if any(bounds.values()):
        sizes = ranged.groupBy("score", "range").agg(F.count(F.lit(1)).alias("size"))
        # One row per (score, range): its size is bounded by the number of ranges.
        offsets_df = sizes.withColumn(
            "offset", F.sum("size").over(Window.partitionBy("score").orderBy("range")
                                         .rowsBetween(Window.unboundedPreceding, -1)))
        offsets_df = F.broadcast(offsets_df.fillna(0, subset=["offset"]).drop("size"))

    w = Window.partitionBy("score", "range").orderBy("v", "__k")
    ranked = ranged.withColumn("r", F.row_number().over(w))
    if offsets_df is not None:
        ranked = (ranked.join(offsets_df, ["score", "range"], "left")
                  .withColumn("r", F.col("r") + F.col("offset")))
    n_expr = None
    for i in range(len(names)):
        n_expr = (F.when(F.col("score") == i, F.lit(counts.get(i, 0))) if n_expr is None
                  else n_expr.when(F.col("score") == i, F.lit(counts.get(i, 0))))
    rule = bucket_sql if method == "sql" else bucket_spread
    scored = ranked.withColumn("bucket", rule(F.col("r"), n_expr, buckets))
    wide = scored.groupBy("__k").agg(*[
        F.max(F.when(F.col("score") == i, F.col("bucket"))).alias(n)
        for i, n in enumerate(names)])
    out = df.drop(*[n for n in names if n in df.columns])
    return out.join(wide, out[key] == wide["__k"], "left").drop("__k")


def _sample_bounds(long: DataFrame, counts: dict[int, int], ranges: int,
                   seed: int) -> dict[int, list[tuple]]:
    """Boundaries between each score's ranges, from a sample of bounded size."""
    fractions = {i: min(1.0, ranges * SAMPLES_PER_RANGE / n) for i, n in counts.items()}
    per: dict[int, list[tuple]] = {i: [] for i in counts}
    if fractions:
        for row in long.sampleBy("score", fractions, seed).select("score", "v", "__k").collect():
            per[row["score"]].append((row["v"], row["__k"]))
    return {i: sorted({sorted(pts)[len(pts) * j // ranges] for j in range(1, ranges)} if pts else ())
            for i, pts in per.items()}


def rescale_scores(df: DataFrame, specs: dict[str, Rank], top: int = 100) -> DataFrame:
    """Add ``trunc((x - min) / (max - min) * top)`` columns; 50 when all equal; null stays null.

    The extremes are one aggregate row, read back as constants.
    """
    vals = {n: _value(s) for n, s in specs.items()}
    aggs = []
    for n, v in vals.items():
        aggs += [F.min(v).alias(f"{n}__min"), F.max(v).alias(f"{n}__max")]
    ext = df.agg(*aggs).first()
    cols = {}
    for n, v in vals.items():
        lo, hi = ext[f"{n}__min"], ext[f"{n}__max"]
        if lo is None:
            cols[n] = F.lit(None).cast("int")
        elif hi == lo:
            cols[n] = F.when(v.isNotNull(), F.lit(top // 2)).cast("int")
        else:
            cols[n] = ((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(top))).cast("int")
    return df.withColumns(cols)

