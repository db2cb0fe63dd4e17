"""Exact rank selection per group without gathering a group into one task.

A quantile is "the largest value whose preceding weight is at most a target": with unit
weights and target ``min(floor(q*n), n-1)`` that is the value at that 0-based sorted
index; with decay weights and target ``q * total`` it is the last value whose preceding
weight share is at most ``q``.

The selection is a radix select over the 64 value bits, in three slices (bits 42-63,
20-41 and 0-19 of the sign-flipped value, which orders like the signed value).  At each
level the rows of the buckets chosen so far are summed per next-slice bucket with a
partial (map-side) aggregate, and a window over the buckets of one group -- at most
``2**22`` of them, never the group's rows -- finds the bucket holding each target.  A
group holding a third of all rows therefore costs three partial aggregates, not a sort
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Reported quantiles: column name and q in thousandths (median ... 99.9th percentile).
REPORT_QUANTILES: tuple[tuple[str, int], ...] = (
    ("p50", 500), ("p75", 750), ("p95", 950), ("p98", 980), ("p99", 990), ("p999", 999))

#: Right shifts of the three slices; the last level is the value itself.
SLICE_SHIFTS = (42, 20, 0)
#: Groups up to this many values are ranked by one window sort (bounded per task);
#: larger groups take the radix levels.
DIRECT_MAX_ROWS = 1_000_000


def _slice(value: str, shift: int) -> Column:
    if shift == 0:
        return F.col(value)
    return F.expr(f"shiftrightunsigned({value} ^ shiftleft(1L, 63), {shift})")


def select_ranks(values: DataFrame, keys: Sequence[str], value: str, targets: DataFrame,
                 weight: str | None = None) -> DataFrame:
    """For each target row ``(keys..., q, target)``, the largest ``value`` of its group whose
    preceding weight is at most ``target``.

    ``values`` holds ``keys``, a non-null bigint ``value`` and optionally a positive double
    ``weight`` (unit weights otherwise).  Returns ``keys..., q, value``.
    """
    keys = list(keys)
    w = F.col(weight) if weight else F.lit(1.0)
    keyed = values.select(*keys, w.alias("_w"),
                          *[_slice(value, shift).alias(f"_k{i}") for i, shift in enumerate(SLICE_SHIFTS)])

    chosen = targets.select(*keys, "q", F.col("target").cast("double").alias("_t"))
    parent: list[str] = []
    for level in range(len(SLICE_SHIFTS)):
        bucket = f"_k{level}"
        rows = keyed
        if parent:
            # Only the rows of the buckets selected one level up are refined.
            rows = keyed.join(chosen.select(*keys, *parent).distinct(), keys + parent, "left_semi")
        sums = rows.groupBy(*keys, *parent, bucket).agg(F.sum("_w").alias("_bw"))
        order = Window.partitionBy(*keys, *parent).orderBy(bucket)
        sums = (sums.withColumn("_before", F.coalesce(
                    F.sum("_bw").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
                .withColumn("_after", F.when(F.lead(bucket).over(order).isNull(), F.lit(float("inf")))
                            .otherwise(F.col("_before") + F.col("_bw"))))
        # The few targets of a group sit on the buffered side of the join.
        chosen = (sums.join(chosen, keys + parent)
                  .where((F.col("_before") <= F.col("_t")) & (F.col("_t") < F.col("_after")))
                  .select(*keys, "q", *parent, bucket, (F.col("_t") - F.col("_before")).alias("_t")))
        parent = parent + [bucket]
    return chosen.select(*keys, "q", F.col(parent[-1]).alias(value))


def select_ranks_direct(values: DataFrame, keys: Sequence[str], value: str, targets: DataFrame,
                        weight: str | None = None) -> DataFrame:
    """:func:`select_ranks` for groups small enough to sort in one task.

    The preceding weight of every row comes from one window sort per group; each target
    then takes the largest value whose preceding weight is within it.
    """
    keys = list(keys)
    w = F.col(weight) if weight else F.lit(1.0)
    order = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.select(*keys, value, F.coalesce(F.sum(w).over(order), F.lit(0.0)).alias("_before"))
    wanted = targets.select(*keys, "q", F.col("target").cast("double").alias("_t"))
    return (ranked.join(wanted, keys).where(F.col("_before") <= F.col("_t"))
            .groupBy(*keys, "q").agg(F.max(value).alias(value)))


def select_ranks_sized(values: DataFrame, keys: Sequence[str], value: str, targets: DataFrame,
                       counts: DataFrame, weight: str | None = None,
                       direct_max_rows: int = DIRECT_MAX_ROWS) -> DataFrame:
    """Rank selection choosing the strategy by group size.

    ``counts`` gives ``keys, count``.  The largest count is checked first (one small
    aggregate): when every group fits ``direct_max_rows``, one window sort does it; else
    the groups above the bound go through the radix levels and the rest stay direct.
    """
    keys = list(keys)
    largest = counts.agg(F.max("count")).first()[0] or 0
    if largest <= direct_max_rows:
        return select_ranks_direct(values, keys, value, targets, weight)
    big = counts.where(F.col("count") > direct_max_rows).select(*keys)
    big_values = values.join(big, keys, "left_semi")
    small_values = values.join(big, keys, "left_anti")
    return (select_ranks(big_values, keys, value, targets.join(big, keys, "left_semi"), weight)
            .unionByName(select_ranks_direct(small_values, keys, value,
                                             targets.join(big, keys, "left_anti"), weight)))


def quantile_targets(stats: DataFrame, keys: Sequence[str], quantiles=REPORT_QUANTILES,
                     count: str = "count", total_weight: str | None = None) -> DataFrame:
    """Target rows for :func:`select_ranks`: exact index targets, or ``q * total`` weights."""
    entries = []
    for label, per_mille in quantiles:
        if total_weight is None:
            target = F.expr(f"least((`{count}` * {per_mille}) div 1000, `{count}` - 1)")
        else:
            target = F.col(total_weight) * F.lit(per_mille / 1000.0)
        entries.append(F.struct(F.lit(label).alias("q"), target.cast("double").alias("target")))
    exploded = stats.select(*keys, F.explode(F.array(*entries)).alias("_e"))
    return exploded.select(*keys, "_e.q", "_e.target")


def pivot_quantiles(selected: DataFrame, keys: Sequence[str], value: str,
                    quantiles=REPORT_QUANTILES) -> DataFrame:
    """One row per group with one column per quantile label."""
    return selected.groupBy(*keys).agg(
        *[F.max(F.when(F.col("q") == label, F.col(value))).alias(label) for label, _ in quantiles])


def exact_quantiles(values: DataFrame, keys: Sequence[str], value: str, quantiles=REPORT_QUANTILES,
                    stats: DataFrame | None = None) -> DataFrame:
    """Per group, the values at 0-based sorted index ``min(floor(q*n), n-1)`` for each q.

    ``stats`` may supply ``keys, count`` already computed with other statistics.
    """
    keys = list(keys)
    values = values.select(*keys, value).persist(StorageLevel.MEMORY_AND_DISK)
    if stats is None:
        stats = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    targets = quantile_targets(stats, keys, quantiles)
    selected = select_ranks_sized(values, keys, value, targets, stats.select(*keys, "count"))
    return pivot_quantiles(selected, keys, value, quantiles)


def weighted_quantiles(values: DataFrame, keys: Sequence[str], value: str, weight: str,
                       quantiles=REPORT_QUANTILES, stats: DataFrame | None = None) -> DataFrame:
    """Per group and q, the last sorted value whose preceding weight share is at most q.

    ``stats`` may supply ``keys, _W`` (the total weight) computed with other statistics.
    """
    keys = list(keys)
    if stats is None:
        stats = values.groupBy(*keys).agg(F.sum(weight).alias("_W"), F.count(F.lit(1)).alias("count"))
    targets = quantile_targets(stats, keys, quantiles, total_weight="_W")
    selected = select_ranks_sized(values, keys, value, targets, stats.select(*keys, "count"), weight)
    return pivot_quantiles(selected, keys, value, quantiles)
