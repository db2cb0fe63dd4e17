"""Per-series values of the five metric kinds, as of one report time.

Each function takes raw metric updates and a report time ``as_of``; only updates taken
before ``as_of`` count, and each delivered ``seq`` counts once.  A series is one kind under
one exact name.  Every statistic is a partial (map-side) aggregate or the radix select of
:mod:`telemetron.operators.quantiles`, so a series holding a large share of all rows is
never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.functions.names import name_parts
from telemetron.operators.joins import join_checked
from telemetron.operators.quantiles import REPORT_QUANTILES, exact_quantiles, weighted_quantiles
from telemetron.operators.rates import RATE_COLUMNS, marks_rates
from telemetron.operators.updates import counted_updates

MOMENT_COLUMNS = ("min", "max", "mean", "stddev")
QUANTILE_COLUMNS = tuple(label for label, _ in REPORT_QUANTILES)
DISTRIBUTION_COLUMNS = MOMENT_COLUMNS + QUANTILE_COLUMNS
#: Nanoseconds per millisecond: timer durations are reported in milliseconds.
NANOS_PER_MILLI = 1_000_000.0
#: Forward-decay rate per second used when recent values should weigh more.
DEFAULT_DECAY = 0.015


def decay_weight(ts: Column, latest: Column, decay: float) -> Column:
    """``exp(-decay * seconds(latest - ts))``."""
    return F.exp(-F.lit(decay) * (F.unix_micros(latest) - F.unix_micros(ts)) / 1_000_000.0)


def value_distribution(values: DataFrame, keys: Sequence[str], value: str = "value",
                       scale: float | Column = 1.0, decay: float = 0.0) -> DataFrame:
    """count, min, max, mean, stddev and p50..p999 of ``value / scale`` per group.

    With ``decay == 0`` all rows weigh the same: population standard deviation and the
    value at sorted index ``min(floor(q*n), n-1)``.  With ``decay > 0`` each row weighs
    ``exp(-decay * age)``, the age counted from the group's latest value: weighted mean, weighted population deviation, and the last
    sorted value whose preceding weight share is at most ``q``; count, min and max stay
    unweighted.  ``values`` must hold non-null bigint ``value``.  ``scale`` may be a column
    expression over the keys (e.g. a per-kind unit).
    """
    keys = list(keys)
    scale = scale if isinstance(scale, Column) else F.lit(scale)
    scaled = F.col(value) / scale
    # Moments and three radix levels all read these rows: keep the narrow columns once
    # (spilling to disk as needed) instead of recomputing the de-duplication per pass.
    values = values.select(*keys, value, "ts").persist(StorageLevel.MEMORY_AND_DISK)
    if decay == 0:
        moments = values.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("count"), F.min(scaled).alias("min"), F.max(scaled).alias("max"),
            F.avg(scaled).alias("mean"), F.stddev_pop(scaled).alias("stddev"))
    else:
        # Only ratios of weights matter: measured from the series' latest value, none vanishes
        # however long ago that was.
        latest = values.groupBy(*keys).agg(F.max("ts").alias("_latest"))
        weighted = (join_checked(values, latest, keys, "inner")
                    .withColumn("_w", decay_weight(F.col("ts"), F.col("_latest"), decay)).drop("_latest"))
        first = weighted.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("count"), F.min(scaled).alias("min"), F.max(scaled).alias("max"),
            (F.sum(F.col("_w") * scaled) / F.sum("_w")).alias("mean"), F.sum("_w").alias("_W"))
        spread = (weighted.join(first.select(*keys, "mean"), keys)
                  .groupBy(*keys).agg(F.sqrt(F.sum(F.col("_w") * (scaled - F.col("mean")) ** 2)
                                             / F.sum("_w")).alias("stddev")))
        moments = first.join(spread, keys)
    # The moments feed the output, the quantile targets and the size check: keep them too.
    moments = moments.persist(StorageLevel.MEMORY_AND_DISK)
    if decay == 0:
        quantiles = exact_quantiles(values, keys, value, stats=moments)
    else:
        quantiles = weighted_quantiles(weighted, keys, value, "_w", stats=moments)
    quantiles = quantiles.select(*keys, *[(F.col(c) / scale).alias(c) for c in QUANTILE_COLUMNS])
    return moments.join(quantiles, keys).select(*keys, "count", *DISTRIBUTION_COLUMNS)


def _zero_filled(series: DataFrame, stats: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    joined = series.join(stats, list(keys), "left")
    return joined.select(*keys, *[F.coalesce(F.col(c), F.lit(0).cast(joined.schema[c].dataType)).alias(c)
                                  for c in columns])


def gauges_of(counted: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Latest reading per gauge (and value of ``per``) among counted updates: greatest ``ts``, then ``seq``."""
    gauges = counted.where(F.col("kind") == "gauge")
    latest = gauges.groupBy(*per, "name").agg(F.max(F.struct("ts", "seq", "gauge")).alias("_last"))
    return latest.select(*per, "name", F.col("_last.ts").alias("ts"), F.col("_last.gauge").alias("gauge"))


def counters_of(counted: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Total of signed increments per counter and value of ``per`` (0 when every increment is null)."""
    counters = counted.where(F.col("kind") == "counter")
    return counters.groupBy(*per, "name").agg(F.coalesce(F.sum("value"), F.lit(0).cast("long")).alias("count"))


def histograms_of(counted: DataFrame, as_of, decay: float = 0.0, scale: float = 1.0) -> DataFrame:
    """Distribution of each histogram's values; every statistic 0 for a series with none."""
    histograms = counted.where(F.col("kind") == "histogram")
    series = histograms.select("name").distinct()
    stats = value_distribution(histograms.where(F.col("value").isNotNull()), ["name"], "value",
                               scale=scale, decay=decay)
    return _zero_filled(series, stats, ["name"], ("count",) + DISTRIBUTION_COLUMNS)


def meters_of(counted: DataFrame, as_of, started: DataFrame | None = None) -> DataFrame:
    """Marks and rates of each meter with at least one non-null value."""
    meters = counted.where((F.col("kind") == "meter") & F.col("value").isNotNull())
    return marks_rates(meters.select("name", "ts", F.col("value").alias("marks")), ["name"], as_of, started)


def timers_of(counted: DataFrame, as_of, decay: float = 0.0) -> DataFrame:
    """Calls, rates and millisecond duration distribution of each timer with a value."""
    # Rates and the distribution both read these rows: keep them once.
    timers = (counted.where((F.col("kind") == "timer") & F.col("value").isNotNull())
              .select("name", "ts", "value").persist(StorageLevel.MEMORY_AND_DISK))
    rates = marks_rates(timers.select("name", "ts", F.lit(1).cast("long").alias("marks")), ["name"], as_of)
    dist = value_distribution(timers, ["name"], "value", scale=NANOS_PER_MILLI, decay=decay)
    return rates.join(dist.drop("count"), "name").select("name", "count", *RATE_COLUMNS, *DISTRIBUTION_COLUMNS)


def gauge_values(updates: DataFrame, as_of) -> DataFrame:
    """Latest reading of every gauge as of ``as_of``, whatever JSON it holds; a latest null stays null."""
    return gauges_of(counted_updates(updates, as_of, kinds=["gauge"]))


def counter_values(updates: DataFrame, as_of) -> DataFrame:
    """Running total of signed increments of every counter as of ``as_of``; never reset."""
    return counters_of(counted_updates(updates, as_of, kinds=["counter"]))


def histogram_summaries(updates: DataFrame, as_of, decay: float = 0.0, scale: float = 1.0) -> DataFrame:
    """count, min, max, mean, stddev and p50..p999 of every histogram as of ``as_of``.

    ``decay`` > 0 weights values by ``exp(-decay * age)`` (forward decay favouring recent
    values).  ``scale`` divides every value statistic; ``1e6`` reproduces a reporter that
    pushes histogram values through its nanosecond-to-millisecond duration conversion.
    """
    return histograms_of(counted_updates(updates, as_of, kinds=["histogram"]), as_of, decay, scale)


def meter_rates(updates: DataFrame, as_of, started: DataFrame | None = None) -> DataFrame:
    """Total marks, mean rate and 1/5/15-minute moving rates of every meter with a value.

    ``started`` optionally supplies ``name, started_at``; the series' first update is the
    default start.
    """
    return meters_of(counted_updates(updates, as_of, kinds=["meter"]), as_of, started)


def timer_summaries(updates: DataFrame, as_of, decay: float = 0.0, names=None) -> DataFrame:
    """Calls, rates and the millisecond distribution of every timer with a value.

    Each update is one call lasting ``value`` nanoseconds.  ``decay`` weights only the
    mean, deviation and quantiles; ``names`` optionally restricts the series (a column
    predicate applied before the de-duplication).
    """
    return timers_of(counted_updates(updates, as_of, kinds=["timer"], names=names), as_of, decay)


def executor_task_time_profile(updates: DataFrame, hosts: DataFrame, as_of) -> DataFrame:
    """Task run-time distribution and recent task rate of every executor, with its host.

    Uses the timer ``<applicationId>.<executorId>.executor.runTime``; ``hosts`` is the
    resolved inventory (``application_id, executor_id, host_name``).
    """
    parts = F.split(F.col("name"), "[.]", 3)
    is_runtime = (F.size(parts) >= 3) & (F.get(parts, 2) == "executor.runTime")
    timers = timer_summaries(updates, as_of, names=F.col("name").endswith(".executor.runTime") & is_runtime)
    app, executor, _ = name_parts(F.col("name"))
    timers = timers.withColumns({"applicationId": app, "executorId": executor})
    joined = timers.join(hosts.select(F.col("application_id").alias("applicationId"),
                                      F.col("executor_id").alias("executorId"),
                                      F.col("host_name").alias("hostName")),
                         ["applicationId", "executorId"], "left")
    return joined.select("applicationId", "executorId", "hostName", "count", "min", "max", "mean", "stddev",
                         "p50", "p95", "m1_rate")
