"""One on-demand report of all five metric kinds under one timestamp."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetron.functions.names import name_parts
from telemetron.operators.metrics import (DISTRIBUTION_COLUMNS, NANOS_PER_MILLI, counters_of, gauges_of,
                                          value_distribution)
from telemetron.operators.rates import RATE_COLUMNS, marks_rates
from telemetron.operators.updates import KINDS, as_timestamp, counted_updates

#: Column order of a report (and of the CSV snapshot rows).
REPORT_COLUMNS = ("timestamp", "name", "kind", "position", "gauge", "count") + RATE_COLUMNS + DISTRIBUTION_COLUMNS
_VALUE_TYPES = {"gauge": "string", "count": "bigint", **{c: "double" for c in RATE_COLUMNS + DISTRIBUTION_COLUMNS}}


def _shaped(df: DataFrame, kind: str, per: tuple[str, ...]) -> DataFrame:
    cols = [*map(F.col, per), F.col("name"), F.lit(kind).alias("kind")]
    for column, dtype in _VALUE_TYPES.items():
        cols.append((F.col(column) if column in df.columns else F.lit(None)).cast(dtype).alias(column))
    return df.select(*cols)


def report_position(df: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Number rows from 0 per reporting process: gauges, counters, histograms, meters,
    timers, each by name in binary order.  A process is the (applicationId, executorId) of
    the name; names without ids form one process.  The window holds one process's series
    (per value of the ``per`` columns, e.g. one report time).
    """
    app, executor, _ = name_parts(F.col("name"))
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    order = Window.partitionBy(*[F.col(c) for c in per], app, executor).orderBy(rank, F.col("name"))
    return df.withColumn("position", (F.row_number().over(order) - 1).cast("int"))


def metric_report(updates: DataFrame, as_of) -> DataFrame:
    """Every series with a counted update, valued as of ``as_of``, in reporter order.

    Meters and timers whose values are all null still appear, with count, rates and
    statistics 0.  The updates are de-duplicated once and shared by all five kinds;
    histograms and timers share one distribution pass (timers in milliseconds), meters
    and timers one rate pass.
    """
    report = _report(counted_updates(updates, as_of), as_of)
    return report.withColumn("timestamp", as_timestamp(as_of)).select(*REPORT_COLUMNS)


def report_over_window(updates: DataFrame, start=None, as_of=None) -> DataFrame:
    """Reports over each UTC hour's updates alone, or over one window from ``start`` to before ``as_of``.

    The columns are ``window_start`` and those of ``metric_report``; ``timestamp`` is the window's end.  A series
    without an update in a window has no row in it, and rates start at its first update there.
    All hours are reported in one pass, with the hour as part of every key.
    """
    if (start is None) != (as_of is None):
        raise ValueError("a window needs both start and as_of")
    counted = counted_updates(updates, as_of)
    if start is None:
        hour = F.floor(F.unix_seconds("ts") / 3600)
        starts, ends = F.timestamp_seconds(hour * 3600), F.timestamp_seconds((hour + 1) * 3600)
    else:
        counted = counted.where(F.col("ts") >= as_timestamp(start))
        starts, ends = as_timestamp(start), as_timestamp(as_of)
    windows = counted.withColumns({"window_start": starts, "timestamp": ends})
    return _report(windows, F.col("timestamp"), ("window_start", "timestamp")).select("window_start", *REPORT_COLUMNS)


def _report(counted: DataFrame, as_of, per: tuple[str, ...] = ()) -> DataFrame:
    """The report of counted updates for each value of the ``per`` columns, of which ``as_of`` may be one."""
    # Five kinds, their size checks and several quantile passes all read the counted
    # updates: de-duplicate once and keep the narrow rows (spilling to disk as needed).
    counted = counted.select(*per, "seq", "ts", "name", "kind", "value", "gauge").persist(StorageLevel.MEMORY_AND_DISK)
    keys = [*per, "name", "kind"]
    valued = counted.where(F.col("value").isNotNull())
    is_timer = F.col("kind") == "timer"
    dist = value_distribution(valued.where(F.col("kind").isin("histogram", "timer")), keys, "value",
                              scale=F.when(is_timer, F.lit(NANOS_PER_MILLI)).otherwise(F.lit(1.0)))
    marks = valued.where(F.col("kind").isin("meter", "timer")).select(
        *keys, "ts", F.when(is_timer, F.lit(1).cast("long")).otherwise(F.col("value")).alias("marks"))
    rates = marks_rates(marks, keys, as_of)
    histogram_series = counted.where(F.col("kind") == "histogram").select(*keys).distinct()
    histograms = histogram_series.join(dist.where(F.col("kind") == "histogram"), keys, "left")
    histograms = histograms.select(*keys, *[F.coalesce(F.col(c), F.lit(0).cast(histograms.schema[c].dataType)).alias(c)
                                            for c in ("count",) + DISTRIBUTION_COLUMNS])
    meters = rates.where(F.col("kind") == "meter")
    timers = rates.where(is_timer).join(dist.where(is_timer).drop("count"), keys)
    zero_series = (counted.where(F.col("kind").isin("meter", "timer")).groupBy(*keys)
                   .agg(F.count("value").alias("_values")).where(F.col("_values") == 0))
    zeros = zero_series.select(*keys, F.lit(None).cast("string").alias("gauge"),
                               F.lit(0).cast("bigint").alias("count"),
                               *[F.when(F.col("kind") == "timer" if c in DISTRIBUTION_COLUMNS else F.lit(True),
                                        F.lit(0.0)).alias(c) for c in RATE_COLUMNS + DISTRIBUTION_COLUMNS])
    parts = [_shaped(gauges_of(counted, per), "gauge", per), _shaped(counters_of(counted, per), "counter", per),
             _shaped(histograms.drop("kind"), "histogram", per), _shaped(meters.drop("kind"), "meter", per),
             _shaped(timers.drop("kind"), "timer", per), zeros]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report_position(report, per)
