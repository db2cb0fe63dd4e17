"""Mean and exponentially weighted moving rates of marks, as a metrics meter reports them.

Time is cut into 5-second ticks from ``started_at``.  With ``K`` completed ticks before
``as_of``, ``c_k`` marks in tick ``k`` and ``a = 1 - exp(-5 / (60 m))``, the m-minute rate is
``sum_{k<K} (c_k / 5) * w_k * (1 - a)^(K-1-k)`` with ``w_0 = 1`` and ``w_k = a`` otherwise.
Each mark's share is a plain column expression, so the rate is one grouped ``sum``; the
exponent is never positive, so nothing overflows however long a series runs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.operators.updates import as_timestamp

TICK_SECONDS = 5
TICK_MICROS = TICK_SECONDS * 1_000_000
#: Moving-rate windows in minutes and their output columns.
RATE_WINDOWS = ((1, "m1_rate"), (5, "m5_rate"), (15, "m15_rate"))
RATE_COLUMNS = ("mean_rate",) + tuple(c for _, c in RATE_WINDOWS)


def alpha(minutes: int) -> float:
    return 1.0 - math.exp(-TICK_SECONDS / (60.0 * minutes))


def mark_contributions(ts: Column, marks: Column, started_at: Column, as_of: Column) -> dict[str, Column]:
    """Per-row contributions to each moving rate, keyed by output column (sum them per series)."""
    tick = F.floor((F.unix_micros(ts) - F.unix_micros(started_at)) / TICK_MICROS)
    completed = F.floor((F.unix_micros(as_of) - F.unix_micros(started_at)) / TICK_MICROS)
    out = {}
    for minutes, column in RATE_WINDOWS:
        decay = F.exp(-(completed - 1 - tick) * (TICK_SECONDS / (60.0 * minutes)))
        weight = F.when(tick == 0, F.lit(1.0)).otherwise(F.lit(alpha(minutes)))
        out[column] = F.when(tick < completed, marks.cast("double") / TICK_SECONDS * weight * decay) \
            .otherwise(F.lit(0.0))
    return out


def mean_rate(count: Column, started_at: Column, as_of: Column) -> Column:
    elapsed = (F.unix_micros(as_of) - F.unix_micros(started_at)) / 1_000_000.0
    return F.when(elapsed > 0, count.cast("double") / elapsed).otherwise(F.lit(0.0))


def marks_rates(marks: DataFrame, keys: Sequence[str], as_of, started: DataFrame | None = None,
                mark: str = "marks") -> DataFrame:
    """Count, mean rate and 1/5/15-minute rates per group of ``marks`` rows.

    ``marks`` holds ``keys``, ``ts`` and a non-null mark count.  ``started`` optionally gives
    ``keys, started_at`` per group; without it the group's earliest ``ts`` is the start.
    The per-group start is a small aggregate joined back (AQE broadcasts it when small and
    splits the skewed series otherwise), then every row adds its weighted share.
    """
    keys = list(keys)
    as_of_col = as_timestamp(as_of)
    if started is None:
        started = marks.groupBy(*keys).agg(F.min("ts").alias("started_at"))
    rows = marks.join(started, keys)
    contributions = mark_contributions(F.col("ts"), F.col(mark), F.col("started_at"), as_of_col)
    sums = rows.groupBy(*keys, "started_at").agg(
        F.sum(F.col(mark)).alias("count"), *[F.sum(c).alias(name) for name, c in contributions.items()])
    return sums.select(*keys, "count",
                       mean_rate(F.col("count"), F.col("started_at"), as_of_col).alias("mean_rate"),
                       *contributions.keys())
