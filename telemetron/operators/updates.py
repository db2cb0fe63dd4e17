"""Selecting and de-duplicating raw metric updates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("gauge", "counter", "histogram", "meter", "timer")
#: A series is the updates of one kind under one exact (case-sensitive) name.
SERIES = ("name", "kind")


def as_timestamp(value) -> Column:
    """A literal instant: ``datetime``, ISO text such as ``2026-03-02T06:00:00Z``, or a Column."""
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def filter_metrics(updates: DataFrame, kinds: Iterable[str] | None = None,
                   pattern: str | None = None) -> DataFrame:
    """Keep the updates whose kind is in ``kinds`` and whose name matches ``pattern``.

    ``pattern`` is a Java regular expression searched anywhere in the name.  Both default
    to "everything", in which case the input is returned unchanged.  Filters on plain
    columns are pushed into the Parquet scan.
    """
    out = updates
    if kinds is not None:
        out = out.where(F.col("kind").isin(list(kinds)))
    if pattern is not None:
        out = out.where(F.col("name").rlike(pattern))
    return out


def counted_updates(updates: DataFrame, as_of=None, kinds: Iterable[str] | None = None,
                    names: Column | None = None) -> DataFrame:
    """Updates that count for a report: ``ts < as_of``, each delivered ``seq`` once.

    Repeated deliveries are identical rows, so dropping duplicates by ``seq`` keeps one
    copy.  The kind/time filters run first so they reach the scan; the de-duplication
    shuffle is hashed on ``seq`` and therefore even, whatever the skew between series.  It comes
    first: copies are rare, so looking for them in every input file would sort all rows for nothing.
    """
    out = updates
    if kinds is not None:
        out = out.where(F.col("kind").isin(list(kinds)))
    if as_of is not None:
        out = out.where(F.col("ts") < as_timestamp(as_of))
    if names is not None:
        out = out.where(names)
    return out.repartition("seq").dropDuplicates(["seq"])
