"""Metric names: ``<applicationId>.<executorId>.<dotted metric name>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Document envelope fields; a metric key equal to one of them gets a prefix.
ENVELOPE_FIELDS = ("timestamp", "hostName", "applicationName", "applicationId", "executorId")


def name_parts(name: Column) -> tuple[Column, Column, Column]:
    """Application id, executor id and flattened metric key of a raw metric name.

    With three or more dot-separated parts, the first two are the ids and the rest,
    dots turned into underscores, is the key.  Shorter names keep null ids and their
    whole name as key.  ``get`` is null-safe where ``[]`` would raise under ANSI mode.
    """
    parts = F.split(name, "[.]", 3)
    full = F.size(parts) >= 3
    app = F.when(full, F.get(parts, 0))
    executor = F.when(full, F.get(parts, 1))
    metric = F.when(full, F.translate(F.get(parts, 2), ".", "_")).otherwise(name)
    return app, executor, metric


def document_key(metric: Column, timestamp_field: str = "timestamp") -> Column:
    """The payload key of a metric document, prefixed when it clashes with the envelope.

    ``timestamp_field`` is the name of the envelope's time member.
    """
    taken = metric.isin(timestamp_field, *ENVELOPE_FIELDS[1:])
    return F.when(taken, F.concat(F.lit("metric_"), metric)).otherwise(metric)
